"""Calendar quarters and their ``yyyy-Qn`` labels."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_PATTERN = r"^[0-9]{4}-Q[1-4]\z"
_QUARTER_RE = re.compile(r"[0-9]{4}-Q[1-4]")


def quarter_label(date: Column) -> Column:
    """The ``yyyy-Qn`` label of the calendar quarter holding ``date``."""
    return F.format_string("%04d-Q%d", F.year(date), F.quarter(date))


def quarter_number(date: Column) -> Column:
    """Quarters since the year 0, so that consecutive quarters have consecutive numbers."""
    return F.year(date) * 4 + F.quarter(date) - 1


def label_start(label: Column) -> Column:
    """First day of a well-formed label's quarter; null for any other text."""
    year = F.substring(label, 1, 4).cast("int")
    q = F.substring(label, 7, 1).cast("int")
    return F.when(label.rlike(QUARTER_PATTERN), F.make_date(year, q * 3 - 2, F.lit(1)))


def label_end(label: Column) -> Column:
    """Last day of a well-formed label's quarter; null for any other text."""
    return F.last_day(F.add_months(label_start(label), 2))


def quarter_bounds(label: str) -> tuple[dt.date, dt.date]:
    """First and last day of a quarter given as a job parameter.

    Raises ``ValueError`` for anything but ``yyyy-Qn`` with n from 1 to 4, so a
    report never runs silently on a misspelt quarter.
    """
    if not isinstance(label, str) or not _QUARTER_RE.fullmatch(label):
        raise ValueError(f"quarter must look like 2025-Q4, got {label!r}")
    year, q = int(label[:4]), int(label[6])
    start = dt.date(year, 3 * q - 2, 1)
    next_start = dt.date(year + 1, 1, 1) if q == 4 else dt.date(year, 3 * q + 1, 1)
    return start, next_start - dt.timedelta(days=1)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
