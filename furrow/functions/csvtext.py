"""Comma-separated text built with column expressions.

Used where the exact dialect matters (display exports with CR LF line ends):
a field holding a comma, double quote or line break is enclosed in double quotes, with inner quotes doubled.  Null becomes
an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEEDS_QUOTES = r'[,"\r\n]'


def csv_field(c: Column) -> Column:
    s = c.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(s.rlike(_NEEDS_QUOTES), quoted).otherwise(s)


def csv_line(*cols: Column) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def amount_text(c: Column) -> Column:
    """A decimal amount with exactly two places and no currency sign."""
    return c.cast("decimal(38,2)").cast("string")
