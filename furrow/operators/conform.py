"""Typing of raw feed lines (one output row per input row, copies included).

Each feed's text becomes the stored types: ``VARCHAR`` rules for limited
text, strict ISO dates, exact decimals.  Every checked value gets an ``_ok``
flag that is null when the text is missing, false when it is present but not
storable, and true otherwise.  A bad value never stops the job; it only turns
its flag false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from furrow.functions.parse import parse_flag, strict_date, strict_decimal, strict_integer
from furrow.functions.text import missing_to_null, stored_text, within_limit
from furrow.plans.reference_sql import statement as _statement
from furrow.sources.feeds import CERTS, FEEDS, HARVESTS, ID_COLUMNS, ORDERS, SUPPLIERS, TARGETS

DATE_COLUMNS = {"order_date", "issue_date", "valid_until", "harvest_date"}
# Stored precision of each amount column; scale is always 2.
AMOUNT_PRECISION = {"total_price": 12, "target_amount": 12, "quantity_kg": 10}

# Name of the flag that says whether each checked column is storable.
FLAGS: dict[str, dict[str, str]] = {
    SUPPLIERS: {"farm_name": "name_ok", "region": "region_ok"},
    ORDERS: {"order_date": "date_ok", "total_price": "price_ok"},
    TARGETS: {"region": "region_ok", "quarter": "quarter_ok", "target_amount": "amount_ok"},
    CERTS: {"cert_name": "name_ok", "issue_date": "issue_ok", "valid_until": "until_ok"},
    HARVESTS: {"crop_type": "crop_ok", "quantity_kg": "quantity_ok", "harvest_date": "date_ok"},
}


def text_ids(feed: DataFrame) -> list[str]:
    """The id columns that a feed holds as text, as delivered files do."""
    return [f.name for f in feed.schema if f.name in ID_COLUMNS and f.dataType.typeName() == "string"]


def _typed_column(name: str, column: str, ids: Sequence[str]) -> tuple[str, str | None]:
    """SQL of a column's stored value, and of its flag from that value (None for unchecked columns)."""
    spec = FEEDS[name]
    raw = f"`{column}`"
    if column in ids:
        return strict_integer(missing_to_null(raw)), None
    if column in spec.limits:
        return stored_text(raw, spec.limits[column])[0], within_limit(column, spec.limits[column])
    given = missing_to_null(f"raw_{column}")
    if column in DATE_COLUMNS:
        return strict_date(missing_to_null(raw)), parse_flag(given, column)
    if column in AMOUNT_PRECISION:
        return strict_decimal(missing_to_null(raw), AMOUNT_PRECISION[column]), parse_flag(given, column)
    return raw, None


def typed_columns(name: str, ids: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """The ``selectExpr`` lists that type one feed: its values, then the flags made from them (see ``typed_feed``)."""
    spec = FEEDS[name]
    flags = FLAGS[name]
    values = ["batch_no", "line_no", "received_at"]
    valid = []
    flag_exprs = []
    for column in spec.columns:
        value, flag = _typed_column(name, column, ids)
        values.append(f"{value} AS {column}")
        values.append(f"`{column}` AS raw_{column}")
        if flag is not None:
            flag_exprs.append(f"{flag} AS {flags[column]}")
        if column in spec.required:
            valid.append(f"{column} IS NOT NULL")
        # A required date or amount that has a value was storable.
        if flag is not None and not (column in spec.required and column in spec.parsed):
            valid.append(f"coalesce({flag}, {'false' if column in spec.required else 'true'})")
    return values, [*flag_exprs, f"({' AND '.join(valid)}) AS valid"]


def typed_feed(feed: DataFrame, name: str) -> DataFrame:
    """All typing results of a feed: arrival columns, typed values, raw text, flags.

    Columns: ``batch_no, line_no, received_at``, each data column typed, each
    data column as given under ``raw_<column>``, the ``_ok`` flags, and
    ``valid`` (every required value present and every flag true or, for an
    optional column, null).  Supplier existence is not checked here.  Ids given
    as text must be whole numbers.
    """
    values, flags = typed_columns(name, text_ids(feed))
    # Flags are made from the typed values, so that no text is parsed again for them.
    return feed.selectExpr(*values).selectExpr("*", *flags)


def conform(feed: DataFrame, name: str) -> DataFrame:
    """The public typing result of a feed: line ids, typed values and flags."""
    spec = FEEDS[name]
    typed = typed_feed(feed, name)
    return typed.select("batch_no", "line_no", *spec.columns, *_flag_names(name))


def _flag_names(name: str) -> list[str]:
    spec = FEEDS[name]
    return [FLAGS[name][c] for c in spec.columns if c in FLAGS[name]]


# Reference statements (DuckDB) of the typing results, used by the tests.

CONFORM_SUPPLIERS_SQL = _statement(
    "SELECT batch_no, line_no, supplier_id, farm_name, region, name_ok, region_ok FROM typed_suppliers"
)
CONFORM_ORDERS_SQL = _statement(
    "SELECT batch_no, line_no, order_id, supplier_id, order_date, total_price, date_ok, price_ok "
    "FROM typed_orders"
)
CONFORM_TARGETS_SQL = _statement(
    "SELECT batch_no, line_no, region, quarter, target_amount, region_ok, quarter_ok, amount_ok "
    "FROM typed_targets"
)
CONFORM_CERTIFICATIONS_SQL = _statement(
    "SELECT batch_no, line_no, supplier_id, cert_name, issue_date, valid_until, name_ok, issue_ok, "
    "until_ok FROM typed_certs"
)
CONFORM_HARVESTS_SQL = _statement(
    "SELECT batch_no, line_no, supplier_id, crop_type, quantity_kg, harvest_date, crop_ok, "
    "quantity_ok, date_ok FROM typed_harvests"
)
