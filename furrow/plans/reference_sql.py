"""Independent SQL statements of what the jobs compute, for DuckDB.

Tests run these over the same feed tables (registered as views under their
feed names) and compare the results with the Spark jobs.  They follow the
same business rules written a second way: per-key winners by
``row_number()``, typed values by DuckDB casts, percentages in integer
hundredths.

``TYPED_AND_ACCEPTED`` defines the common CTEs; each statement below is
``WITH`` + those CTEs + its own final query.
"""

from __future__ import annotations


def _text(col: str, limit: int) -> str:
    v = f"nullif({col}, '')"
    return (
        f"CASE WHEN length({v}) > {limit} AND length(rtrim({v}, ' ')) <= {limit} "
        f"THEN substr({v}, 1, {limit}) ELSE {v} END"
    )


def _date(col: str) -> str:
    t = f"trim(nullif({col}, ''), ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d')::DATE END"
    )


def _amount(col: str, precision: int) -> str:
    t = f"trim(nullif({col}, ''), ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN try_cast({t} AS DECIMAL({precision},2)) END"
    )


TYPED_AND_ACCEPTED = f"""
ts0 AS (
  SELECT batch_no, line_no, received_at, supplier_id,
         {_text('farm_name', 255)} AS farm_name, {_text('region', 100)} AS region,
         farm_name AS raw_farm_name, region AS raw_region
  FROM farm_registry),
typed_suppliers AS (
  SELECT *, length(farm_name) <= 255 AS name_ok, length(region) <= 100 AS region_ok,
         supplier_id IS NOT NULL AND farm_name IS NOT NULL AND region IS NOT NULL
         AND length(farm_name) <= 255 AND length(region) <= 100 AS valid
  FROM ts0),
to0 AS (
  SELECT batch_no, line_no, received_at, order_id, supplier_id,
         {_date('order_date')} AS order_date, {_amount('total_price', 12)} AS total_price,
         nullif(order_date, '') AS raw_order_date, nullif(total_price, '') AS raw_total_price
  FROM order_feed),
typed_orders AS (
  SELECT *,
         CASE WHEN raw_order_date IS NOT NULL THEN order_date IS NOT NULL END AS date_ok,
         CASE WHEN raw_total_price IS NOT NULL THEN total_price IS NOT NULL END AS price_ok,
         order_id IS NOT NULL AND supplier_id IS NOT NULL AND order_date IS NOT NULL
         AND total_price IS NOT NULL AS valid
  FROM to0),
tt0 AS (
  SELECT batch_no, line_no, received_at,
         {_text('region', 100)} AS region, {_text('quarter', 10)} AS quarter,
         {_amount('target_amount', 12)} AS target_amount,
         nullif(target_amount, '') AS raw_target_amount
  FROM target_feed),
typed_targets AS (
  SELECT *, length(region) <= 100 AS region_ok, length(quarter) <= 10 AS quarter_ok,
         CASE WHEN raw_target_amount IS NOT NULL THEN target_amount IS NOT NULL END AS amount_ok,
         region IS NOT NULL AND quarter IS NOT NULL AND target_amount IS NOT NULL
         AND length(region) <= 100 AND length(quarter) <= 10 AS valid
  FROM tt0),
tc0 AS (
  SELECT batch_no, line_no, received_at, supplier_id, {_text('cert_name', 100)} AS cert_name,
         {_date('issue_date')} AS issue_date, {_date('valid_until')} AS valid_until,
         nullif(issue_date, '') AS raw_issue_date, nullif(valid_until, '') AS raw_valid_until
  FROM cert_feed),
typed_certs AS (
  SELECT *, length(cert_name) <= 100 AS name_ok,
         CASE WHEN raw_issue_date IS NOT NULL THEN issue_date IS NOT NULL END AS issue_ok,
         CASE WHEN raw_valid_until IS NOT NULL THEN valid_until IS NOT NULL END AS until_ok,
         supplier_id IS NOT NULL AND cert_name IS NOT NULL AND issue_date IS NOT NULL
         AND length(cert_name) <= 100
         AND (raw_valid_until IS NULL OR valid_until IS NOT NULL) AS valid
  FROM tc0),
th0 AS (
  SELECT batch_no, line_no, received_at, supplier_id, {_text('crop_type', 100)} AS crop_type,
         {_amount('quantity_kg', 10)} AS quantity_kg, {_date('harvest_date')} AS harvest_date,
         nullif(quantity_kg, '') AS raw_quantity_kg, nullif(harvest_date, '') AS raw_harvest_date
  FROM harvest_feed),
typed_harvests AS (
  SELECT *, length(crop_type) <= 100 AS crop_ok,
         CASE WHEN raw_quantity_kg IS NOT NULL THEN quantity_kg IS NOT NULL END AS quantity_ok,
         CASE WHEN raw_harvest_date IS NOT NULL THEN harvest_date IS NOT NULL END AS date_ok,
         supplier_id IS NOT NULL AND crop_type IS NOT NULL AND quantity_kg IS NOT NULL
         AND harvest_date IS NOT NULL AND length(crop_type) <= 100 AS valid
  FROM th0),
sup AS (
  SELECT supplier_id, farm_name, region, batch_no, line_no FROM typed_suppliers WHERE valid
  QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY batch_no, line_no) = 1),
ord AS (
  SELECT o.order_id, o.supplier_id, o.order_date, o.total_price, o.received_at,
         o.batch_no, o.line_no, s.region, s.farm_name
  FROM typed_orders o JOIN sup s ON o.supplier_id = s.supplier_id
  WHERE o.valid
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY o.batch_no, o.line_no) = 1),
tgt AS (
  SELECT region, quarter, target_amount, batch_no, line_no FROM typed_targets WHERE valid
  QUALIFY row_number() OVER (PARTITION BY region, quarter ORDER BY batch_no, line_no) = 1),
ordq AS (
  SELECT *, strftime(order_date, '%Y') || '-Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter
  FROM ord)
"""


def statement(body: str) -> str:
    return "WITH " + TYPED_AND_ACCEPTED.strip() + "\n" + body


def percent_sql(actual: str, target: str) -> str:
    """Exact half-away-from-zero percent in integer hundredths."""
    a = f"CAST({actual} * 100 AS HUGEINT)"
    t = f"CAST({target} * 100 AS HUGEINT)"
    mag = f"((2 * abs({a}) * 10000 + abs({t})) // (2 * abs({t})))"
    sign = f"(sign({a}) * sign({t}))"
    return f"CAST(CAST({sign} * {mag} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"


def quarter_window(quarter: str) -> str:
    """Date bounds of a ``yyyy-Qn`` label as a SQL condition on order_date."""
    year, q = int(quarter[:4]), int(quarter[6])
    start = f"DATE '{year:04d}-{3 * q - 2:02d}-01'"
    return f"order_date BETWEEN {start} AND last_day({start} + INTERVAL 2 MONTH)"


# Per-feed line conditions, in refusal order, over the typed CTEs above.
_TYPED_CTE = {
    "farm_registry": "typed_suppliers",
    "order_feed": "typed_orders",
    "target_feed": "typed_targets",
    "cert_feed": "typed_certs",
    "harvest_feed": "typed_harvests",
}
_PROBLEMS = {
    "farm_registry": [
        ("missing", "supplier_id", "supplier_id IS NULL"),
        ("missing", "farm_name", "farm_name IS NULL"),
        ("missing", "region", "region IS NULL"),
        ("too_long", "farm_name", "name_ok = false"),
        ("too_long", "region", "region_ok = false"),
    ],
    "order_feed": [
        ("missing", "order_id", "order_id IS NULL"),
        ("missing", "supplier_id", "supplier_id IS NULL"),
        ("missing", "order_date", "raw_order_date IS NULL"),
        ("missing", "total_price", "raw_total_price IS NULL"),
        ("unparsable", "order_date", "date_ok = false"),
        ("unparsable", "total_price", "price_ok = false"),
        ("unknown_supplier", "supplier_id", "supplier_id NOT IN (SELECT supplier_id FROM sup)"),
    ],
    "target_feed": [
        ("missing", "region", "region IS NULL"),
        ("missing", "quarter", "quarter IS NULL"),
        ("missing", "target_amount", "raw_target_amount IS NULL"),
        ("unparsable", "target_amount", "amount_ok = false"),
        ("too_long", "region", "region_ok = false"),
        ("too_long", "quarter", "quarter_ok = false"),
    ],
    "cert_feed": [
        ("missing", "supplier_id", "supplier_id IS NULL"),
        ("missing", "cert_name", "cert_name IS NULL"),
        ("missing", "issue_date", "raw_issue_date IS NULL"),
        ("unparsable", "issue_date", "issue_ok = false"),
        ("unparsable", "valid_until", "until_ok = false"),
        ("too_long", "cert_name", "name_ok = false"),
        ("unknown_supplier", "supplier_id", "supplier_id NOT IN (SELECT supplier_id FROM sup)"),
    ],
    "harvest_feed": [
        ("missing", "supplier_id", "supplier_id IS NULL"),
        ("missing", "crop_type", "crop_type IS NULL"),
        ("missing", "quantity_kg", "raw_quantity_kg IS NULL"),
        ("missing", "harvest_date", "raw_harvest_date IS NULL"),
        ("unparsable", "quantity_kg", "quantity_ok = false"),
        ("unparsable", "harvest_date", "date_ok = false"),
        ("too_long", "crop_type", "crop_ok = false"),
        ("unknown_supplier", "supplier_id", "supplier_id NOT IN (SELECT supplier_id FROM sup)"),
    ],
}


def problem_rows(rule: str, extra: str = "") -> str:
    """UNION ALL of every failing (line, column) for one rule, with optional extra columns."""
    parts = []
    for feed, problems in _PROBLEMS.items():
        for r, column, cond in problems:
            if r == rule:
                cols = extra.format(column=column) if extra else ""
                parts.append(
                    f"SELECT '{feed}' AS table_name, batch_no, line_no, '{column}' AS column_name{cols} "
                    f"FROM {_TYPED_CTE[feed]} WHERE {cond}"
                )
    return "\nUNION ALL ".join(parts)


def first_problem(feed: str) -> tuple[str, str, str]:
    """CASE expressions of a feed line's first refusal reason and column, and 'any problem'."""
    problems = _PROBLEMS[feed]
    reason = "CASE " + " ".join(f"WHEN {c} THEN '{r}'" for r, _, c in problems) + " END"
    column = "CASE " + " ".join(f"WHEN {c} THEN '{col}'" for _, col, c in problems) + " END"
    anyp = " OR ".join(f"coalesce({c}, false)" for _, _, c in problems)
    return reason, column, anyp


def check_catalog_values() -> str:
    rows = []
    for feed, problems in _PROBLEMS.items():
        for r, column, _ in problems:
            rows.append(f"('{feed}', '{r}', '{column}')")
    return "VALUES " + ", ".join(rows)
