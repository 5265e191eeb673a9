"""Load checks as set-based operators over whole feeds.

Each feed line gets an ordered list of *problems*, one per failing column:
``missing`` (a required value is null or empty), ``unparsable`` (a present
date or amount that does not convert), ``too_long`` (text over its stored
limit after the trailing-space cut) and ``unknown_supplier`` (a supplier id
that is not a stored supplier).  Problems are listed by rule in that order
and, within a rule, in the feed's column order, so the first problem is the
line's refusal reason.

One scan of each feed produces every check; a line is identified by
``(table_name, batch_no, line_no)``, so copies of a line are reported once.
Only failing lines are shuffled when de-duplicating.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.text import missing
from furrow.operators.conform import FLAGS, text_ids, typed_feed
from furrow.sources.feeds import FEEDS, LOAD_ORDER, ORDERS, SUPPLIERS, TARGETS, Feeds

LINE = ["table_name", "batch_no", "line_no"]


def _problem(rule: str, column: str, when: str, value: str = "NULL", length: str = "NULL") -> str:
    return (
        f"CASE WHEN {when} THEN named_struct('rule', '{rule}', 'column_name', '{column}', "
        f"'value', CAST({value} AS STRING), 'length', CAST({length} AS INT)) END"
    )


def problem_checks(name: str, check_supplier: bool = True, text_ids: Sequence[str] = ()) -> list[str]:
    """SQL of every check of a feed, in refusal order (rule, then feed column order)."""
    spec = FEEDS[name]
    flags = FLAGS[name]
    checks = [_problem("missing", c, missing(f"raw_{c}")) for c in spec.required]
    for c in spec.columns:
        if c in spec.parsed:
            checks.append(_problem("unparsable", c, f"{flags[c]} = false", value=f"raw_{c}"))
        elif c in text_ids:
            checks.append(_problem("unparsable", c, f"{c} IS NULL AND NOT {missing(f'raw_{c}')}", value=f"raw_{c}"))
    checks += [
        _problem("too_long", c, f"{flags[c]} = false", length=f"char_length(raw_{c})")
        for c in spec.columns
        if c in spec.limits
    ]
    if spec.references_supplier and check_supplier:
        checks.append(_problem("unknown_supplier", "supplier_id", "supplier_id IS NOT NULL AND _known IS NULL"))
    return checks


def line_problems(feeds: Feeds, name: str, suppliers: DataFrame | None = None) -> DataFrame:
    """Every row of a feed with its ordered ``problems`` array (empty when the line is valid).

    Columns: table_name, batch_no, line_no, received_at, supplier_id (null for
    feeds without one), problems.  Without ``suppliers`` (stored supplier ids)
    lines are not checked for an unknown supplier.
    """
    spec = FEEDS[name]
    typed = typed_feed(feeds[name], name)
    if spec.references_supplier and suppliers is not None:
        known = suppliers.selectExpr("supplier_id", "true AS _known")
        typed = typed.join(known, "supplier_id", "left")
    checks = problem_checks(name, suppliers is not None, text_ids(feeds[name]))
    problems = f"filter(array({', '.join(checks)}), p -> p IS NOT NULL)"
    supplier = "supplier_id" if "supplier_id" in spec.columns else "CAST(NULL AS BIGINT)"
    return typed.selectExpr(
        f"'{name}' AS table_name",
        "batch_no",
        "line_no",
        "received_at",
        f"{supplier} AS supplier_id",
        f"{problems} AS problems",
    )


def all_line_problems(feeds: Feeds, suppliers: DataFrame | None, names=LOAD_ORDER) -> DataFrame:
    parts = [line_problems(feeds, n, suppliers) for n in names]
    return reduce(DataFrame.unionByName, parts)


def violations(feeds: Feeds, suppliers: DataFrame | None, names=LOAD_ORDER) -> DataFrame:
    """One row per failing (line, rule, column): table_name, batch_no, line_no, rule,
    column_name, value, length, supplier_id."""
    lines = all_line_problems(feeds, suppliers, names).filter(F.size("problems") > 0)
    exploded = lines.select(*LINE, "supplier_id", F.explode("problems").alias("p"))
    flat = exploded.select(
        *LINE, "p.rule", "p.column_name", "p.value", "p.length", "supplier_id"
    )
    return flat.dropDuplicates([*LINE, "rule", "column_name"])


def refused_lines(feeds: Feeds, suppliers: DataFrame, names=LOAD_ORDER, copies: bool = False) -> DataFrame:
    """One row per refused line with its first reason: table_name, batch_no, line_no,
    reason, column_name, received_at, and with ``copies`` the number of rows that repeat it."""
    lines = all_line_problems(feeds, suppliers, names).filter(F.size("problems") > 0)
    first = lines.select(
        *LINE,
        F.expr("get(problems, 0).rule").alias("reason"),
        F.expr("get(problems, 0).column_name").alias("column_name"),
        "received_at",
    )
    if not copies:
        return first.dropDuplicates(LINE)
    same = [F.any_value(c).alias(c) for c in ("reason", "column_name", "received_at")]
    return first.groupBy(*LINE).agg(*same, F.count("*").alias("copies"))


def check_catalog(spark: SparkSession) -> DataFrame:
    """The fixed list of checks (table_name, rule, column_name), from the feed specs."""
    rows = []
    for name in LOAD_ORDER:
        spec = FEEDS[name]
        rows += [(name, "missing", c) for c in spec.required]
        rows += [(name, "unparsable", c) for c in spec.columns if c in spec.parsed]
        rows += [(name, "too_long", c) for c in spec.columns if c in spec.limits]
        if spec.references_supplier:
            rows.append((name, "unknown_supplier", "supplier_id"))
    return spark.createDataFrame(rows, "table_name string, rule string, column_name string")


def gate_report(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Violation count per check, zeros included, and whether each check passed."""
    counts = found.groupBy("table_name", "rule", "column_name").agg(F.count(F.lit(1)).alias("violations"))
    report = check_catalog(spark).join(counts, ["table_name", "rule", "column_name"], "left")
    n = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return report.select("table_name", "rule", "column_name", n.alias("violations"), (n == 0).alias("passed"))


def duplicate_keys(feeds: Feeds) -> DataFrame:
    """Key values held by two or more rows, valid or not (copies count separately)."""
    ids = []
    for name, key in ((SUPPLIERS, "supplier_id"), (ORDERS, "order_id")):
        ids.append(
            feeds[name]
            .filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count")
        )
    tname = TARGETS
    targets = (
        feeds[tname]
        .filter(F.col("region").isNotNull() & F.col("quarter").isNotNull())
        .groupBy("region", "quarter")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(tname).alias("table_name"),
            F.concat_ws("|", "region", "quarter").alias("key_value"),
            "row_count",
        )
    )
    return reduce(DataFrame.unionByName, [*ids, targets]).filter(F.col("row_count") > 1)

