"""Competition ranking (1, 1, 3) and top-k with ties.

``top_k`` is a rank window followed by a filter.  Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
most k rows (plus ties) per group and a group with millions of members never
lands whole in one task.

``rank_within`` ranks *every* row of a group.  A plain window would sort a
whole group in one task, so instead the distinct measure values of each group
are cut into value ranges by approximate quantiles; rows are ranked inside
their range, and the counts of the ranges above are added.  Every step is a
partial aggregate or a window over a bounded range, and the result is exact:
the ranges only decide where work happens, never the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def top_k(
    df: DataFrame,
    group: str | Sequence[str],
    measure: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked ``k`` or better by descending ``measure`` within ``group``; ties kept."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*_as_list(group)).orderBy(F.col(measure).desc())
    ranked = df.withColumn(rank_col, F.rank().over(w).cast("bigint"))
    return ranked.filter(F.col(rank_col) <= k)


def rank_within(
    df: DataFrame,
    group: str | Sequence[str],
    measure: str,
    rank_col: str = "rank",
    ranges: int = 256,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows of the same group with a greater measure.

    Group and measure columns must be non-null.
    """
    keys = _as_list(group)
    values = df.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_n"))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = values.groupBy(*keys).agg(
            F.percentile_approx(measure, probs, 10000).alias("_bounds")
        )
        # Range 0 holds the largest values: count the bounds above the value.
        ranged = values.join(bounds, keys).select(
            *keys,
            measure,
            "_n",
            F.size(F.filter("_bounds", lambda b: b > F.col(measure))).alias("_range"),
        )
    else:
        ranged = values.withColumn("_range", F.lit(0))
    above_in_range = (
        Window.partitionBy(*keys, "_range")
        .orderBy(F.col(measure).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(above_in_range), F.lit(0)))
    sizes = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
    above_ranges = (
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        *keys, "_range", F.coalesce(F.sum("_size").over(above_ranges), F.lit(0)).alias("_offset")
    )
    ranks = local.join(offsets, [*keys, "_range"]).select(
        *keys, measure, (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias(rank_col)
    )
    return df.join(ranks, [*keys, measure])
