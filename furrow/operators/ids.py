"""Gap-free surrogate ids in arrival order, without a single-partition sort.

Rows are cut into blocks of at most ``block`` consecutive line numbers of one
delivery file.  A block's size is bounded by the block length (times the
number of copies of a line), so numbering rows inside a block with a window
is a bounded task however large one delivery file is.  The ids of earlier
blocks are added from a running count over the per-block row counts, a table
with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1_000_000


def assign_ids(
    df: DataFrame,
    id_col: str,
    start: int | F.Column = 1,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``(batch_no, line_no)`` order.

    Copies of one line (equal ``batch_no`` and ``line_no``) take consecutive
    ids in either order.  ``start`` may be a column (for example one holding
    the stored maximum plus one) when appending to a populated table.
    """
    blk = F.floor(F.col("line_no") / F.lit(block)).alias("_block")
    rows = df.withColumn("_block", blk)
    counts = rows.groupBy("batch_no", "_block").agg(F.count(F.lit(1)).alias("_n"))
    # One row per block: a global running sum over it is small.
    before = Window.orderBy("batch_no", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "batch_no", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("batch_no", "_block").orderBy("line_no")
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    numbered = rows.join(offsets, ["batch_no", "_block"]).withColumn(
        id_col,
        (start_col - 1 + F.col("_offset") + F.row_number().over(within)).cast("bigint"),
    )
    return numbered.drop("_block", "_offset")
