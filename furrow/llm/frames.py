"""Shared steps of the corpus operators: Arrow columns beside a table's own, and recoverable intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _pieces(batch: pa.RecordBatch, most: int | None) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of whole rows of at most ``most`` bytes; a larger row stands alone."""
    if most is None or batch.nbytes <= most or batch.num_rows < 2:
        yield batch
        return
    half = batch.num_rows // 2
    yield from _pieces(batch.slice(0, half), most)
    yield from _pieces(batch.slice(half), most)


def add_columns(
    table: DataFrame,
    inputs: list[str],
    compute: Callable[..., list[pa.Array]],
    fields: list[T.StructField],
    piece_bytes: int | None = None,
) -> DataFrame:
    """``table`` with the columns that ``compute`` makes from the ``inputs`` columns, batch by batch.

    The other columns pass through untouched, whatever they are called; a new column replaces an old one of
    the same name. No rows move between tasks. With ``piece_bytes``, ``compute`` gets batches in pieces of that size,
    and a worker holds the new columns of one piece only.
    """
    names = table.columns
    new = {f.name.lower() for f in fields}
    at = [[n.lower() for n in names].index(i.lower()) for i in inputs]
    plain = table.toDF(*(f"c{i}" for i in range(len(names))))
    schema = T.StructType([*plain.schema.fields, *(T.StructField(f"n{i}", f.dataType) for i, f in enumerate(fields))])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch, piece_bytes):
                made = compute(*(piece.column(i) for i in at))
                yield pa.RecordBatch.from_arrays([*piece.columns, *made], names=schema.names)

    kept = [(f"c{i}", n) for i, n in enumerate(names) if n.lower() not in new]
    made = [(f"n{i}", f.name) for i, f in enumerate(fields)]
    out = plain.mapInArrow(extend, schema)
    return out.select(*(a for a, _ in kept + made)).toDF(*(b for _, b in kept + made))


def stored(table: DataFrame) -> DataFrame:
    """``table`` computed once and kept in the session's checkpoint folder, so that a lost executor costs no rerun.

    The folder is the one that ``spark.checkpoint.dir`` names; without that setting, one beside the warehouse.
    """
    spark: SparkSession = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        beside = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "-checkpoints"
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", beside))
    return table.checkpoint()
