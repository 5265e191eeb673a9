"""Insert-if-absent on a key: the first arrival wins.

A stored row is never replaced, and within a delivery the earliest line
(lowest ``(batch_no, line_no)``) wins.  Both are expressed as one grouped
minimum over a struct whose leading fields are the arrival position, so the
winner is chosen by a partial (map-side) and a final aggregate: a key that
holds a third of all rows is reduced on every map task before the shuffle,
and the result never depends on how the input is split into partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.sources.feeds import ARRIVAL


def first_arrival(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    arrival: Sequence[str] = ARRIVAL,
    where: str | None = None,
) -> DataFrame:
    """One row per key value: ``keys``, ``arrival`` and ``payload`` of the earliest row.

    Rows with equal arrival position are copies of one line, so ties cannot
    make the choice ambiguous.  With ``where`` (a boolean column), only rows
    where it is true compete, and keys without such a row are absent; the
    condition is applied inside the aggregate, so the columns it depends on
    are computed once, in the projection below it.
    """
    carried = [c for c in (*arrival, *payload) if c not in keys]
    row = f"struct({', '.join(carried)})"
    if where:
        row = f"CASE WHEN {where} THEN {row} END"
    first = F.expr(f"min({row})").alias("_first")
    winners = df.groupBy(*keys).agg(first)
    if where:
        winners = winners.filter("_first IS NOT NULL")
    return winners.selectExpr(*keys, "_first.*")


def new_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    arrival: Sequence[str] = ARRIVAL,
    where: str | None = None,
) -> DataFrame:
    """Rows of ``incoming`` to insert into ``stored``: first arrival per key, absent keys only.

    Replaying an already loaded delivery yields no rows.  ``where`` is that of ``first_arrival``.
    """
    first = first_arrival(incoming, keys, payload, arrival, where)
    return first.join(stored.select(*keys), list(keys), "left_anti")
