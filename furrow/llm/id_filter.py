"""A test of fixed size for the ids of a table, which spares most other rows a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The test takes 2 MB at any number of ids. With very many ids it lets more other rows pass, and never stops a right one.
PLACES = 1 << 24


def _place(id: Column) -> Column:
    return F.pmod(F.xxhash64(id), F.lit(PLACES))


def may_be_in(ids: DataFrame) -> Callable[[Column], Column]:
    """Whether an id may be in the only column of ``ids``: true for all that are, false for most others.

    The bits are combined by 64 before they are gathered.
    """
    places = ids.select(_place(ids[0]).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place % 64 AS int))")
    taken = places.groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(PLACES >> 6, dtype=np.int64)
    bits[taken.column("at").to_numpy()] = taken.column("bits").to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def taken_place(place: pd.Series) -> pd.Series:
        at = place.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63) & 1).astype(bool))

    return lambda id: taken_place(_place(id))
