"""Exact money arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(actual: Column, target: Column) -> Column:
    """``actual * 100 / target`` rounded once to two places, halves away from zero.

    Decimal division in Spark rounds the quotient to a fixed scale first, which
    can round twice.  Here the quotient is taken in whole hundredths of a
    percent with an explicit remainder, so the result is exact.  A zero target
    raises an error instead of producing a row.
    """
    num = F.abs(actual) * F.lit(10000)
    den = F.abs(target)
    q0 = F.floor(num / den)
    # The decimal quotient may have been rounded up past an integer.
    q = F.when(num - q0 * den < 0, q0 - 1).otherwise(q0)
    rem = num - q * den
    hundredths = F.when(rem * 2 >= den, q + 1).otherwise(q)
    sign = F.signum(actual) * F.signum(target)
    pct = (F.when(sign < 0, -hundredths).otherwise(hundredths) * F.lit(Decimal("0.01"))).cast("decimal(20,2)")
    return F.when(
        target == 0,
        F.raise_error(F.lit("target_amount is zero for a region with orders")).cast("decimal(20,2)"),
    ).otherwise(pct)
