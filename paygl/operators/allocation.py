"""Exact quotients of money values in whole cents, for shares of an amount.

Multiply first, divide once, round half away from zero.  Each share is rounded on
its own; the rounding remainder is not redistributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def cents(c: Column) -> Column:
    """A money value as whole cents, exact."""
    return (c * 100).cast(WHOLE)


def with_rounded_quotient(df: DataFrame, numerator: Column, denominator: Column,
                          out: str) -> DataFrame:
    """Add ``out`` = round(n / d) half away from zero, exact for whole-number decimals.

    Uses integral division, so no intermediate is rounded; NULL when d is 0.
    """
    tmp = df.withColumns({"_rq_n": numerator.cast(WHOLE), "_rq_d": denominator.cast(WHOLE)})
    q = F.expr("(abs(_rq_n) * 2 + abs(_rq_d)) div (abs(_rq_d) * 2)")
    sign = F.when((F.col("_rq_n") < 0) != (F.col("_rq_d") < 0), F.lit(-1)).otherwise(F.lit(1))
    return tmp.withColumn(out, F.when(F.col("_rq_d") != 0, q * sign)).drop("_rq_n", "_rq_d")
