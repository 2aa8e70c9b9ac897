"""Consecutive numbers for the rows of an ordered table, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: list[str | Column], write: Callable[[DataFrame], DataFrame], name: str = "line_no") -> DataFrame:
    """Rows with their place in an order, from 1; rows with equal keys get numbers of their own.

    The sorted rows are written, each with its place in its partition.  A
    partition's numbers then start where those before it end; only the counts
    per partition meet in one task.
    """
    table = write(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33).alias("_part")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = table.groupBy(part).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (table.withColumn("_part", F.shiftright("_place", 33)).join(starts, "_part")
            .withColumn(name, F.col("_start") + within + 1).drop("_part", "_place", "_start"))
