"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygl.llm.shared import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Smallest id reachable from each id that has a link.

    edges: columns a and b (long).  Returns id and component.  Alternates two
    contractions until nothing changes: every id first hands its larger
    neighbours to the smallest one it knows, then its smaller ones.  Edges stay
    as many as at the start, sums over neighbours combine before the shuffle,
    and each round is a written table.
    """
    pairs = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    table, seen = workspace.write(pairs, "links"), None
    while True:
        state = table.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)")).alias("s")).first()
        if state == seen or not state.n:
            return table.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                table.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
        seen = state
        both = table.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            table.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        handed = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = handed.groupBy("high").agg(F.min("low").alias("m"))
        joined = handed.join(least, "high")
        following = (joined.where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
                     .union(least.select("high", F.col("m").alias("low"))).distinct())
        newer = workspace.write(following, "links")
        workspace.drop(table)
        table = newer
