"""Mixing the sources of a corpus to target weights by Poisson replication.

Each document is repeated a number of times drawn from a Poisson distribution
whose mean is its source's repetition rate: the source's target share of the
output divided by its share of the input.  The draw inverts the distribution at
a hash of the document, so a rerun or a lost executor gives the same corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygl.llm.shared import Workspace

#: A source's default weight is its size to this power: 1 keeps the sizes, 0 makes sources equal.
TEMPERATURE = 0.7


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """For each source its size in characters, its target share and its repetition rate.

    weights gives the sources' relative weights in the output; a source that it
    leaves out is dropped.  The output is about as large as the input.  A source
    without text has rate 1.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(TEMPERATURE)))
    else:
        if any(w < 0 or not math.isfinite(w) for w in weights.values()):
            raise ValueError("weights must be finite and at least 0")
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "source string, weight double")
        weighted = (sizes.alias("s").join(F.broadcast(given.alias("w")), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
                    .select("s.source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    total = weighted.agg(F.sum("size").alias("all_size"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("all_weight"))
    return weighted.crossJoin(F.broadcast(total)).select(
        "source", "size", (F.col("weight") / F.col("all_weight")).alias("share"),
        F.when(F.col("size") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size"))
        .otherwise(F.lit(1.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2 and so on, to where they no longer differ from 1.

    The terms are summed from their logarithms, as exp(-rate) is 0 for large rates.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    walked = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums")),
        lambda a, k: F.struct(
            (a["log"] + F.log(rate / k)).alias("log"),
            F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + F.exp(a["log"] + F.log(rate / k)))).alias("sums")))
    return F.when(rate > 0, walked["sums"]).otherwise(F.array(F.lit(1.0)))


def mixed(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 17) -> DataFrame:
    """Rows of docs, each repeated by its Poisson count, in a random order over the whole corpus.

    docs needs doc_id, text and source; all columns are kept.  NULL is a source
    of its own.  Equal rows of one document share their draw.  An empty table
    gives an empty one.
    """
    rates = repetition_rates(docs.select("text", "source"), weights)
    steps = Workspace(docs.sparkSession, "mixture").write(
        rates.select(F.col("source").alias("name"), poisson_steps(F.col("rate")).alias("steps")), "rates")
    rows = docs.select(F.struct("*").alias("doc"))
    uniform = F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    drawn = rows.join(steps, F.col("doc.source").eqNullSafe(F.col("name"))).select(
        "doc", F.size(F.filter("steps", lambda s: s <= uniform)).alias("count"))
    place = F.xxhash64("doc.doc_id", "doc.text", "copy", F.lit(seed + 1))
    return (drawn.where("count > 0").select("doc", F.explode(F.sequence(F.lit(1), "count")).alias("copy"))
            .withColumn("place", place).repartition("place").sortWithinPartitions("place").select("doc.*"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned, towards more even shares."""
    return mixed(spark.read.parquet(f"{sf_dir}/documents.parquet"))
