"""Placement of rows on weighted shards that moves few rows when shards change.

Shards form a tree of regions and racks.  At each level a row draws a number for every
child from a hash of its key and the child's name, and goes down to the child
with the least draw; draws are exponential at the rate of the child's weight, the sum of
the shards below.  A changed weight moves rows only into the children that grew or
out of those that shrank, so other subtrees keep theirs.  Everything is a column
expression: a row's shard needs no other row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygl.llm.shared import Workspace


class Shard(NamedTuple):
    """A numbered shard, where it stands, and its weight: rows fall to shards in proportion."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def cluster(shards: int, base: int = 8) -> list[Shard]:
    """Equal shards: the first base in two regions of two racks, every later one in a region of its own.

    A region of its own takes rows from all others and no row changes places within them.
    """
    first = min(shards, base)
    placed = [Shard(f"region {2 * i // first}", f"rack {4 * i // first % 2}", i) for i in range(first)]
    return placed + [Shard(f"region of shard {i}", "rack 0", i) for i in range(base, shards)]


def _drawn(key: Column, children: Column) -> Column:
    """The child with the least draw; among equal draws the one whose name comes first."""
    def draw(child: Column) -> Column:
        uniform = (F.xxhash64(key, child["name"]).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """Number of the shard that a key falls to. NULL is a key like others."""
    if any(not 0 <= s.weight < float("inf") for s in shards) or not any(s.weight for s in shards):
        raise ValueError("weights must be finite and at least 0, and one of them more")
    if len({s.number for s in shards}) < len(shards):
        raise ValueError("shards need numbers of their own")
    tree: dict[str, dict[str, list[Shard]]] = {}
    for s in sorted(shards):
        if s.weight:
            tree.setdefault(s.region, {}).setdefault(s.rack, []).append(s)

    def node(name: str, weight: float, below: Column, called: str) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), below.alias(called))

    regions = []
    for region, racks in tree.items():
        own = [node(f"{region}/{rack}", sum(s.weight for s in leaves),
                    F.array(*(node(f"{region}/{rack}/{s.number}", s.weight, F.lit(s.number), "number") for s in leaves)), "shards")
               for rack, leaves in racks.items()]
        regions.append(node(region, sum(s.weight for leaves in racks.values() for s in leaves), F.array(*own), "racks"))
    return _drawn(key, _drawn(key, _drawn(key, F.array(*regions))["racks"])["shards"])["number"]


def sharded(rows: DataFrame, key: str, shards: Sequence[Shard], grown: Sequence[Shard] | None = None) -> DataFrame:
    """Rows with their shard, their slot in it, and their shard among the grown ones, if given.

    Slots count from 0 without gaps, in the order of the table as it was read.  Each
    part of the table is numbered by itself and starts where the parts before it
    end, so no task sees a whole shard.  Rows with one key share a shard, however
    many they are.  An empty table gives an empty one.  Earlier columns named
    shard, slot or grown_shard are replaced.
    """
    own = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    place = F.monotonically_increasing_id()
    table = Workspace(rows.sparkSession, "sharding").write(rows.select(
        F.struct(*own).alias("row"), shard_of(F.col(f"`{key}`"), shards).alias("shard"),
        (shard_of(F.col(f"`{key}`"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.shiftright(place, 33).alias("part"), place.alias("place")), "placed")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (table.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place"))
    return (table.withColumn("number", number).join(starts, ["shard", "part"])
            .select("row.*", "shard", (F.col("start") + F.col("number") - 1).alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place on eight shards, and where it goes when a ninth joins."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharded(docs, "doc_id", cluster(8), cluster(9)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
