"""Shards by a plain walk down the tree, movement between clusters, and slots."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paygl.llm.sharding import Shard, cluster, shard_of, sharded

MIXED = [Shard("north", "a", 0, 2.0), Shard("north", "a", 1, 1.0), Shard("north", "b", 2, 1.0), Shard("south", "a", 3, 4.0), Shard("south", "a", 4, 0.0)]


def placed(spark, shards, n=20000):
    return [r[0] for r in spark.range(n).select("id", shard_of(F.col("id"), shards).alias("shard")).orderBy("id").select("shard").collect()]


def test_rows_fall_to_shards_by_weight(spark):
    counts = Counter(placed(spark, MIXED))
    assert set(counts) == {0, 1, 2, 3}
    for shard in MIXED[:4]:
        assert abs(counts[shard.number] / 20000 - shard.weight / 8) < 5 * math.sqrt(0.25 / 20000)


def test_a_walk_down_the_tree_gives_the_same_shard(spark):
    names = sorted({s.region for s in MIXED} | {f"{s.region}/{s.rack}" for s in MIXED} | {f"{s.region}/{s.rack}/{s.number}" for s in MIXED})
    hashes = spark.range(200).select("id", *(F.xxhash64("id", F.lit(n)).alias(n) for n in names), shard_of(F.col("id"), MIXED).alias("shard"))
    for row in hashes.collect():
        def least(children):
            return min((-math.log(((row[name] & (1 << 52) - 1) + 0.5) / (1 << 52)) / w, name) for name, w in children.items() if w)[1]

        at = ""
        for depth in range(3):
            children = Counter()
            for s in MIXED:
                path = [s.region, s.rack, str(s.number)]
                if "/".join(path[:depth]) == at:
                    children["/".join(path[:depth + 1])] += s.weight
            at = least(children)
        assert row.shard == int(at.rsplit("/", 1)[1])


def test_only_subtrees_with_changed_weights_take_or_give_rows(spark):
    before, after = placed(spark, cluster(8)), placed(spark, cluster(9))
    moved = {(a, b) for a, b in zip(before, after) if a != b}
    assert {b for _, b in moved} == {8} and {a for a, _ in moved} == set(range(8))
    assert abs(after.count(8) / 20000 - 1 / 9) < 0.015
    heavier = placed(spark, [MIXED[0]._replace(weight=3.0), *MIXED[1:]])
    for a, b in zip(placed(spark, MIXED), heavier):
        assert a == b or b in (0, 1, 2) and (a == 3 or b in (0, 1))  # into the north; within it, into the rack that grew


def test_slots_are_gapless_and_odd_rows_are_kept(spark):
    ids = [None, None, *[7] * 500, *range(300)]
    table = spark.createDataFrame([(i, n, "own") for n, i in enumerate(ids)], "doc_id long, n long, slot string").repartition(7)
    got = sharded(table, "doc_id", cluster(8), cluster(9)).collect()
    assert sorted(r.n for r in got) == list(range(len(ids)))
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if r.doc_id == 7}) == len({r.shard for r in got if r.doc_id is None}) == 1
    assert sharded(table.limit(0), "doc_id", cluster(8)).count() == 0


def test_clusters_without_weight_or_with_equal_numbers_are_refused():
    for shards in ([Shard("a", "a", 0, 0.0)], [Shard("a", "a", 0), Shard("b", "a", 0)], [Shard("a", "a", 0, float("nan"))]):
        with pytest.raises(ValueError):
            shard_of(F.lit(1), shards)
