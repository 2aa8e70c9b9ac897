"""Groups of documents whose sets of word n-grams are alike.

Two documents link when the Jaccard similarity of their sets reaches a
threshold; linked documents form components.  Documents are never compared all
with all:

1. Equal sets collapse into one node.
2. Each node enters tiles named by agreement of a few minimum hashes.  The number
   of tiles makes the chance that a linkable pair shares none at most MISS.
3. Within a tile, nodes in order of size are compared with a 256-bit parity
   signature: the bits that differ bound the overlap from above, and sizes that
   differ too much rule a pair out.  What stays forms candidate groups.
4. Each candidate group gets its whole n-gram sets once, cut into size bands and
   tiles where it is large, and sorted-array intersection decides every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygl.llm.components import connected_components
from paygl.llm.shared import Workspace
from paygl.llm.words import TextBlock, hashed_words, mix, text_blocks

MISS = 1e-9
SIGNATURE_BITS = 256
#: N-grams that one exact comparison task holds before its group is cut into tiles.
TILE_NGRAMS = 4_000_000


def ngram_sets(block: TextBlock, width: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text of fewer words has its whole sequence as one."""
    words = hashed_words(block)
    n = len(words.hashes)
    grams = np.zeros(max(0, n - width + 1), np.uint64)
    for k in range(width):
        grams = mix(grams + words.hashes[k:k + len(grams)])
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(grams[a:b - width + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for h in words.hashes[a:b]:
                short = mix(short + h)
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def tile_shape(percent: int) -> tuple[int, int]:
    """Minimum hashes per tile key, and keys per document, for a similarity of percent / 100."""
    if percent >= 100:
        return 1, 1
    rows = max(1, round(math.log(0.55) / math.log(percent / 100)))
    return rows, math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** rows)))


def tile_keys(sets: list[np.ndarray], rows: int, keys: int) -> np.ndarray:
    """An array of keys for each of the non-empty sets."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * rows * keys + 1, dtype=np.uint64)).astype(np.uint32)
    out = np.zeros((len(sets), keys), np.uint64)
    for j in range(keys):
        key = np.full(len(sets), j, np.uint64)
        for i in range(rows):
            at = 2 * (j * rows + i)
            hashed = low * (seeds[at] | np.uint32(1)) + seeds[at + 1]
            hashed ^= hashed >> np.uint32(15)
            hashed *= np.uint32(0x2C1B3C6D)
            key = mix(key + np.minimum.reduceat(hashed, starts))
        out[:, j] = key
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set a row of bits; a bit is the parity of the n-grams that hash to it."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = owner * SIGNATURE_BITS + (np.concatenate(sets) % np.uint64(SIGNATURE_BITS)).astype(np.int64)
    parity = np.bincount(place, minlength=len(sets) * SIGNATURE_BITS).astype(np.uint8) & 1
    return np.packbits(parity.reshape(len(sets), SIGNATURE_BITS), axis=1)


def may_link(size_a, size_b, bits_a, bits_b, percent: int):
    """Whether sizes and signatures allow the similarity: differing bits are at most the n-grams not shared."""
    differing = np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)
    return ((100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b))
            & (differing * (100 + percent) <= (100 - percent) * (size_a + size_b)))


def _described(width: int, percent: int):
    rows, keys = tile_shape(percent)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = ngram_sets(block, width)
            full = [i for i, s in enumerate(sets) if len(s)]
            names, bits, tiles = np.zeros((len(sets), 2), np.int64), [None] * len(sets), [None] * len(sets)
            if full:
                filled = [sets[i] for i in full]
                for i, b, k in zip(full, signatures(filled), tile_keys(filled, rows, keys).astype(np.int64)):
                    bits[i], tiles[i] = b.tobytes(), k
                starts = np.cumsum([0] + [len(s) for s in filled[:-1]])
                joined = np.concatenate(filled)
                names[full, 0] = np.add.reduceat(joined, starts).astype(np.int64)
                names[full, 1] = np.bitwise_xor.reduceat(mix(joined), starts).astype(np.int64)
            yield pa.record_batch({
                "doc_id": block.rows.column("doc_id").cast(pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "name_a": pa.array(names[:, 0]), "name_b": pa.array(names[:, 1]),
                "bits": pa.array(bits, pa.binary()), "tiles": pa.array(tiles, pa.list_(pa.int64()))})

    return describe


def _tile_candidates(percent: int):
    """Links between nodes of one tile that sizes and signatures allow; rows come sorted by tile and size."""

    def within(ids, sizes, bits) -> Iterator[tuple[int, int]]:
        waiting = np.arange(len(ids))
        while len(waiting) > 1:
            front, waiting = [waiting[0]], waiting[1:]
            while front and len(waiting):
                at = front.pop()
                near = may_link(sizes[at], sizes[waiting], bits[at], bits[waiting], percent)
                yield from ((int(ids[at]), int(ids[w])) for w in waiting[near])
                front.extend(waiting[near])
                waiting = waiting[~near]

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> pa.RecordBatch:
            tiles, ids, sizes = (table.column(c).to_numpy() for c in ("tile", "id", "n_shingles"))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
            begins = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1]))
            lengths = np.diff(np.append(begins, len(tiles)))
            first = np.repeat(begins, lengths)
            near = may_link(sizes[first], sizes, bits[first], bits, percent)
            near[begins] = False
            links = [(ids[first[near]], ids[near])]
            whole = np.add.reduceat(near, begins) == lengths - 1
            for a, n in zip(begins[~whole], lengths[~whole]):
                if found := list(within(ids[a:a + n], sizes[a:a + n], bits[a:a + n])):
                    links.append(tuple(np.array(found, np.int64).T))
            return pa.record_batch({"a": np.concatenate([x[0] for x in links]), "b": np.concatenate([x[1] for x in links])})

        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = batch.column("tile").to_numpy()
            cut = int(np.searchsorted(tiles, tiles[-1]))
            if cut or (held and held[-1].column("tile")[-1].as_py() != tiles[-1]):
                yield flush(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield flush(pa.Table.from_batches(held))

    return candidates


def exact_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span the components of these documents, decided by the sizes of exact intersections.

    Walks each component from its first document: one pass over the sets not yet
    reached gives the intersections of a document with all of them.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    bits = signatures([sets[i] for i in order]).view(np.uint64)
    waiting, links = np.arange(len(order)), []
    while len(waiting) > 1:
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            at = front.pop()
            own = sets[order[at]]
            possible = np.flatnonzero(may_link(sizes[at], sizes[waiting], bits[at], bits[waiting], percent))
            if not len(possible):
                continue
            others = [sets[order[w]] for w in waiting[possible]]
            joined = np.concatenate(others)
            place = np.searchsorted(own, joined)
            place[place == len(own)] = 0
            shared = np.add.reduceat(own[place] == joined, np.cumsum([0] + [len(s) for s in others[:-1]]), dtype=np.int64)
            linked = possible[100 * shared >= percent * (sizes[at] + sizes[waiting[possible]] - shared)]
            links.extend((int(ids[order[at]]), int(ids[order[w]])) for w in waiting[linked])
            front.extend(waiting[linked])
            waiting = np.delete(waiting, linked)
    return links


def _sets_of(width: int):
    def sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.record_batch({
                "id": block.rows.column("id"), "spot": block.rows.column("spot"),
                "grams": pa.array([s.tobytes() for s in ngram_sets(block, width)], pa.binary())})

    return sets_of


def _exact(percent: int):
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets = [], []
        for batch in batches:
            ids.append(batch.column("id").to_numpy())
            sets += [np.frombuffer(x.as_py(), np.uint64) for x in batch.column("grams")]
        keep = [i for i, s in enumerate(sets) if len(s)]
        found = exact_links(np.concatenate(ids)[keep], [sets[i] for i in keep], percent)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})

    return exact


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of docs: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    docs needs doc_id and text; other columns are ignored.  NULL and blank texts
    have no n-grams and link with nothing.  Rows that share a doc_id count as one
    document with the links of all of them.  A row without doc_id gets its size
    and no component.
    """
    spark: SparkSession = docs.sparkSession
    workspace = Workspace(spark, "similar-documents")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = workspace.write(texts.mapInArrow(
        _described(width, percent),
        "doc_id long, n_shingles long, name_a long, name_b long, bits binary, tiles array<long>"), "described")
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")

    name = ["name_a", "name_b", "n_shingles"]
    nodes = filled.groupBy(*name).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"),
                                      F.first("bits").alias("bits"), F.first("tiles").alias("tiles"))
    nodes = workspace.write(nodes, "nodes")
    copies = (filled.select("doc_id", *name).join(nodes.where("copies > 1").select("id", *name), name)
              .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))

    tiled = (nodes.select("id", "n_shingles", "bits", F.explode("tiles").alias("tile"))
             .repartition("tile").sortWithinPartitions("tile", "n_shingles"))
    candidates = connected_components(tiled.mapInArrow(_tile_candidates(percent), "a long, b long"), workspace)
    members = candidates.join(nodes.select("id", "n_shingles"), "id")

    load = members.groupBy("component").agg(F.sum("n_shingles").alias("load"))
    band = F.floor(F.log("n_shingles") / F.lit(-math.log(min(percent, 99) / 100)))
    banded = members.join(load, "component").select(
        "id", "component", "load",
        F.when(F.col("load") > TILE_NGRAMS, band).otherwise(0).alias("band"),
        F.ceil(F.col("load") / TILE_NGRAMS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    # A row of a large group meets every part of its own size band and of the two beside it.
    mates = F.expr("""flatten(transform(sequence(-1, 1), s -> transform(sequence(0, parts - 1), p ->
        struct(component, least(band, band + s) AS low, abs(s) AS step,
               CASE WHEN s = 0 THEN least(part, p) WHEN s > 0 THEN part ELSE p END AS one,
               CASE WHEN s = 0 THEN greatest(part, p) WHEN s > 0 THEN p ELSE part END AS two))))""")
    alone = F.expr("array(struct(component, band AS low, 0 AS step, 0 AS one, 0 AS two))")
    spots = banded.withColumn("part", part).select(
        F.col("id").alias("doc_id"), F.when(F.col("parts") > 1, mates).otherwise(alone).alias("spots"))
    grams = (texts.join(spots, "doc_id").select(F.col("doc_id").alias("id"), "text", F.explode("spots").alias("spot"))
             .mapInArrow(_sets_of(width), "id long, spot struct<component:long,low:long,step:int,one:int,two:int>, grams binary"))
    links = grams.groupBy("spot").applyInArrow(_exact(percent), "a long, b long")

    components = connected_components(links.union(copies), workspace)
    return (described.select("doc_id", "n_shingles")
            .join(components.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
