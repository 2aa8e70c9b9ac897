"""Removal of passages that an earlier document already has.

A passage is a run of at least MIN_WORDS words, wherever in its lines it begins and
ends.  Each such run holds a sample of its hashed word sequences, the same in every
document, so only the runs around samples that several documents share are compared.
Each document is aligned by patience diff with the first document that holds one of
its runs, never with all, and the words of aligned blocks go from the later one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygl.llm.shared import Workspace
from paygl.llm.words import TextBlock, hashed_words, mix, text_blocks

MIN_WORDS = 25
WORD = re.compile(r"[^ \t-\r]+")


def longest_order(places: list[int]) -> list[int]:
    """Numbers of the longest selection of places that never steps back, by patience sorting."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, place in enumerate(places):
        at = bisect_right(tails, place)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1], ends[at:at + 1] = [place], [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(n)
        n = before[n]
    return chain[::-1]


def aligned_blocks(later: np.ndarray, earlier: np.ndarray) -> list[tuple[int, int]]:
    """Blocks of the later text's runs that the earlier text has, each its first run and the one past its last.

    Runs are given as hashes.  Equal runs meet in the order in which they occur, and
    neighbours that stay neighbours form a block.  Blocks in the longest common
    order are aligned; the others, which moved or repeat, are aligned again.
    """
    order = np.argsort(earlier, kind="stable")
    known = earlier[order]
    left = np.flatnonzero(np.isin(later, known))
    found = []
    while len(left):
        hashes = later[left]
        begin = np.searchsorted(known, hashes)
        count = np.searchsorted(known, hashes, side="right") - begin
        by_hash = np.argsort(hashes, kind="stable")
        number = np.arange(len(left))
        heads = np.append(True, hashes[by_hash][1:] != hashes[by_hash][:-1])
        occurrence = np.empty(len(left), np.int64)
        occurrence[by_hash] = number - np.maximum.accumulate(np.where(heads, number, 0))
        places = order[begin + np.minimum(occurrence, count - 1)]
        starts = np.flatnonzero(np.append(True, (np.diff(left) != 1) | (np.diff(places) != 1)))
        ends = np.append(starts[1:], len(left))
        kept = np.ones(len(left), bool)
        for block in longest_order(places[starts].tolist()):
            a, b = int(starts[block]), int(ends[block])
            found.append((int(left[a]), int(left[b - 1]) + 1))
            kept[a:b] = False
        left = left[kept]
    return found


def without_words(text: str, gone: list[int]) -> str:
    """The text without the words at the given sorted places; lines that lose all their words go whole."""
    spans = [m.span() for m in WORD.finditer(text)]
    out, at, k = [], 0, 0
    while k < len(gone):
        first = last = gone[k]
        while k < len(gone) and gone[k] <= last + 1:
            last, k = gone[k], k + 1
        begin = spans[first - 1][1] if first else 0
        end = spans[last + 1][0] if last + 1 < len(spans) else len(text)
        before, after = text[begin:spans[first][0]], text[spans[last][1]:end]
        if end == len(text) or "\n" in after and first and "\n" not in before:
            gap = after
        elif "\n" in after:
            gap = before[:before.rfind("\n") + 1] + after[after.index("\n") + 1:]
        else:
            gap = before
        out += text[at:begin], gap
        at = end
    return "".join([*out, text[at:]])


def rolled(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the sequences of width words from each word on."""
    hashes = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(hashes)]
    return mix(hashes)


class Runs(NamedTuple):
    """All runs of some texts: their hashes, samples, and the text of each; text i has hashes[first[i]:first[i+1]]."""

    hashes: np.ndarray
    samples: np.ndarray
    owner: np.ndarray
    first: np.ndarray


def runs_of(block: TextBlock, min_words: int) -> Runs:
    """The runs of min_words words from each word on; a run's sample is the least hash of the shorter sequences in it."""
    words, first = hashed_words(block)
    counts = np.maximum(np.diff(first) - min_words + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    begins = np.append(0, np.cumsum(counts))
    if not len(owner):
        return Runs(np.zeros(0, np.uint64), np.zeros(0, np.uint64), owner, begins)
    at = np.arange(len(owner)) - begins[owner] + first[owner]
    width = min_words // 3 + 1
    short = rolled(words, width)
    n = len(words) - min_words + 1
    least = short[:n].copy()
    for k in range(1, min_words - width + 1):
        np.minimum(least, short[k:k + n], out=least)
    return Runs(rolled(words, min_words)[at], least[at], owner, begins)


def _samples(min_words: int):
    """Each text's samples, once where runs in a row agree."""
    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            runs = runs_of(block, min_words)
            least, owner = runs.samples, runs.owner
            new = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))[:len(least)]
            yield pa.record_batch({"name": block.rows.column("name").to_numpy()[owner[new]], "sample": least[new].astype(np.int64)})

    return sample


def _shared_runs(min_words: int):
    """The runs around each text's shared samples."""
    def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            runs = runs_of(block, min_words)
            shared = np.concatenate([np.isin(runs.samples[a:b].astype(np.int64), own) for a, b, own in zip(
                runs.first, runs.first[1:], (x.values.to_numpy() for x in block.rows.column("samples")))])
            rows = block.rows.select(["name", "doc_id"]).take(pa.array(runs.owner[shared]))
            yield pa.record_batch({"name": rows["name"], "doc_id": rows["doc_id"], "run": runs.hashes[shared].astype(np.int64)})

    return share


def _aligned(min_words: int):
    """Word ranges of the later texts that alignment finds in the earlier ones, as begins and ends in turn."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            later = runs_of(block, min_words)
            earlier = [runs_of(x, min_words).hashes for row in range(block.rows.num_rows)
                       for x in text_blocks([block.rows.slice(row, 1)], "first_text")]
            ranges = [[edge for a, b in aligned_blocks(later.hashes[begin:end], other) for edge in (a, b + min_words - 1)]
                      for begin, end, other in zip(later.first, later.first[1:], earlier)]
            yield pa.record_batch({"name": block.rows.column("name"), "ranges": pa.array(ranges, pa.list_(pa.int32()))})

    return align


def _shortened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            texts = []
            for text, ranges in zip(part["text"].to_pylist(), part["ranges"].to_pylist()):
                gone = np.unique(np.concatenate([np.arange(a, b) for a, b in zip(ranges[::2], ranges[1::2])]))
                texts.append(without_words(text, gone.tolist()))
            yield pa.record_batch({"name": part["name"], "kept": pa.array(texts, pa.string())})


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows of docs without the passages that a document with a smaller doc_id has; all columns are kept.

    A row whose text loses every word goes; blank and NULL texts stay as they are.
    Documents of one id are ordered by a hash of their texts; equal rows count as one.
    NULL ids come first.
    """
    workspace = Workspace(docs.sparkSession, "line-dedup")
    name = F.xxhash64("doc_id", "text")
    texts = docs.select(name.alias("name"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = Window.partitionBy("sample")
    sharing = (texts.select("name", "text").mapInArrow(_samples(min_words), "name long, sample long")
               .select("name", "sample", (F.min("name").over(same) < F.max("name").over(same)).alias("shared")).where("shared")
               .groupBy("name").agg(F.collect_set("sample").alias("samples")))
    # Copies of one text meet its first copy directly, and their runs stay out of the comparison.
    whole = texts.select("name", "doc_id", F.xxhash64("text").alias("twin"))
    first_copy = whole.groupBy("twin").agg(F.min(F.struct("doc_id", "name"))["name"].alias("first_copy"))
    copies = whole.join(first_copy, "twin").where("name <> first_copy").select("name", "first_copy").distinct()
    sharing = sharing.join(copies, "name", "left")
    # Merged at any size: with a table that only a small corpus lets Spark broadcast, cost would leap as the corpus grows.
    sides = workspace.write(texts.join(sharing.hint("merge"), "name").dropDuplicates(["name"]), "sharing")
    first = F.min(F.struct("doc_id", "name")).over(Window.partitionBy("run"))
    pairs = (sides.where("first_copy IS NULL").drop("first_copy").mapInArrow(_shared_runs(min_words), "name long, doc_id long, run long")
             .select("name", first["name"].alias("first_name")).where("name <> first_name").distinct()
             .union(sides.where("first_copy IS NOT NULL").select("name", "first_copy")))
    own = sides.select("name", "text")
    ranges = (pairs.join(own.toDF("first_name", "first_text"), "first_name").join(own, "name")
              .mapInArrow(_aligned(min_words), "name long, ranges array<int>")
              .where(F.size("ranges") > 0).groupBy("name").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))
    shortened = workspace.write(ranges.join(own, "name").mapInArrow(_shortened, "name long, kept string"), "shortened")

    rows = docs.select(F.struct("*").alias("doc"), name.alias("name")).join(shortened.hint("merge"), "name", "left")
    return (rows.where("kept IS NULL OR kept RLIKE '[^\\\\s]'").withColumn("text", F.coalesce("kept", "doc.text"))
            .select(*(F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns)))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without passages of 25 or more words that an earlier document has."""
    return without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
