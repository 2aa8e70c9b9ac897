"""Alignment of the tokens that two tokenizers cut the same texts into.

Each tokenizer's tokens are the rows of an incidence matrix whose columns are the
bytes of the texts.  The product of one with the other's transpose links tokens
that overlap, and a run of links without a common border is a group: the shortest
stretches of text that both tokenizers cut out whole.  The product of two
incidences of token ids and groups then gives the ids that share groups, and how
often.  All of it is exact at every length of text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from paygl.llm.bpe import byte_letters
from paygl.llm.incidence import Incidence
from paygl.llm.shared import Workspace
from paygl.llm.words import text_blocks

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Text bytes that are aligned at once.
BLOCK_BYTES = 1 << 18
#: How the byte-level vocabulary's tokenizer splits texts into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair of ids with at least this share of all links has its count sent to every task: at most 1 / share pairs.
FREQUENT_SHARE = 2.0 ** -17

ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, alignment string, links array<struct<a:int,b:int,times:long>>"


@dataclass(frozen=True)
class TokenizerPair:
    """The files of a byte-level vocabulary (a) and of a piece vocabulary with byte fallback (b), which set a blank before each text."""

    byte_level: str
    pieces: bytes

    @classmethod
    def load(cls, folder: str | None = None) -> TokenizerPair:
        """Read both from a folder, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
            return cls(a.read(), b.read())


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, pair: TokenizerPair):
        byte = {letter: i for i, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in json.loads(pair.byte_level)["model"]["vocab"].items()}
        # Ids follow the order of the merges, so that they serve as ranks; special tokens are plain text.
        self.first = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for spelled, i in ranks.items():
            self.first_bytes[i] = spelled
        self.byte_level = pair.byte_level
        self.second = SentencePieceProcessor(model_proto=pair.pieces)
        pieces = range(self.second.get_piece_size())
        self.second_bytes = [bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i)
                             else self.second.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.sizes = [np.array([len(x) for x in spelled], np.int64) for spelled in (self.first_bytes, self.second_bytes)]
        self.labels = [f"{i}{mark}" for i in range(max(len(self.first_bytes), len(pieces))) for mark in ",|;"]

    @cached_property
    def patient(self) -> Tokenizer:
        """The same vocabulary in a slower library, which takes white space of any length."""
        tokenizer = Tokenizer.from_str(self.byte_level)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def first_ids(self, text: str) -> np.ndarray:
        try:
            return self.first.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its pattern gives up on a million blanks in a row
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Ids of a and of b for each text; none on both sides where b's tokens don't spell a blank and the text, as a's always do."""
        second = self.second.encode([t or "" for t in texts], num_threads=1)
        first = []
        for i, text in enumerate(texts):
            if text and b"".join(map(self.second_bytes.__getitem__, second[i])) == b" " + text.encode():
                first.append(self.first_ids(" " + text))
            else:
                first.append(np.zeros(0, np.uint32))
                second[i] = []
        return first, second

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns of ALIGNMENT for some texts."""
        first, second = self.tokens(texts)
        a, a_text, a_bytes = _flat(first, self.sizes[0])
        b, b_text, b_bytes = _flat(second, self.sizes[1])
        overlaps = a_bytes @ b_bytes.transposed()
        rows, columns = overlaps.rows, overlaps.columns
        fresh = np.append(True, (rows[1:] != rows[:-1]) & (columns[1:] != columns[:-1]))[:len(rows)]
        number = np.cumsum(fresh) - 1
        a_group, b_group = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_group[rows], b_group[columns] = number, number
        groups = int(fresh.sum())
        in_a, in_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        group_text = np.zeros(groups, np.int64)
        group_text[a_group] = a_text

        # A text's ids are rows of their own, so that the product counts links text by text.
        ids, row = np.unique(a_text * len(self.first_bytes) + a, return_inverse=True)
        ones = np.ones(max(len(a), len(b)), np.int64)
        links = (Incidence.of(row, a_group, ones[:len(a)], len(ids), groups)
                 @ Incidence.of(b_group, b, ones[:len(b)], groups, len(self.second_bytes)))
        owner, own_id = np.divmod(ids, len(self.first_bytes))
        link_row = links.rows
        borders = np.searchsorted(owner[link_row], np.arange(len(texts) + 1))
        pairs = pa.StructArray.from_arrays(
            [pa.array(own_id[link_row].astype(np.int32)), pa.array(links.columns.astype(np.int32)), pa.array(links.values)], ["a", "b", "times"])

        def per_text(owners: np.ndarray, weights: np.ndarray | None = None) -> pa.Array:
            counts = np.zeros(len(texts), np.int64)
            np.add.at(counts, owners, 1 if weights is None else weights)
            return pa.array(counts)

        return {"n_a": pa.array([len(x) for x in first], pa.int64()), "n_b": pa.array([len(x) for x in second], pa.int64()),
                "n_groups": per_text(group_text), "n_links": per_text(group_text, in_a * in_b),
                "alignment": pa.array(self._spelled(first, second, (a, a_group, in_a), (b, b_group, in_b)), pa.string()),
                "links": pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pairs)}

    def _spelled(self, first: list[np.ndarray], second: list[list[int]], a_side: tuple, b_side: tuple) -> list[str]:
        """Each text's groups as a's ids, a bar and b's ids; groups part at semicolons."""
        (a, a_group, in_a), (b, b_group, in_b) = a_side, b_side
        label = np.zeros(len(a) + len(b), np.int64)
        before_a, before_b = np.cumsum(in_b) - in_b, np.cumsum(in_a)
        ends = np.append(True, a_group[1:] != a_group[:-1])[1:], np.append(True, b_group[1:] != b_group[:-1])[1:]
        label[np.arange(len(a)) + before_a[a_group]] = 3 * a + np.append(ends[0], True)[:len(a)]
        label[np.arange(len(b)) + before_b[b_group]] = 3 * b + 2 * np.append(ends[1], True)[:len(b)]
        words, at, out = list(map(self.labels.__getitem__, label.tolist())), 0, []
        for x, y in zip(first, second):
            end = at + len(x) + len(y)
            out.append("".join(words[at:end])[:-1])
            at = end
        return out


def _flat(ids: list[np.ndarray] | list[list[int]], token_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, Incidence]:
    """All ids in a row, the text of each, and their incidence with the bytes of all texts."""
    counts = [len(x) for x in ids]
    flat = (np.concatenate(ids).astype(np.int64) if isinstance(ids[0], np.ndarray)
            else np.fromiter(chain.from_iterable(ids), np.int64, sum(counts)))
    sizes = token_sizes[flat]
    ends = np.append(0, np.cumsum(sizes))
    covered = np.arange(ends[-1])
    return flat, np.repeat(np.arange(len(ids)), counts), Incidence(ends, covered, np.ones(len(covered), np.int64), len(covered))


def aligned_texts(docs: DataFrame, tokenizers: TokenizerPair, column: str = "text") -> DataFrame:
    """Rows of docs, without the text, with the alignment of their tokens.

    alignment has the groups in text order as "a1,a2|b1;a3|b2,b3", with decimal ids;
    links has each pair of ids that share groups, with the number of token pairs.
    NULL and empty texts, and those that a tokenizer changes, have no tokens: counts
    are 0, alignment is empty.  Repeated rows stay; an empty table gives an empty one.
    Earlier columns named as an output are replaced.  Rows stay where they are.
    """
    added = T.StructType.fromDDL(ALIGNMENT)
    kept = [f for f in docs.schema.fields if f.name not in (column, *added.names)]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers)
        for block in text_blocks(batches, "_text", BLOCK_BYTES):
            out = aligner.align(block.rows.column("_text").to_pylist())
            yield pa.record_batch([*(block.rows.column(i) for i in range(len(kept))), *out.values()], [*(f.name for f in kept), *out])

    return docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(f"`{column}`").alias("_text")).mapInArrow(
        align, T.StructType([*kept, *added]))


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """Aligned texts with how common their links are in the whole corpus, in place of the links.

    A pair of ids counts once for each row that links it.  count_sum adds up the
    counts of a text's links; n_best is how many of them have the highest count of
    their a id, ties included.  Counts of the few frequent pairs go to every task,
    the others meet their links in a shuffle, where none of them is common enough
    to burden one task.
    """
    workspace = Workspace(aligned.sparkSession, "token-alignment")
    rows = workspace.write(aligned.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("links"))
    counts = workspace.write(links.groupBy("a", "b").agg(F.count("*").alias("n")), "counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # as many rows as a's vocabulary has tokens, at most
    total = counts.agg(F.sum("n")).first()[0] or 0
    rated = counts.join(F.broadcast(highest), "a").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))
    frequent = F.broadcast(rated.where(F.col("n") >= total * FREQUENT_SHARE))

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                         F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    rare = rated.where(F.col("n") < total * FREQUENT_SHARE)
    both = sums(links.join(frequent, ["a", "b"])).union(
        sums(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"])))
    scores = both.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links").join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document, with a digest of the aligned groups."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2("alignment", 256))
    aligned = aligned_texts(docs, TokenizerPair.load()).withColumn("groups_sha256", digest).drop("alignment")
    return with_corpus_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
