"""Toxicity of texts by a support vector machine on gapped subsequences of characters.

The kernel of two words sums over the three- and four-letter subsequences that
both hold, each damped by the gaps within it, so an insult keeps most of its
similarity when characters are inserted or endings change.  Landmark words give
the Nystroem map of that kernel, in which a linear machine is trained.  Because
the kernel is an inner product over subsequences, the trained machine is one
weight per subsequence: scoring costs a few table reads per character.

Labels belong to whole texts.  The text's score is that of its worst word, and
the words that make a text toxic are found in turn with the machine.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygl.llm.words import text_blocks

#: Labelled texts of each kind that the machine learns from; the smallest hashes of the ids count.
TRAINING_TEXTS = 2500
#: Most words that span the Nystroem map, and rounds of adding the clean words that score highest.
LANDMARKS = 600
ROUNDS = 4
TOXIC_SCORE = 0.7

_TABLE_BITS = 20
_DECAY = 0.6
#: Places of a subsequence's letters, counted from the first one.
_SHAPES = [(0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)]

#: Letters stay, blanks end a word, and digits and signs are dropped, as in "i-d-i-o-t".
_DROPPED = 255
_LETTER = np.full(256, _DROPPED, np.uint8)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:255] = np.arange(128, 255)
_LETTER[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0


class WordFeatures:
    """The words of some texts, and the damped subsequences of each as cells of a hashed table."""

    def __init__(self, texts: pa.Array):
        lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        ended = pc.binary_join_element_wise(lower, *(pa.scalar(x, pa.large_string()) for x in ("", " ")))
        offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
        letters = _LETTER[np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
        keep = letters < _DROPPED
        kept = np.flatnonzero(keep)
        letters = letters[kept]
        single = (letters > 0) | (np.append(0, letters[:-1]) > 0)
        letters, kept = letters[single], kept[single]
        self.letters = np.concatenate([np.zeros(1, np.uint8), letters, np.zeros(5, np.uint8)])
        begins = np.append(False, (self.letters[1:] > 0) & (self.letters[:-1] == 0))
        self.word = np.cumsum(begins) - 1
        self.starts = np.flatnonzero(begins)
        #: Text i holds the words first[i] to first[i + 1] - 1.
        self.first = np.searchsorted(kept[self.starts - 1], offsets - offsets[0])

    def cells(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each shape: the word, the table cell and the damping of every subsequence; a word's start is a letter too."""
        n = len(self.letters) - 5
        owner = self.word[:n] + (self.letters[:n] == 0)
        coded = (self.letters.astype(np.uint64) + np.uint64(1))
        for shape in _SHAPES:
            last = shape[-1]
            at = np.flatnonzero((self.letters[last:n + last] > 0) & (self.word[last:n + last] == owner))
            code = np.full(len(at), len(shape), np.uint64)
            for place in shape:
                code = (code << np.uint64(8)) + coded[at + place]
            code *= np.uint64(0x9E3779B97F4A7C15)
            yield owner[at], (code >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), _DECAY ** (last + 1 - len(shape))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """For each word, the table's weights over its subsequences, divided by the word's norm."""
        total, norm = np.zeros(len(self.starts)), np.full(len(self.starts), 1e-9)
        for word, cell, damping in self.cells():
            total += np.bincount(word, weights[cell], len(total)) * damping
            norm += np.bincount(word, minlength=len(total)) * damping ** 2
        return total / np.sqrt(norm)


def fitted_weights(positive: list[str], negative: list[str]) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias of the machine that tells some words from others."""
    words = positive + negative
    target = np.append(np.ones(len(positive)), -np.ones(len(negative)))
    features = WordFeatures(pa.array(words))
    parts = [(w, c, np.full(len(w), d)) for w, c, d in features.cells()]
    word, cell, value = (np.concatenate(x) for x in zip(*parts))
    value /= np.sqrt(np.bincount(word, value ** 2, len(words)))[word]
    spread = np.linspace(0, 1, LANDMARKS // 2)
    landmarks = np.unique(np.concatenate([spread * (len(positive) - 1), len(positive) + spread * (len(negative) - 1)]).astype(int))
    kernel = np.zeros((len(words), len(landmarks)))
    order = np.argsort(word, kind="stable")
    borders = np.searchsorted(word[order], np.arange(len(words) + 1))
    table = np.zeros(1 << _TABLE_BITS)
    for j, landmark in enumerate(landmarks):
        own = order[borders[landmark]:borders[landmark + 1]]
        np.add.at(table, cell[own], value[own])
        kernel[:, j] = np.bincount(word, value * table[cell], len(words))
        table[cell[own]] = 0
    values, vectors = np.linalg.eigh(kernel[landmarks] + 1e-6 * np.eye(len(landmarks)))
    good = values > 1e-6
    project = vectors[:, good] / np.sqrt(values[good])
    mapped = np.column_stack([kernel @ project, np.ones(len(words))])

    # Squared hinge loss, both classes of equal weight, by Newton steps on the words inside the margin.
    cost = np.where(target > 0, 1 / len(positive), 1 / len(negative)) * len(words) * 50
    w = np.zeros(mapped.shape[1])
    for _ in range(30):
        inside = target * (mapped @ w) < 1
        active, c = mapped[inside], cost[inside]
        following = np.linalg.solve(np.eye(len(w)) + (active.T * c) @ active, active.T @ (c * target[inside]))
        if np.allclose(following, w, atol=1e-8):
            break
        w = following
    alpha = project @ w[:-1]
    for j, landmark in enumerate(landmarks):
        own = order[borders[landmark]:borders[landmark + 1]]
        np.add.at(table, cell[own], alpha[j] * value[own])
    return table, w[-1]


@dataclass(frozen=True)
class ToxicityModel:
    """Subsequence weights and a bias; None where the labels show only one kind of text."""

    weights: np.ndarray | None
    bias: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text the score of its worst word, from 0 to 1; 0 for a text without words."""
        out = np.zeros(len(texts))
        if self.weights is None:
            return out
        features = WordFeatures(texts)
        full = np.flatnonzero(features.first[1:] > features.first[:-1])
        if len(full):
            worst = np.maximum.reduceat(features.scores(self.weights), features.first[:-1][full]) + self.bias
            out[full] = 1 / (1 + np.exp(-4 * np.clip(worst, -9, 9)))
        return out


def _distinct_words(text: str | None) -> set[str]:
    letters = (text or "").lower().translate(_NO_SIGNS)
    return set(letters.split())


_NO_SIGNS = {c: None for c in [*range(33, 97), *range(123, 128)]}


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Learn from labelled texts.

    Witnesses are words that no clean text holds: first the one in most toxic
    texts, then the one in most of those left, and so on.  A word of explained
    texts counts too if chance hardly keeps it out of clean texts and its texts are
    unlike, with three different witnesses.  Clean words enter in rounds, the ones that score highest first.
    """
    bad, clean, vocabulary = Counter(), Counter(), []
    for text, label in dict(zip(texts, toxic)).items():
        words = _distinct_words(text)
        (bad if label else clean).update(words)
        if label:
            vocabulary.append(words)
    if not vocabulary or not clean:
        return ToxicityModel(None)
    # Copies of one toxic text share all their words; the most frequent word left explains them first.
    holders: dict[str, set[int]] = {}
    for i, words in enumerate(vocabulary):
        for w in words:
            if bad[w] > 1 and not clean[w]:
                holders.setdefault(w, set()).add(i)
    witnesses, left = set(), [(-len(h), -bad[w], w) for w, h in holders.items()]
    explained: dict[int, str] = {}
    share = len(vocabulary) / len(set(texts))
    heapq.heapify(left)
    while left:
        size, count, word = heapq.heappop(left)
        fresh = len(holders[word] - explained.keys())
        if fresh < -size:
            heapq.heappush(left, (-fresh, count, word))
            continue
        if fresh:
            witnesses.add(word)
            explained.update(dict.fromkeys(holders[word] - explained.keys(), word))
        elif share ** len(holders[word]) < 1e-5 and len({explained[i] for i in holders[word]}) >= 3:
            witnesses.add(word)
    positive, known = sorted(witnesses), sorted(clean)
    if not positive:
        return ToxicityModel(None)
    negative = known[::max(1, len(known) // 1500)]
    everything = WordFeatures(pa.array(known))
    chosen = set(negative)
    for _ in range(ROUNDS):
        weights, bias = fitted_weights(positive, negative)
        scores = everything.scores(weights) + bias
        hard = [known[i] for i in np.argsort(-scores)[:1000] if scores[i] > -0.8 and known[i] not in chosen]
        if not hard:
            break
        chosen.update(hard)
        negative += hard
    return ToxicityModel(weights.astype(np.float32), float(bias))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, column: str = "text", output: str = "toxicity") -> DataFrame:
    """Rows of docs with the toxicity of a text column, from 0 to 1; an earlier column of that name is replaced."""
    kept = [f for f in docs.schema.fields if f.name != output]
    schema = T.StructType([*kept, T.StructField(output, T.DoubleType())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, column):
            rows = {f.name: block.rows.column(f.name) for f in kept}
            yield pa.record_batch(rows | {output: pa.array(model.score(block.rows.column(column)))})

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(score, schema)


def training_sample(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> tuple[list[str | None], list[int]]:
    """Texts and labels of at most `texts` toxic and as many clean documents, those with the smallest hashes of doc_id."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts) for kind in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")).orderBy("doc_id").toArrow())
    return rows["text"].to_pylist(), rows["toxic"].to_pylist()


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(remainder != 1)
    model = train(*training_sample(docs, labels))
    return toxicity_scores(docs, model, output="score").select(
        "doc_id", (remainder == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
