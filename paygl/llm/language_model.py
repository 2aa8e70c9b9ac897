"""Log-probabilities of whole texts under a smoothed n-gram model of the corpus.

Every word, pair and triple of words in the training texts is counted, and every
count enters the score.  Sequences are dealt to shards by their first word, those
that begin with a common word by their first two.  Texts are written once as blocks of
tokens.  A block sends each shard its distinct sequences as a small trie; the shard adds
up all blocks' counts in a trie whose sorted children and pointers are Elias-Fano
sequences, and answers with them.  So no task holds more than its shard and a block.

A word's share after its context is its discounted count there, plus the weight
that the discounts leave times its share after the shorter context.  At the end of
that chain a known word has its discounted share of all tokens, and unknown words
the discounts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygl.llm.elias_fano import EliasFano
from paygl.llm.shared import Workspace
from paygl.llm.words import TextBlock, hashed_words, mix, text_blocks

DISCOUNT = 0.75
END = np.uint64(0x656E64)
#: Tokens of a block, which is counted before it is sent, and of a shard.
BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 21
#: Bits of a word's hash that tell it from others after the same context.
WORD_BITS = 40
#: A word that makes up this share of all tokens is common; there are at most 1 / COMMON of them.
COMMON = 0.001

BLOCK = "block long, words binary, texts binary, tokens long, train_tokens long, train_texts long, often array<long>, often_n array<long>"
MESSAGE = "shard int, block long, firsts binary, widths binary, words binary, counts binary"
#: One answer of each shard also has its number of distinct words and, for each common word, its tokens and followers there.
ANSWER = "shard int, block long, firsts binary, pairs binary, triples binary, distinct long, common_n array<long>, followers array<long>"


def text_tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, each text closed by END; text i holds tokens[first[i]:first[i + 1]]."""
    words = hashed_words(block)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit integers, with bytes of one rank side by side, as the high ones are mostly alike."""
    planes = np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def packed_words(hashes: np.ndarray) -> bytes:
    """Compressed hashes: the distinct ones by falling frequency, then each one's place among them."""
    distinct, place, n = np.unique(hashes.astype(np.int64), return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    table = packed(np.diff(distinct[order], prepend=0))
    return len(table).to_bytes(8, "little") + table + packed(rank[place])


def unpacked_words(data: bytes) -> np.ndarray:
    end = 8 + int.from_bytes(data[:8], "little")
    return np.cumsum(unpacked(data[8:end]))[unpacked(data[end:])]


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct non-negative codes, and each code's place among them."""
    if not len(codes):
        return codes, np.zeros(0, np.int64)
    bits = len(codes).bit_length()
    if int(codes.max()).bit_length() + bits < 64:  # sorting the codes with their places is faster than an argsort
        both = np.sort(codes << bits | np.arange(len(codes)))
        order, codes = both & ((1 << bits) - 1), both >> bits
    else:
        order = np.argsort(codes)
        codes = codes[order]
    new = np.append(True, codes[1:] != codes[:-1])
    place = np.empty(len(codes), np.int64)
    place[order] = np.cumsum(new) - 1
    return codes[new], place


def ranges(begins: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The places begins[i] to begins[i] + widths[i] of every i in turn."""
    return np.arange(widths.sum()) + np.repeat(begins - np.cumsum(widths) + widths, widths)


class Level(NamedTuple):
    """One level of a trie: sorted children as parent << 32 | word, and where each parent's begin."""

    children: EliasFano
    pointers: EliasFano
    followers: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, parents: int) -> Level:
        begins = np.searchsorted(codes >> 32, np.arange(parents + 1))
        return cls(EliasFano.of(codes), EliasFano.of(begins), np.diff(begins))

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Places of codes among the children, searched among their own parents' only; -1 where absent."""
        end = self.pointers.at((codes >> 32) + 1)
        at = self.children.successor(codes, self.pointers.at(codes >> 32), end)
        inside = np.flatnonzero(at < end)
        found = np.full(len(codes), -1)
        inside = inside[self.children.at(at[inside]) == codes[inside]]
        found[inside] = at[inside]
        return found


class Sequences(NamedTuple):
    """A block's distinct words, pairs and triples, dealt to shards.

    The token at pair_at[i] ends the pair pair[i], that at triple_at[i] the triple triple[i].  Pairs (first, second)
    are in the order of their shards, whose parts begin at cuts, and then of first; widths counts the triples of
    each, whose last words follow in third.
    """

    words: np.ndarray
    word: np.ndarray
    pair_at: np.ndarray
    pair: np.ndarray
    triple_at: np.ndarray
    triple: np.ndarray
    first: np.ndarray
    second: np.ndarray
    widths: np.ndarray
    third: np.ndarray
    cuts: np.ndarray


def sequences(tokens: np.ndarray, first: np.ndarray, shards: int, common: np.ndarray) -> Sequences:
    words, word = np.unique(tokens, return_inverse=True)
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    pair_at, triple_at = np.flatnonzero(place >= 1), np.flatnonzero(place >= 2)
    pairs, pair = distinct(word[pair_at - 1] << 32 | word[pair_at])
    before, after = pairs >> 32, pairs & 0xFFFFFFFF
    key = np.where(np.isin(words, common)[before], mix(words[before] ^ mix(words[after])), words[before])
    shard = ((key >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    moved = np.empty_like(order)
    moved[order] = np.arange(len(order))
    pair = moved[pair]
    ending = np.zeros(len(tokens), np.int64)
    ending[pair_at] = pair
    triples, triple = distinct(ending[triple_at - 1] << 32 | word[triple_at])
    return Sequences(words, word, pair_at, pair, triple_at, triple, before[order], after[order],
                     np.bincount(triples >> 32, minlength=len(pairs)), triples & 0xFFFFFFFF,
                     np.searchsorted(shard[order], np.arange(shards + 1)))


def heads(first: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where the pairs of another first word, or of another shard, begin."""
    new = np.append(True, first[1:] != first[:-1])[:len(first)]
    new[cuts[cuts < len(first)]] = True
    return np.flatnonzero(new)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [x.split() for x in schema.split(", ")]
    return pa.record_batch([pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows), fields)], [x[0] for x in fields])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens and lengths of texts that have BLOCK_TOKENS together, and the words that are common among them."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    number = TaskContext.get().partitionId() << 32

    def joined() -> pa.RecordBatch:
        tokens, texts = np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts], axis=1)
        words, n = np.unique(tokens, return_counts=True)
        often = n >= len(tokens) * COMMON / 2
        train = texts[2] == 0
        return _rows([(number, packed_words(tokens), packed(texts.ravel()), len(tokens), int(texts[3][train].sum()), int(train.sum()),
                       words[often].view(np.int64), n[often])], BLOCK)

    for block in text_blocks(batches):
        tokens, first = text_tokens(block)
        doc_id, held_out = block.rows.column("doc_id"), block.rows.column("held_out")
        parts.append((tokens, np.stack([doc_id.fill_null(0).to_numpy(), doc_id.is_valid().to_numpy(zero_copy_only=False),
                                        held_out.to_numpy(zero_copy_only=False), np.diff(first)]).astype(np.int64)))
        if sum(len(x[0]) for x in parts) >= BLOCK_TOKENS:
            yield joined()
            number += 1
            parts = []
    if parts:
        yield joined()


def _messages(shards: int, common: np.ndarray):
    def messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block its sequences and their counts in training texts, by shard."""
        for block, words, texts in (x.values() for batch in batches for i in range(batch.num_rows) for x in batch.slice(i, 1).to_pylist()):
            tokens = unpacked_words(words).view(np.uint64)
            _, _, held_out, lengths = unpacked(texts).reshape(4, -1)
            found = sequences(tokens, np.append(0, np.cumsum(lengths)), shards, common)
            train = np.repeat(held_out == 0, lengths)
            n_pairs = np.bincount(found.pair[train[found.pair_at]], minlength=len(found.first))
            n_triples = np.bincount(found.triple[train[found.triple_at]], minlength=len(found.third))
            short = (found.words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
            begins = np.append(0, np.cumsum(found.widths))
            out = []
            for k in np.flatnonzero(np.diff(found.cuts)).tolist():
                a, b = found.cuts[k:k + 2]
                own = slice(begins[a], begins[b])
                head = heads(found.first[a:b], np.zeros(0, np.int64))
                out.append((k, block, packed(np.diff(found.words[found.first[a:b][head]], prepend=np.uint64(0))),
                            packed(np.concatenate([np.diff(head, append=b - a), found.widths[a:b]])),
                            packed_words(short[np.concatenate([found.second[a:b], found.third[own]])]),
                            packed(np.concatenate([n_pairs[a:b], n_triples[own]]))))
            if out:
                yield _rows(out, MESSAGE)

    return messages


def _looked_up(codes: np.ndarray, n: np.ndarray, parents: int) -> tuple[Level, np.ndarray, np.ndarray]:
    """A level of the codes with a count, its children's counts, and each code's place in it (-1: absent)."""
    known = n > 0
    children, place = distinct(codes[known])
    level = Level.of(children, parents)
    at = np.full(len(codes), -1)
    at[known] = place
    others = np.flatnonzero(~known & (codes >= 0))
    at[others] = level.find(codes[others])
    return level, np.bincount(place, n[known], len(children)).astype(np.int64), at


def _counted(common: np.ndarray):
    def answers(shard: pa.Table) -> pa.Table:
        """Answers to the messages of one shard: counts and distinct followers of words and pairs, and counts of triples."""
        asked = shard.to_pylist()
        firsts = [np.cumsum(unpacked(x["firsts"]).view(np.uint64), dtype=np.uint64) for x in asked]
        widths, n = ([unpacked(x[c]) for x in asked] for c in ("widths", "counts"))
        pairs = [len(w) - len(f) for w, f in zip(widths, firsts)]

        def split(parts: list[np.ndarray], at: list[int]) -> tuple[np.ndarray, np.ndarray]:
            return np.concatenate([x[:i] for x, i in zip(parts, at)]), np.concatenate([x[i:] for x, i in zip(parts, at)])

        sizes = [len(f) for f in firsts]
        of_word, of_pair = split(widths, sizes)
        table, place = distinct(np.concatenate([unpacked_words(x["words"]) for x in asked]))
        second, third = split(np.split(place, np.cumsum([len(x) for x in n])[:-1]), pairs)
        n_pairs, n_triples = split(n, pairs)

        words, word = np.unique(np.concatenate(firsts), return_inverse=True)
        level, counts, pair = _looked_up(np.repeat(word, of_word) << 32 | second, n_pairs, len(words))
        totals = np.bincount(level.children.at(np.arange(len(counts))) >> 32, counts, len(words)).astype(np.int64)
        parent = np.repeat(pair, of_pair)
        last, last_counts, triple = _looked_up(np.where(parent < 0, -1, parent << 32 | third), n_triples, len(counts))
        counts, followers, last_counts = (np.append(x, 0) for x in (counts, last.followers, last_counts))  # place -1 reads the 0

        everywhere = np.isin(words, common)
        of_common = np.zeros((2, len(common)), np.int64)
        of_common[:, np.searchsorted(common, words[everywhere])] = totals[everywhere], level.followers[everywhere]
        shared = int(((totals > 0) & ~everywhere).sum()), *of_common
        out = []
        w = p = t = 0
        for x, size, own, every in zip(asked, sizes, pairs, n):
            r, q, z = word[w:w + size], pair[p:p + own], triple[t:t + len(every) - own]
            out.append((x["shard"], x["block"], packed(np.concatenate([totals[r], level.followers[r]])),
                        packed(np.concatenate([counts[q], followers[q]])), packed(last_counts[z]), *shared))
            w, p, t, shared = w + size, p + own, t + len(z), (None, None, None)
        return pa.Table.from_batches([_rows(out, ANSWER)])

    return answers


SUMS = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, unknown long"


def _scored(train_tokens: int, train_texts: int, shards: int, common: np.ndarray, common_counts: np.ndarray):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        """Sums over each text of one block, from its tokens and the answers of all shards."""
        (_, words, texts), = (x.values() for x in block.to_pylist())
        answers = sorted(answers.to_pylist(), key=lambda x: x["shard"])
        tokens = unpacked_words(words).view(np.uint64)
        doc_id, valid, held_out, lengths = unpacked(texts).reshape(4, -1)
        first = np.append(0, np.cumsum(lengths))
        found = sequences(tokens, first, shards, common)
        none = np.zeros((2, 0), np.int64)
        of_words, of_pairs = (np.concatenate([none, *(unpacked(x[c]).reshape(2, -1) for x in answers)], axis=1) for c in ("firsts", "pairs"))
        n_triples = np.concatenate([none[0], *(unpacked(x["triples"]) for x in answers)])

        totals, followers = of = np.zeros((2, len(found.words)), np.int64)
        of[:, found.first[heads(found.first, found.cuts)]] = of_words
        _, here, there = np.intersect1d(found.words, common, return_indices=True)
        of[:, here] = common_counts[:, there]
        totals[np.searchsorted(found.words, END)] = train_texts

        count = totals[found.word]
        known = count > 0
        share = np.where(known, (count - DISCOUNT) / max(1, train_tokens), 1.0)  # unknown words' share is put in later
        ending = np.zeros(len(tokens), np.int64)
        ending[found.pair_at] = found.pair
        context, longer = found.word[found.pair_at - 1], ending[found.triple_at - 1]
        for at, n, total, distinct_next in (
                (found.pair_at, of_pairs[0][found.pair], totals[context], followers[context]),
                (found.triple_at, n_triples[found.triple], of_pairs[0][longer], of_pairs[1][longer])):
            above = np.maximum(total, 1)
            left = np.where(total > 0, DISCOUNT * distinct_next / above, 1.0)
            share[at] = np.maximum(n - DISCOUNT, 0) / above + left * share[at]
        return pa.table({
            "doc_id": pa.array(doc_id, mask=valid == 0), "held_out": held_out.astype(bool), "n_tokens": lengths,
            "n_known": np.add.reduceat(known, first[:-1], dtype=np.int64), "base": np.add.reduceat(np.log10(count + 1.0), first[:-1]),
            "score": np.add.reduceat(np.log10(share), first[:-1]), "unknown": np.add.reduceat(~known, first[:-1], dtype=np.int64)})

    return score


def text_probabilities(docs: DataFrame, held_out: Column) -> DataFrame:
    """For each row of docs (doc_id, text) its log10 probabilities, learnt from the rows that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one
    shares of single words) and score (the n-gram model).  Every text ends with a
    token of its own, so a blank or NULL one has one token.  Without training
    texts both scores are 0.
    """
    workspace = Workspace(docs.sparkSession, "language-model")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = workspace.write(texts.mapInArrow(_blocks, BLOCK), "blocks")
    tokens, total, train_texts = (x or 0 for x in blocks.agg(F.sum("tokens"), F.sum("train_tokens"), F.sum("train_texts")).first())
    often = blocks.select(F.inline(F.arrays_zip("often", "often_n"))).groupBy("often").agg(F.sum("often_n").alias("n")).filter(F.col("n") >= COMMON * tokens).collect()
    common = np.sort(np.array([x["often"] for x in often], np.int64).view(np.uint64))

    shards = -(-tokens // SHARD_TOKENS) or 1
    blocks = blocks.select("block", "words", "texts")
    answers = workspace.write(blocks.mapInArrow(_messages(shards, common), MESSAGE).groupBy("shard").applyInArrow(_counted(common), ANSWER), "answers")
    common_counts = np.zeros((2, len(common)), np.int64)
    for place, *sums in (answers.select(F.posexplode(F.arrays_zip("common_n", "followers"))).groupBy("pos")
                         .agg(F.sum("col.common_n"), F.sum("col.followers")).collect()):
        common_counts[:, place] = sums
    distinct_words = (answers.agg(F.sum("distinct")).first()[0] or 0) + int((common_counts[0] > 0).sum()) + (train_texts > 0)

    score = _scored(total, train_texts, shards, common, common_counts)
    answers = answers.select("shard", "block", "firsts", "pairs", "triples")
    scored = workspace.write(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SUMS), "sums")
    unseen = math.log10(DISCOUNT * distinct_words / total) if total else 0.0
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(total + distinct_words + 1)).alias("base_score"),
        (F.col("score") + F.col("unknown") * unseen if total else F.lit(0.0)).alias("score"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return text_probabilities(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
