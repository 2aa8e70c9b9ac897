"""Byte-pair encoding of whole text columns with the vocabulary of an existing tokenizer, and decoding.

The distinct words of many documents are encoded together.  An index maps each
pair of neighbouring symbols to all its positions in these words; the ranks that
occur are applied in ascending order, each to all its positions at once, and only
the lists of the pairs beside a merge change.

Letters that Unicode 17 added count as letters here; tokenizers with older tables
take them for symbols.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygl.llm.words import text_blocks

WORD_VOCABULARY = "word_bpe_49k.json"
#: Text bytes whose distinct words share one index.
INDEX_BYTES = 8 << 20
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters, spare = {b: chr(b) for b in printable}, 0x100
    for b in range(256):
        if b not in letters:
            letters[b], spare = chr(spare), spare + 1
    return [letters[b] for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, merge rules by rank, and the strings that are tokens wherever they stand in a text."""

    tokens: list[str]
    special: dict[str, int]
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer file of lower-case words with an end-of-word suffix, as the tokenizers library writes it."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in {**ids, **special}.items():
            tokens[i] = token
        rules = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
        left, right, merged = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in rules)))
        pairs = left << 32 | right
        order = np.argsort(pairs)
        letters = byte_letters()
        return cls(tokens, special, np.array([ids[x] for x in letters], np.int32),
                   np.array([ids[x + suffix] for x in letters], np.int32), left, right, merged, pairs[order], order)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge rule for each pair of symbols; the number of rules where there is none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.ranks[at], len(self.pairs))


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and how many each word has."""
    data = [w.encode("utf-8") for w in words]
    sizes = np.array([len(x) for x in data], np.int64)
    if not len(words):
        return np.zeros(0, np.int32), sizes
    letters = np.frombuffer(b"".join(data), np.uint8)
    ends = np.cumsum(sizes) - 1
    symbols = vocabulary.first[letters]
    symbols[ends] = vocabulary.last[letters[ends]]
    following, previous = np.arange(1, len(letters) + 1), np.arange(-1, len(letters) - 1)
    following[ends], previous[np.append(0, ends[:-1] + 1)] = -1, -1

    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def note(places: np.ndarray) -> None:
        """Enter the pairs that start at these places."""
        places = places[following[places] >= 0]
        ranks = vocabulary.rank(symbols[places], symbols[following[places]])
        known = ranks < len(vocabulary.pairs)
        places, ranks = places[known], ranks[known]
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        begins = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else np.zeros(0, np.int64)
        for r, a, b in zip(ranks[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(ranks)]):
            if r not in index:
                index[r] = []
                heapq.heappush(active, r)
            index[r].append(places[a:b])

    note(np.arange(len(letters)))
    while active:
        r = heapq.heappop(active)
        left, right = vocabulary.left[r], vocabulary.right[r]
        lists = index.pop(r)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        after = following[at]
        at = at[(symbols[at] == left) & (after >= 0) & (symbols[after] == right)]
        if left == right and len(at) > 1:  # of overlapping pairs every other one counts, from the left
            at = np.sort(at)
            fresh = np.append(True, following[at[:-1]] != at[1:])
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = following[at]
        beyond = following[gone]
        symbols[at], symbols[gone], following[at] = vocabulary.merged[r], -1, beyond
        previous[beyond[beyond >= 0]] = at[beyond >= 0]
        before = previous[at]
        note(np.unique(np.concatenate([at, before[before >= 0]])))

    alive = symbols >= 0
    return symbols[alive], np.add.reduceat(alive, ends - sizes + 1, dtype=np.int64)


class _Numbers(dict):
    """Numbers keys in the order in which they first occur."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def _encoder(vocabulary: Vocabulary, column: str, output: str, names: list[str]):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Below U+0300 texts are in normal form, and the standard library, which is faster, has the same letters.
        later = re.compile("[̀-\U0010ffff]")
        latin_space, latin = re.compile("[\t-\r \x85\xa0]+"), re.compile(
            "'s|'t|'re|'ve|'m|'ll|'d|[^\\W\\d_²³¹¼½¾]+|[\\d²³¹¼½¾]|(?:[^\\w ]|_)+")
        space = regex.compile(f"[{_SPACE}]+")
        word = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
        special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

        def words_of(text: str) -> list[str]:
            if text.isascii() or not later.search(text):
                return latin.findall(latin_space.sub(" ", text).lower())
            text = space.sub(" ", unicodedata.normalize("NFC", text))
            return word.findall(text.replace("Σ", "σ").lower())

        for block in text_blocks(batches, column, INDEX_BYTES):
            numbers, texts = _Numbers(), []
            for text in block.rows.column(column).to_pylist():
                parts = special.split(text or "") if special and "<" in (text or "") else [text or ""]
                found = words_of(parts[0])
                for mark, part in zip(parts[1::2], parts[2::2]):
                    found += [(mark,), *words_of(part)]
                texts.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
            marks = [(i, x[0]) for i, x in enumerate(numbers) if isinstance(x, tuple)]
            ids, counts = encode_words(["!" if isinstance(x, tuple) else x for x in numbers], vocabulary)
            begins = np.cumsum(counts) - counts
            for i, mark in marks:
                ids[begins[i]] = vocabulary.special[mark]
            order = np.concatenate(texts)
            lengths = counts[order]
            ends = np.cumsum(lengths)
            flat = ids[np.repeat(begins[order] - ends + lengths, lengths) + np.arange(lengths.sum())]
            borders = np.append(0, ends)[np.append(0, np.cumsum([len(x) for x in texts]))]
            encoded = pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(flat.astype(np.int32)))
            rows = {n: block.rows.column(n) for n in names if n != output} | {output: encoded}
            yield pa.record_batch([rows[n] for n in names], names)

    return encode


def encode(docs: DataFrame, vocabulary: Vocabulary, column: str = "text", output: str = "token_ids") -> DataFrame:
    """Rows of docs with the token ids of a text column as an array of int.

    NULL and blank texts get an empty array.  An earlier column named as the
    output is replaced.  Rows stay where they are: there is no shuffle.
    """
    kept = [f for f in docs.schema.fields if f.name != output]
    schema = T.StructType([*kept, T.StructField(output, T.ArrayType(T.IntegerType()))])
    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(
        _encoder(vocabulary, column, output, schema.names), schema)


def decode(docs: DataFrame, vocabulary: Vocabulary, column: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Rows of docs with the tokens of an id column joined by blanks; NULL for NULL."""
    kept = [f for f in docs.schema.fields if f.name != output]
    schema = T.StructType([*kept, T.StructField(output, T.StringType())])
    tokens = vocabulary.tokens

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(tokens, pa.string())
        for batch in batches:
            step = 500
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                ids = part.column(column)
                words = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), names.take(ids.flatten()))
                text = pc.if_else(ids.is_valid(), pc.binary_join(words, " "), None)
                rows = {n: part.column(n) for n in schema.names if n != output} | {output: text}
                yield pa.record_batch([rows[n] for n in schema.names], schema.names)

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(decoded, schema)


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word vocabulary below a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    vocabulary = Vocabulary.load(tokenizer_file())
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, vocabulary).drop("text")
    return decode(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
