"""Words of whole Arrow batches as 64-bit hashes, without a Python object per word.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_LOWER[_SPACES] = 0
_IS_WORD = _LOWER > 0
_BASE = np.uint64(0x9E3779B97F4A7C55)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class TextBlock(NamedTuple):
    """Some rows of a batch with the UTF-8 bytes of their texts; row i holds bytes[offsets[i]:offsets[i+1]]."""

    rows: pa.RecordBatch
    bytes: np.ndarray
    offsets: np.ndarray


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut batches into blocks of about block_bytes of text; a longer text is a block of its own. NULL counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, places, data = texts.buffers()
        offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            end = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
            end = min(max(end, at + 1), len(texts))
            yield TextBlock(batch.slice(at, end - at), data[offsets[at]:offsets[end]],
                            offsets[at:end + 1] - offsets[at])
            at = end


class Words(NamedTuple):
    """Hashes of a block's words in text order; row i holds hashes[first[i]:first[i+1]]."""

    hashes: np.ndarray
    first: np.ndarray


def word_starts(block: TextBlock) -> np.ndarray:
    """Places in a block's bytes where words begin; each text begins one anew."""
    word = _IS_WORD[block.bytes]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    heads = block.offsets[:-1][block.offsets[:-1] < block.offsets[1:]]
    begins[heads] = word[heads]
    return np.flatnonzero(begins)


def hashed_words(block: TextBlock) -> Words:
    """The words of each text of a block."""
    data, starts = block.bytes, word_starts(block)
    first = np.searchsorted(starts, block.offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    place = np.zeros(len(data), np.int64)
    place[starts[0]:] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE, np.uint64))
    return Words(mix(np.add.reduceat(_LOWER[data] * powers[place], starts)), first)
