"""Words, word hashes and shingles of whole texts, shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Those six are single bytes in UTF-8, so words are
found on the encoded bytes, which is exact, and for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SHINGLE_WORDS = 5
# Texts are handled in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 250_000

_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_PUNCTUATION = np.array([33 <= b <= 126 and not chr(b).isalnum() for b in range(256)])
# Fixed random numbers: a value for each byte, and odd factors for positions and words.
_RANDOM = np.random.default_rng(20).integers(1, 2**63, 300, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE, _FACTORS = _RANDOM[:256], _RANDOM[256:]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``, read lazily."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def byte_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a string column in blocks of whole texts, each with its texts' offsets.

    A block holds up to ``limit`` bytes, or one longer text. Null texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield raw[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2^64, as far as they have been needed."""

    factor = int(_FACTORS[0])
    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = pow(cls.factor, -1, 1 << 64)
            steps = np.ones((2, n), np.uint64)
            steps[0, 1:], steps[1, 1:] = cls.factor, inverse
            cls.up, cls.down = np.cumprod(steps[0]), np.cumprod(steps[1])
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """The words of some texts: their hashes, byte ranges in ``raw``, and where each text's words begin."""

    raw: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range; ranges with equal bytes have equal hashes."""
        _, down = _Powers.first(len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * down[starts])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, k: int) -> np.ndarray:
        return self.hashes[self.bounds[k] : self.bounds[k + 1]]


def hashed_words(column: pa.Array, lower: bool = False, bare: bool = False) -> Iterator[Words]:
    """Blocks of texts with a 64-bit hash of every word.

    ``lower`` takes A-Z as a-z. ``bare`` leaves out the punctuation that ends a word.
    """
    values = _BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE
    if bare:
        values = np.where(_PUNCTUATION, np.uint64(0), values)
    for raw, offsets in byte_blocks(column):
        ink = ~_SPACE[raw]
        begins, closes = ink.copy(), ink.copy()
        begins[1:] &= ~ink[:-1]
        closes[:-1] &= ~ink[1:]
        filled = offsets[1:] > offsets[:-1]
        first, last = offsets[:-1][filled], offsets[1:][filled] - 1
        begins[first], closes[last] = ink[first], ink[last]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        up, _ = _Powers.first(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(values[raw] * up[:-1], out=sums[1:])
        words = Words(raw, offsets, sums[:0], starts, ends, np.searchsorted(starts, offsets), sums)
        words.hashes = words.between(starts, ends)
        yield words


def window_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` words, in text order; empty for shorter texts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count] * _FACTORS[1]
    for k in range(1, size):
        total += hashes[k : k + count] * _FACTORS[1 + k]
    return mix(total)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its 5-word windows, with A-Z taken as a-z.

    A text of one to four words is one shingle of them all; one without words has none.
    """
    for words in hashed_words(column, lower=True):
        windows = window_hashes(words.hashes)
        for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if 0 < last - first < SHINGLE_WORDS:
                yield window_hashes(words.hashes[first:last], last - first) ^ np.uint64(last - first)
            elif last == first:
                yield windows[:0]
            else:
                own = np.sort(windows[first : last - SHINGLE_WORDS + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
