"""Words and word shingles of whole Arrow text columns as 64-bit hashes, in vectorised numpy.

A word is a run of bytes other than space and the control characters 9 to 13. Null texts have no
words. Hashing works window by window, so memory stays small for any length of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SHINGLE_WORDS = 5
WINDOW_BYTES = 1 << 20

_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def short_batches(spark: SparkSession, rows: int = 500, megabytes: int = 64) -> None:
    """Hand Python workers few rows at a time, since one text can be many megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{megabytes}m")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = 0xD6E8FEB86659FD93
    factors = np.ones((2, n), np.uint64)
    factors[0, 1:], factors[1, 1:] = base, pow(base, -1, 1 << 64)
    power, inverse = np.cumprod(factors, axis=1, dtype=np.uint64)
    return power, inverse


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the n + 1 offsets of its texts; a null is an empty text."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 offsets of the texts' words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_GAP[data]
    edge = inside[1:] != inside[:-1]
    # Two texts that touch without white space still hold two words.
    joint = offsets[1:-1]
    joint = np.unique(joint[inside[joint] & inside[joint + 1]])
    starts = np.sort(np.concatenate([np.flatnonzero(edge & inside[1:]), joint]))
    ends = np.sort(np.concatenate([np.flatnonzero(edge & inside[:-1]), joint]))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + WINDOW_BYTES, "right")))
        size = int(ends[j - 1] - low)
        # Doubling the table's length keeps the number of cached tables small.
        power, inverse = _powers(1 << max(20, (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_values()[data[low : low + size]] * power[:size], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mixed((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        i = j
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and the n + 1 offsets of the texts' words."""
    data, offsets = utf8(texts)
    starts, ends, word_offsets = word_spans(data, offsets)
    return span_hashes(_LOWER[data], starts, ends), word_offsets


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of the texts' shingles.

    A text with fewer words, but at least one, has its whole sequence as its one shingle.
    """
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    first = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], n)
    length = np.repeat(np.minimum(counts, size), n)
    out = length.astype(np.uint64)
    for k in range(size):
        out += np.where(k < length, padded[first + k] * factors[k], np.uint64(0))
    return mixed(out), out_offsets


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a text column and the offsets of its texts' shingles."""
    return shingle_hashes(*word_hashes(texts))


def lowest_hashes(shingles: np.ndarray, offsets: np.ndarray, orders: int, seed: int) -> np.ndarray:
    """Per text, its lowest shingle under each of ``orders`` random permutations of 32-bit values.

    Each permutation is ``a * x + b`` modulo 2**32 with odd ``a``. A text without shingles gets the
    highest value everywhere.
    """
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 31, orders, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    b = rng.integers(0, 1 << 32, orders, dtype=np.uint32)
    out = np.full((len(offsets) - 1, orders), np.uint32(0xFFFFFFFF))
    filled = np.flatnonzero(np.diff(offsets))
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for texts in _blocks(filled, offsets):
        low, high = offsets[texts[0]], offsets[texts[-1] + 1]
        block, starts = values[low:high], offsets[texts] - low
        scratch = np.empty_like(block)
        for k in range(orders):
            np.multiply(block, a[k], out=scratch)
            np.add(scratch, b[k], out=scratch)
            out[texts, k] = np.minimum.reduceat(scratch, starts)
    return out


def _blocks(texts: np.ndarray, offsets: np.ndarray, size: int = 1 << 16) -> Iterator[np.ndarray]:
    """Runs of texts with about ``size`` shingles together, which fit the processor's cache."""
    if len(texts):
        yield from np.split(texts, np.flatnonzero(np.diff(offsets[texts] // size)) + 1)


class DistinctWords:
    """The distinct words of a text column, so that work on a word is done once.

    ``data`` holds the words one after another, each with ``before`` in front and ``after`` behind;
    ``offsets`` are the n + 1 offsets of the words in it. :meth:`sums` adds up values of words over
    the texts that hold them, repeats counted; ``repeats`` says how often each word occurs in all texts.
    """

    def __init__(self, texts: pa.Array, before: bytes = b" ", after: bytes = b" ", lower: bool = True):
        data, text_offsets = utf8(texts)
        data = _LOWER[data] if lower else data
        starts, ends, self._text_words = word_spans(data, text_offsets)
        _, first, self._word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self.repeats = np.bincount(self._word, minlength=len(first))
        starts, sizes = starts[first], (ends - starts)[first]
        self.offsets = np.concatenate([[0], np.cumsum(sizes + len(before) + len(after))])
        self.data = np.empty(self.offsets[-1], np.uint8)
        for k, byte in enumerate(before):
            self.data[self.offsets[:-1] + k] = byte
        for k, byte in enumerate(after):
            self.data[self.offsets[1:] - len(after) + k] = byte
        inner = self.offsets[:-1] + len(before)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.data[np.repeat(inner, sizes) + within] = data[np.repeat(starts, sizes) + within]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of the values of its words; ``values`` has one row for each word."""
        out = np.zeros((len(self._text_words) - 1, *values.shape[1:]))
        filled = np.flatnonzero(np.diff(self._text_words))
        if len(filled):
            out[filled] = np.add.reduceat(values[self._word], self._text_words[filled], axis=0)
        return out
