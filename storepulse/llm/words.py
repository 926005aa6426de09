"""Splitting and hashing whole texts in numpy, one slice of an Arrow batch at a time.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
A word's hash is a polynomial over its bytes modulo 2^64, taken from running
sums over the slice, so no Python loop touches single words. Slices hold a
bounded number of bytes (one longer text makes a slice of its own), which
bounds a worker's memory for any batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_NO_LETTERS = np.zeros(256, bool)
_NO_LETTERS[:128] = [not chr(i).isalpha() for i in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for ``i < size``; kept for the next slice."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        full = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        full[0] = 1
        table = _powers[base] = np.multiply.accumulate(full)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a slice of texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the text it belongs to."""
        return np.repeat(np.arange(len(self)), self.counts())

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of all longer words, and which words these are."""
        longer = np.flatnonzero(self.end - self.start > size)
        start = self.start[longer]
        return mix((self.sums[start + size] - self.sums[start]) * _power_table(_INVERSE, len(self.data) + 1)[start]), longer


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with at most ``limit`` bytes of ``column``, or one row."""
    _, at = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def split_words(texts: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Words of every text with their hashes.

    ``lower`` first lower-cases A-Z; ``letters`` also splits at ASCII characters
    that are not letters, so that punctuation never sticks to a word.
    """
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~(_NO_LETTERS if letters else _SPACES)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(data) + 1)[start])
    return Words(data, start, end, np.searchsorted(start, at), hashes, sums)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, in order, wherever it starts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += hashes[i:i + n]
    return mix(out)


def span_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word sequence ``start[i]:end[i]``, of any lengths, from running sums."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(hashes) + 1)[start])
