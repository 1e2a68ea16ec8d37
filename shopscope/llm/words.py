"""Vectorised word hashing over Arrow text columns.

Texts are hashed as UTF-8 bytes with polynomial prefix sums modulo 2**64, so
the hash of any word, and of any run of words, is one difference of two sums.
No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1

# Bytes that separate words: space and the five ASCII controls from tab to return.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n + 1, base & _MASK, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


class RunHasher:
    """Hashes of runs values[first:last] of an array, for any number of bounds."""

    def __init__(self, values: np.ndarray, base: int):
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(base, len(values))[:-1], out=self._sums[1:])
        self._back = _powers(pow(base, -1, 1 << 64), len(values))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self._sums[last] - self._sums[first]) * self._back[first] + (last - first).astype(np.uint64))


def byte_hasher(raw: np.ndarray) -> RunHasher:
    return RunHasher(raw.astype(np.uint64) + np.uint64(1), _BYTE_BASE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def word_bounds(raw: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~separators[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the index of each text's first word."""
    raw, bounds = text_bytes(texts)
    starts, ends, first = word_bounds(raw, bounds)
    return byte_hasher(raw)(starts, ends), first


def window_hashes(words: np.ndarray, starts: np.ndarray, length) -> np.ndarray:
    """Hash of the `length` words from each start; length may differ per start."""
    return RunHasher(words, _WORD_BASE)(starts, starts + length)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about max_bytes of text, or one longer text."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < len(sizes):
        upto = max(at + 1, int(np.searchsorted(total, total[at] + max_bytes, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto
