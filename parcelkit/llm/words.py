"""Words of whole Arrow text batches as NumPy arrays: positions, hashes and rolling n-grams.

Python tasks that need every word of every text work on the UTF-8 buffer of a
batch at once, so the cost per word is a few array operations and no Python
object is made for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Separators as bytes. UTF-8 bytes from 0x80 on always belong to a word.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20240517)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if n > 1 << 23:  # a single very long text: do not keep its tables
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


@dataclass
class Block:
    """Some texts and their words. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.n_words)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that depends on its bytes alone."""
        power, inverse = _power_tables(len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * power[: len(self.data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * inverse[self.start])

    def grams(self, size: int, hashes: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every run of ``size`` words inside one text."""
        if len(hashes) < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        count = len(hashes) - size + 1
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total += hashes[k : k + count] * _PLACE[(k + 8 * seed) % 64]
        left = np.repeat(self.first[1:], self.n_words)[:count] - np.arange(count)
        at = np.flatnonzero(left >= size)
        return at, mix(total[at])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, offsets) of a string column; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Block:
    """Find the words between separator bytes; no word crosses the border of a text."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    before[full] = False
    after[full[1:] - 1] = False
    start = np.flatnonzero(word & ~before)
    return Block(data, offsets, start, np.flatnonzero(word & ~after) + 1, np.searchsorted(start, offsets))


def blocks(
    column: pa.Array, separators: bytes, lower: bool, max_bytes: int = 1 << 21
) -> Iterator[tuple[int, Block]]:
    """(row of the first text, words) for slices of a column of about ``max_bytes``.

    A text longer than that forms a slice of its own and is never cut.
    """
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(column))
        part = data[offsets[row] : offsets[stop]]
        yield row, split_words(LOWER[part] if lower else part, offsets[row : stop + 1] - offsets[row], separators)
        row = stop


def hash_phrase(phrase: str, separators: bytes = NOT_ALPHANUMERIC) -> np.ndarray:
    """The word hashes of one lower-cased phrase."""
    data = LOWER[np.frombuffer(phrase.encode(), np.uint8)]
    return split_words(data, np.array([0, len(data)]), separators).hashes()


def merge_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys from several (keys, counts) parts."""
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    every, weight = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, weight = every[order], weight[order]
    head = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.empty(0, np.int64)
    return every[head], np.add.reduceat(weight, head) if len(head) else weight
