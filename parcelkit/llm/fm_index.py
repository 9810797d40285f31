"""A compressed full-text index over sequences of words, for looking up many passages at once.

The index is the Burrows-Wheeler transform of the text in a wavelet matrix: one bit vector
for each bit of a word's number, with running counts of ones. A backward search takes the
words of a passage from last to first and narrows the range of text places that continue
with what was read so far. All searches go on side by side as NumPy arrays.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with the number of ones before each block of 64."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.blocks.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.blocks), np.int64)
        np.cumsum(np.bitwise_count(self.blocks[:-1]), out=self.before[1:])

    def ones_before(self, place: np.ndarray) -> np.ndarray:
        block = place >> 6
        lower = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & lower)


class WaveletMatrix:
    """Counts of any number among the first numbers of a sequence."""

    def __init__(self, numbers: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(largest.bit_length(), 1))):
            ones = (numbers >> bit) & 1 == 1
            self.levels.append((bit, BitVector(ones), int(len(ones) - ones.sum())))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    def follow(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where ``place`` ends up on the path of ``number``; differences on one path are counts of the number."""
        for bit, vector, zeros in self.levels:
            ones = vector.ones_before(place)
            place = np.where((number >> bit) & 1 == 1, zeros + ones, place - ones)
        return place


def order_of_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` in the order of the next ``depth`` words; the text goes on from its start at its end."""
    rank, known = text.astype(np.int64), 1
    while True:
        step = min(known, depth - known)
        pair = rank * (int(rank.max(initial=0)) + 1) + np.roll(rank, -step)
        order = np.argsort(pair, kind="stable")
        known += step
        if known >= depth:
            return order
        own = pair[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.r_[0, own[1:] != own[:-1]])


class PassageIndex:
    """Index of ``text``, numbers from 0; 0 parts its passages. Passages of up to ``depth`` words can be searched."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text, depth
        largest = int(text.max(initial=0))
        counts = np.bincount(text, minlength=largest + 1)
        order = order_of_suffixes(text, depth)
        self.matrix = WaveletMatrix(text[order - 1], largest)
        numbers = np.arange(largest + 1)
        self.begin = np.r_[0, np.cumsum(counts)]
        # The first place of each number in the order, less the start of its path through the matrix.
        self.shift = self.begin[:-1] - self.matrix.follow(numbers, np.zeros_like(numbers))

    def search(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the passages of ``depth`` words from each place in ``start``, from their last word to their first.

        Returns how many of its last words make a passage the only one (0 if it is repeated)
        and, for repeated ones, the low end of its range: equal for equal passages only.
        """
        single, ranges = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        open_ones = np.arange(len(start))
        word = self.text[start + self.depth - 1]
        low, high = self.begin[word], self.begin[word + 1]
        for read in range(1, self.depth + 1):
            if read > 1:
                word = self.text[start[open_ones] + self.depth - read]
                both = self.matrix.follow(np.r_[word, word], np.r_[low, high])
                low, high = self.shift[word] + both[: len(word)], self.shift[word] + both[len(word) :]
            several = high - low > 1
            single[open_ones[~several]] = read
            open_ones, low, high = open_ones[several], low[several], high[several]
        ranges[open_ones] = low
        return single, ranges

    def repeated(self, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, range) of the repeated passages among the ``count`` ones from each place in ``first`` on.

        The words that make one passage single do the same for all others that hold them, so
        those are passed over.
        """
        at, end = first, first + count
        places, ranges = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(at):
            single, low = self.search(at)
            places.append(at[single == 0])
            ranges.append(low[single == 0])
            at = at + np.where(single == 0, 1, self.depth - single + 1)
            at, end = at[at < end], end[at < end]
        return np.concatenate(places), np.concatenate(ranges)
