"""A compressed full-text index over word codes, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


class _Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (ONE << (at & 63).astype(np.uint64)) - ONE
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class _WaveletTree:
    """Occurrences of a code before a position, one bit vector for each binary digit of the codes."""

    def __init__(self, codes: np.ndarray, size: int):
        self.levels = []
        for digit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (codes >> digit) & 1 == 1
            self.levels.append((digit, _Bits(ones), len(codes) - int(ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])
        self.first = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((codes >> digit) & 1 == 1, zeros + ones, at - ones)
        return at

    def count(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(codes, at) - self.first[codes]


def _joined_ranks(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Ranks of longer prefixes: ``left`` ranks at each position, then ``right`` ranks ``shift`` further on."""
    after = np.zeros(len(left), np.int64)
    after[: len(left) - shift] = right[shift:] + 1
    return np.unique(left * (int(right.max(initial=0)) + 2) + after, return_inverse=True)[1]


def _prefix_ranks(codes: np.ndarray, length: int) -> np.ndarray:
    """Rank of every position by the ``length`` codes from there on, by doubling."""
    ranks, covered, power, reach = None, 0, codes.astype(np.int64), 1
    while True:
        if length & reach:
            ranks = power if ranks is None else _joined_ranks(power, ranks, reach)
            covered += reach
        if covered == length:
            return ranks
        power, reach = _joined_ranks(power, power, reach), reach * 2


class PassageIndex:
    """Finds the first occurrence of every passage of ``length`` codes in an indexed text.

    The text is sorted by the ``length`` codes at each position; its transform
    (the code before each sorted position) is kept in a wavelet tree, and beside
    it the first place in the text of each distinct passage.
    """

    def __init__(self, codes: np.ndarray, length: int):
        self.length = length
        ranks = _prefix_ranks(codes, length)
        order = np.argsort(ranks, kind="stable")
        size = int(codes.max(initial=0)) + 1
        self.tree = _WaveletTree(codes[order - 1], size)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=size))])
        self.earliest = order[self._starts(ranks[order])]
        shorter = self._starts(_prefix_ranks(codes, length - 1)[order])
        self.shorter = np.unique(shorter)
        self.total = len(codes)

    @staticmethod
    def _starts(ranks: np.ndarray) -> np.ndarray:
        """For each sorted position the first one with the same rank."""
        return np.maximum.accumulate(np.where(np.diff(ranks, prepend=-1) != 0, np.arange(len(ranks)), 0))

    def first_places(self, patterns: np.ndarray) -> np.ndarray:
        """Matching places for streamed rows of codes, read from the right.

        ``patterns`` is a matrix of indexed runs, each row aligned to the right.
        Entry (r, i) of the result is the first place in the text of the passage
        that starts at column i of row r, or -1 where none is long enough.
        """
        rows, width = patterns.shape
        found = np.full(patterns.shape, -1, np.int64)
        low, high = np.zeros(rows, np.int64), np.full(rows, self.total)
        alive = np.arange(rows)
        for step, column in enumerate(reversed(range(width)), 1):
            present = patterns[alive, column] >= 0
            alive, low, high = alive[present], low[present], high[present]
            code = patterns[alive, column]
            if step > self.length:  # forget the last code, so that the match stays ``length`` long
                at = np.searchsorted(self.shorter, low, side="right")
                low, high = self.shorter[at - 1], np.append(self.shorter, self.total)[at]
            low, high = (self.smaller[code] + self.tree.count(code, end) for end in (low, high))
            hit = high > low
            alive, low, high = alive[hit], low[hit], high[hit]
            if step >= self.length:
                found[alive, column] = self.earliest[low]
        return found
