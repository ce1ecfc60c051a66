"""A compressed full-text index of word sequences: wavelet matrix, ranks and backward search on many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence, one packed bit vector with a count every 64 bits for each bit of a symbol."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bits = (sequence >> shift & 1).astype(bool)
            packed = np.packbits(np.concatenate([bits, np.zeros(128 - len(bits) % 64, bool)]), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1].astype(np.int32)
            self.levels.append((packed, before, int(len(bits) - bits.sum())))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        self.base = self._down(np.arange(symbols), np.zeros(symbols, np.int64))

    def _down(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for i, (packed, before, zeros) in enumerate(self.levels):
            mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[ends >> 6] + np.bitwise_count(packed[ends >> 6] & mask).astype(np.int64)
            ends = np.where(symbols >> (len(self.levels) - 1 - i) & 1, zeros + ones, ends - ones)
        return ends

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        return self._down(symbols, ends) - self.base[symbols]


class FMIndex:
    """Index of a text of whole numbers from 0 to ``symbols - 1``, for patterns of at most ``depth`` symbols.

    The text must end with 0, which no pattern contains.  ``order`` lists the text's positions by what follows them.
    """

    def __init__(self, text: np.ndarray, symbols: int, depth: int):
        rank, known = text.astype(np.int64), 1
        while known <= depth:
            following = np.concatenate([rank[known:], np.zeros(min(known, len(rank)), np.int64)])[:len(rank)]
            rank = np.unique(rank * (int(following.max()) + 1) + following, return_inverse=True)[1]
            known *= 2
        self.order = np.argsort(rank, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.before = WaveletMatrix(text[self.order - 1], symbols)

    def ranges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of ``order`` that begins with each symbol."""
        return self.first[symbols], self.first[symbols + 1]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the ranges of the same patterns with a symbol put before each."""
        return (self.first[symbols] + self.before.rank(symbols, low), self.first[symbols] + self.before.rank(symbols, high))
