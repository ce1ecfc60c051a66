"""Hashes of the white-space separated words of many texts, computed over whole batches."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads unsigned 64-bit numbers evenly; equal numbers stay equal."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, at least one."""
    found = np.full(max(n, 1), base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def hashed(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of words of the given lengths, whose bytes follow each other in ``letters``."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(first.astype(np.int32), lengths)
    return mixed(np.add.reduceat((letters + np.uint64(1)) * powers(BASE, int(lengths.max()))[place], first))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in turn, and where each text's words begin (one more than texts)."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    limits = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashed(data[~space], ends - starts), np.searchsorted(starts, limits)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words (none if there are fewer)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + words[i:i + n]
    return mixed(total)


def ordered_sum(words: np.ndarray) -> int:
    """A signed 64-bit checksum of a sequence of hashes that depends on their order."""
    return int((words * powers(BASE, len(words))[:len(words)]).sum(dtype=np.uint64).view(np.int64))
