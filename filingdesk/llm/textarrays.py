"""Texts of an Arrow batch as flat byte arrays, and hashes of their words, lines and shingles.

A word is a run of characters other than the space and the characters 9 to 13; all of these are
single bytes in UTF-8, so words are found in the bytes.  Hashes are 64-bit: two different strings
share one with a chance of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15 | 1
ALL64 = (1 << 64) - 1
CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for 2^bits positions."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            p[1 << k : 2 << k] = p[: 1 << k] * np.uint64(pow(base, 1 << k, 1 << 64) & ALL64)
        both.append(p)
    return both[0], both[1]


class Texts:
    """Some texts, one after the other: ``data`` holds their bytes, text i at ``at[i]:at[i + 1]``."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.data, self.at = data, at

    def __len__(self) -> int:
        return len(self.at) - 1

    def lower(self) -> Texts:
        return Texts(LOWER[self.data], self.at)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        return between(totals(mask), self.at[:-1], self.at[1:])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends."""
        inside = ~SPACES[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.at] = True
        before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1] if len(inside) else inside
        after = np.concatenate([inside[1:], [False]]) & ~edge[1:] if len(inside) else inside
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each line begins and ends, without its line feed; an empty text is one line."""
        feeds = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.at[:-1], feeds + 1]), kind="stable")
        end = np.sort(np.concatenate([self.at[1:], feeds]), kind="stable")
        return start, end

    def owner(self, start: np.ndarray) -> np.ndarray:
        """The text in which each position lies."""
        return np.searchsorted(self.at, start, "right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from each start to its end."""
        power, inverse = powers(max(16, int(len(self.data) + 1).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(CODES[self.data] * power[: len(self.data)], out=sums[1:])
        return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def totals(mask: np.ndarray) -> np.ndarray:
    """Running totals with a leading zero."""
    out = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=out[1:])
    return out


def between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return sums[end] - sums[start]


def flat(column: pa.Array) -> Texts:
    """The texts of a string column; a null is an empty text."""
    whole = column.fill_null("").cast(pa.large_binary())
    at = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset : whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, np.int64)
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return Texts(data, at - at[0])


def sliced(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut many texts into parts of about ``limit`` bytes (one text at least), to bound the memory."""
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(texts.at, texts.at[first] + limit, "right")) - 1)
        at = texts.at[first : last + 1]
        yield first, last, Texts(texts.data[at[0] : at[-1]], at - at[0])
        first = last


def shingles(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = np.zeros(n, np.uint64)
    for k in range(size):
        run = run * np.uint64(BASE) + words[k : k + n]
    first = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mixed(run[first]), first
