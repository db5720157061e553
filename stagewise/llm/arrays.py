"""Words, lines and windows of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64."""
    out = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


@dataclass
class Texts:
    """Texts laid end to end: text i is data[at[i]:at[i + 1]]."""

    data: np.ndarray
    at: np.ndarray

    def __post_init__(self) -> None:
        n = 1 << max(20, int(len(self.data)).bit_length())
        self.power, self.inverse = powers(n)
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * self.power[: len(self.data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of data[start:end], wherever it lies."""
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes of each text."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.at[1:]] - sums[self.at[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each run without ASCII white space, and the first word of each text (and one more)."""
        white, edge = WHITE[self.data], np.zeros(len(self.data) + 1, bool)
        edge[self.at] = True
        before, after = np.concatenate([[True], white[:-1]]), np.concatenate([white[1:], [True]])
        start = np.flatnonzero(~white & (before[: len(white)] | edge[:-1]))
        end = np.flatnonzero(~white & (after[: len(white)] | edge[1:])) + 1
        return start, end, np.searchsorted(start, self.at)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each line; empty lines at the end of a text may be left out."""
        breaks = np.flatnonzero(self.data == 10)
        start = np.unique(np.concatenate([self.at[:-1], breaks + 1]))
        start = start[start < len(self.data)]
        owner = np.searchsorted(self.at, start, "right") - 1
        stops = np.concatenate([breaks, [len(self.data)]])
        return start, np.minimum(stops[np.searchsorted(breaks, start)], self.at[owner + 1]), owner


def chunks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int, Texts]]:
    """First, last and Texts of runs of rows of about `size` bytes; null counts as empty; a longer text stands alone."""
    column = column.fill_null("").cast(pa.large_string())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last, Texts(data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, text and hash of each run of `size` words within one text."""
    place = np.arange(max(0, len(words) - size + 1))
    owner = np.searchsorted(first, place, "right") - 1
    keep = place + size <= first[owner + 1]
    place, owner = place[keep], owner[keep]
    found = np.zeros(len(place), np.uint64)
    for i in range(size):
        found = mixed(found * np.uint64(BASE) + words[place + i])
    return place, owner, found
