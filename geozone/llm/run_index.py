"""A run-length index of repetitive texts, and the matches of other texts in it.

The Burrows-Wheeler transform of texts that resemble each other has long runs of one
symbol.  The index keeps a few numbers a run: its first row, the row that this leads to,
and the text places of its first and last row.  Other texts are streamed backwards
through it.  Each position gets its matching statistic: how many symbols from there on
occur somewhere in the indexed texts.

Where the transform has another symbol than the text that is read, the longest match goes
on at the nearest run of the right symbol, above or below.  What the match shares with
either is read off the indexed texts (Boucher et al., *PHONI: Streamed Matching Statistics
with Multi-Genome References*, 2021).
"""

from __future__ import annotations

import numpy as np

#: Symbols beside the 256 bytes: after each text, and beyond the last.
END, BEYOND = 256, 257
#: From here on, symbols are free for the caller.
FREE = 512
_PACKED = 4
_UNLIKE = np.array([1 << (16 * i) for i in range(_PACKED)], dtype=np.uint64)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, bool]:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    new = np.append(False, sorted_keys[1:] != sorted_keys[:-1])
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = np.cumsum(new)
    return rank, bool(new[1:].all())


def _suffix_ranks(packed: np.ndarray) -> np.ndarray:
    """The rank of each suffix.  Prefixes of 4, 8, 16, ... symbols are ranked in turn,
    until all ranks differ."""
    (rank, done), width = _ranks(packed), _PACKED
    while not done:
        after = np.full(len(rank), len(rank), dtype=np.int64)
        after[:-width] = rank[width:]
        rank, done = _ranks(rank * (len(rank) + 1) + after)
        width *= 2
    return rank


class RunIndex:
    """Index of ``symbols`` (uint16): one text or more, each followed by END."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        padded = np.append(symbols, np.full(_PACKED, BEYOND, np.uint16)).astype(np.uint64)
        self.packed = np.zeros(n + 1, dtype=np.uint64)
        for i in range(_PACKED):
            self.packed = (self.packed << np.uint64(16)) | padded[i:i + n + 1]
        rank = _suffix_ranks(self.packed[:n])
        place = np.empty(n, dtype=np.int64)
        place[rank] = np.arange(n)
        before = symbols[place - 1]
        self.last = np.flatnonzero(np.append(before[1:] != before[:-1], True))
        self.first = np.append(0, self.last[:-1] + 1)
        self.first_place, self.last_place = place[self.first], place[self.last]
        self.head = before[self.first].astype(np.int64)
        # Runs by symbol, then row.  A run leads to the suffixes that begin with its symbol.
        self.rows = n
        self.by_head = np.lexsort((self.first, self.head))
        self.keys = (self.head * n + self.first)[self.by_head]
        size = (self.last - self.first + 1)[self.by_head]
        self.target = np.empty(len(size), dtype=np.int64)
        self.target[self.by_head] = np.cumsum(size) - size

    def _shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many symbols the indexed texts share from places a and b on, up to ``most``."""
        shared, open_ = np.zeros(len(a), dtype=np.int64), np.flatnonzero(most > 0)
        while len(open_):
            unlike = self.packed[a[open_] + shared[open_]] ^ self.packed[b[open_] + shared[open_]]
            shared[open_] += _PACKED - np.searchsorted(_UNLIKE, unlike, side="right")
            open_ = open_[(unlike == 0) & (shared[open_] < most[open_])]
        return np.minimum(shared, most)

    def _extend(self, symbol: np.ndarray, row: np.ndarray, place: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """(row, place, length) of the longest matches, one symbol further to the left."""
        run = np.searchsorted(self.first, row, side="right") - 1
        other = np.flatnonzero(self.head[run] != symbol)
        wanted, at = symbol[other], place[other]
        k = np.searchsorted(self.keys, wanted * self.rows + row[other])
        above, below = self.by_head[np.maximum(k - 1, 0)], self.by_head[np.minimum(k, len(self.keys) - 1)]
        is_above, is_below = (k > 0) & (self.head[above] == wanted), (k < len(self.keys)) & (self.head[below] == wanted)
        up = np.where(is_above, self._shared(at, self.last_place[above], length[other] * is_above), -1)
        down = np.where(is_below, self._shared(at, self.first_place[below], length[other] * is_below), -1)
        run[other] = np.where(up >= down, above, below)
        row[other] = np.where(up >= down, self.last[above], self.first[below])
        place[other] = np.where(up >= down, self.last_place[above], self.first_place[below])
        length[other] = np.maximum(up, down)
        row, place = self.target[run] + row - self.first[run], place - 1
        nowhere = other[~(is_above | is_below)]
        row[nowhere], place[nowhere] = 0, self.first_place[0]
        return row, place, length + 1

    def match_lengths(self, symbols: np.ndarray, start: np.ndarray, size: np.ndarray, most: int) -> np.ndarray:
        """For each position of ``symbols``, the length of the longest match that begins
        there, up to ``most``.  The texts to stream are symbols[start:start + size]; all
        are read in step, from their ends.  Elsewhere it is 0."""
        found = np.zeros(len(symbols), dtype=np.int64)
        longest_first = np.argsort(-size, kind="stable")
        at, left = (start + size)[longest_first], size[longest_first]
        row, length = np.zeros((2, len(at)), dtype=np.int64)
        place = np.full(len(at), self.first_place[0])
        while alive := int(np.searchsorted(-left, 0, side="left")):
            at, left = at[:alive] - 1, left[:alive] - 1
            row, place, length = self._extend(symbols[at].astype(np.int64), row[:alive], place[:alive], length[:alive])
            length = np.minimum(length, most)
            found[at] = length
        return found
