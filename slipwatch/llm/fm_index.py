"""A compressed full-text index over sequences of words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Counts how often word sequences occur in some segments of text.

    The Burrows-Wheeler transform of the segments is kept as a wavelet matrix: one bit vector for each bit of
    a word's number, with counts at every 64th place.
    """

    def __init__(self, codes: np.ndarray, first: np.ndarray):
        """``codes`` holds the segments one after another; ``first`` is where each starts, and the end of the last."""
        self.words, ids = np.unique(codes, return_inverse=True)
        # Every segment ends with a mark, so that no match runs into the next one.
        marks = first[1:] + np.arange(len(first) - 1)
        text = np.zeros(len(codes) + len(marks), np.int64)
        inside = np.ones(len(text), bool)
        inside[marks] = False
        text[inside] = ids + 1
        order = _suffix_order(text, marks)
        column = text[order - 1]
        self.size = len(text)
        counts = np.bincount(text, minlength=len(self.words) + 1)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.levels = []
        for bit in range(int(len(self.words)).bit_length() - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            raw = np.packbits(ones, bitorder="little")
            packed[: len(raw)] = raw
            packed = packed.view(np.uint64)
            ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            self.levels.append((bit, packed, ranks, len(ones) - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        every = np.arange(len(self.words) + 1)
        self.origin = self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, ranks, zeros in self.levels:
            block = at >> 6
            ones = ranks[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(ids >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the suffixes that start with a word and go on with what ``low`` and ``high`` bound."""
        shift = self.before[ids] - self.origin[ids]
        return self._descend(ids, low) + shift, self._descend(ids, high) + shift

    def repeats(self, codes: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ``least`` or more words that occur at least twice: segment, start and end within it.

        The segments must be part of the index.  From its last word, each one is matched backwards for as long
        as the match occurs twice.  Where it breaks off, the next match must start there or earlier.
        """
        ids = np.searchsorted(self.words, codes) + 1
        segment = np.flatnonzero(np.diff(first) >= least)
        last = np.diff(first)[segment] - 1
        at, low, high = last.copy(), np.zeros(len(segment), np.int64), np.full(len(segment), self.size)
        found = []
        while len(segment):
            low, high = self.extend(ids[first[segment] + at], low, high)
            twice = high - low >= 2
            at = at - twice
            over = ~twice | (at < 0)
            good = over & (last - at >= least)
            found.append((segment[good], at[good] + 1, last[good] + 1))
            last = np.where(over, np.minimum(last - 1, at + least - 1), last)
            at, low, high = np.where(over, last, at), np.where(over, 0, low), np.where(over, self.size, high)
            go_on = last >= least - 1
            segment, last, at, low, high = (x[go_on] for x in (segment, last, at, low, high))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _suffix_order(text: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the length compared; marks differ from each other."""
    rank = text + len(marks)
    rank[marks] = np.arange(len(marks))
    length = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key)
        steps = np.diff(key[order], prepend=-1) > 0
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(steps) - 1
        length *= 2
        if steps.all() or length >= len(text):
            return order
