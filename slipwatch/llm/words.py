"""Vectorised word splitting and hashing of Arrow text columns.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return.  All words of a batch are found and hashed with a few passes over its UTF-8 bytes, so a task
never loops over single words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in pieces of about this many bytes, so the working arrays stay small.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit of the result depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base = base
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            up, down = np.full(size, self.base, np.uint64), np.full(size, pow(self.base, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up, self.down


_BYTES, _GRAMS = _Powers(_BASE), _Powers(_GRAM_BASE)


def _range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash of ``codes[start:end]`` for each pair of bounds, equal for equal content at any place."""
    up, down = powers.upto(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.multiply(codes, up[: len(codes)], out=total[1:])
    np.add.accumulate(total, out=total)
    return mix((total[end] - total[start]) * down[start])


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:end]`` for each pair of bounds, equal for equal content at any place."""
    return _range_hashes(codes.astype(np.uint64) + np.uint64(1), start, end, _BYTES)


@dataclass
class Words:
    """The words of some consecutive rows of a text column."""

    row: int  #: index of the first row in the column
    first: np.ndarray  #: index of each row's first word, and the number of words at the end
    data: np.ndarray  #: the bytes that ``start`` and ``end`` point into
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray  #: 64-bit hash of each word's bytes
    bounds: np.ndarray  #: where each row's bytes start in ``data``, and where the last one ends

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    def row_of(self) -> np.ndarray:
        """For each word, its row counted from the first row of this piece."""
        return np.repeat(np.arange(self.rows), np.diff(self.first))

    def grams(self, k: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Start (as a word index) and hash of every run of ``k`` words inside one row; see ``gram_hashes``."""
        return gram_hashes(self.hashes, self.first, k, short)


def gram_hashes(hashes: np.ndarray, first: np.ndarray, k: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``k`` values that lies inside one row.

    With ``short``, a row of fewer than ``k`` values counts as one run.
    """
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    keep = at + k <= last
    if short:
        keep[first[:-1][(counts > 0) & (counts < k)]] = True
    at = at[keep]
    return at, _range_hashes(hashes, at, np.minimum(at + k, last[keep]), _GRAMS)


def split_words(texts: pa.Array, fold=None) -> Iterator[Words]:
    """The words of a text column without nulls, in pieces of about ``CHUNK_BYTES``.

    ``fold`` may be a table of 256 byte values that replaces each byte first, for example to lower-case
    A-Z or to turn punctuation into spaces.
    """
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        piece = data[offsets[row] : offsets[stop]]
        if fold is not None:
            piece = fold[piece]
        yield _split(row, piece, offsets[row : stop + 1] - offsets[row])
        row = stop


def _split(row: int, data: np.ndarray, bounds: np.ndarray) -> Words:
    n = len(data)
    word = np.zeros(n + 2, bool)
    word[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 4)
    edges = word[1:] != word[:-1]  # at i: a word starts or ends before byte i
    joins = bounds[(bounds > 0) & (bounds < n)]
    joins = np.unique(joins[word[joins] & word[joins + 1]])  # here one row's last word touches the next row's first
    edges = np.flatnonzero(edges)
    start, end = edges[::2], edges[1::2]
    if len(joins):
        start, end = np.sort(np.concatenate([start, joins])), np.sort(np.concatenate([end, joins]))
    hashes = _range_hashes(data.astype(np.uint64) + np.uint64(1), start, end, _BYTES)
    return Words(row, np.searchsorted(start, bounds), data, start, end, hashes, bounds)
