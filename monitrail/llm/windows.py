"""Hashes of all windows of some bytes, and the runs of windows that share an anchor."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
ODD = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@cache
def _powers(base: np.uint64, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def powers(base: np.uint64, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2**64."""
    return _powers(base, 1 << max(10, int(size - 1).bit_length()))[:size]


class Windows:
    """The windows of ``width`` bytes in texts that are joined into one byte string.

    A window's anchor is the smallest hash among the ``digit``-byte strings inside it. It depends on
    the window's own bytes only, so equal windows have equal anchors wherever they are, while
    neighbouring windows mostly share one.
    """

    def __init__(self, texts: list[bytes], width: int, digit: int):
        self.width, self.digit = width, digit
        joined = b"".join(texts)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.begins = np.cumsum(sizes) - sizes
        self.counts = np.maximum(sizes - width + 1, 0)
        n = len(joined) - digit + 1
        if n <= width - digit or not self.counts.any():
            self.hashes = np.empty(0, np.uint64)
            return
        words = np.ndarray(len(joined) - 7, dtype="<u8", buffer=joined, strides=(1,))
        hashes = words[:n] * ODD[0]
        for at in range(8, digit - 7, 8):
            hashes ^= hashes >> np.uint64(29)
            hashes += words[at : at + n]
            hashes *= ODD[1]
        if digit % 8:
            hashes ^= hashes >> np.uint64(29)
            hashes += words[digit - 8 : digit - 8 + n]
            hashes *= ODD[1]
        hashes ^= hashes >> np.uint64(32)
        self.hashes = hashes

    def anchors(self) -> np.ndarray:
        """The anchor of the window that begins at each byte."""
        span, least, reach = self.width - self.digit + 1, self.hashes, 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        return np.minimum(least[: len(least) - (span - reach)], least[span - reach :]) if reach < span else least

    def inside(self, anchors: np.ndarray) -> np.ndarray:
        """Whether the window at each byte lies within one text."""
        edge = np.zeros(len(anchors) + 1, np.int8)
        has = self.counts > 0
        np.add.at(edge, self.begins[has], 1)
        np.add.at(edge, self.begins[has] + self.counts[has], -1)
        return np.cumsum(edge[:-1], dtype=np.int8) > 0

    def runs(self, anchors: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First window and number of windows of each run of ``wanted`` windows with one anchor.

        When the anchor is the window itself, each window is a run of its own.
        """
        new = wanted.copy()
        if self.digit < self.width:
            new[1:] &= (anchors[1:] != anchors[:-1]) | ~wanted[:-1]
            new[self.begins[self.counts > 0]] = wanted[self.begins[self.counts > 0]]
        first = np.flatnonzero(new)
        ends = np.flatnonzero(wanted & np.append(new[1:] | ~wanted[1:], True)) + 1
        return first, ends - first

    def span_hashes(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """A hash of all bytes of each run; ``first`` counts in the joined string."""
        if not len(self.hashes):
            return np.empty(0, np.uint64)
        sums = np.append(np.uint64(0), np.cumsum(self.hashes * powers(BASE, len(self.hashes))))
        ends = first + size + self.width - self.digit
        return (sums[ends] - sums[first]) * powers(INVERSE, len(self.hashes))[first] + size.astype(np.uint64) * ODD[0]
