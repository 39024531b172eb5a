"""Vectorised word, line and window hashes over slices of many texts.

A word is a maximal run of characters other than ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_CHARS = 250_000
_READ_ROWS = 100
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def slices(column: pa.Array, max_chars: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of about max_chars characters: (first index, texts).

    A null text counts as empty. A longer text is a slice of its own. Only one
    slice of the column is held as Python strings at a time.
    """
    texts = (t for i in range(0, len(column), _READ_ROWS) for t in column.slice(i, _READ_ROWS).to_pylist())
    first, chars, held = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if held and chars + len(text) > max_chars:
            yield first, held
            first, chars, held = i, 0, []
        held.append(text)
        chars += len(text) + 1
    if held:
        yield first, held


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that any of their bits can be used alone."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(n, np.uint64)
    up, down = ones * _BASE, ones * _BASE_INVERSE
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for the code points of each span [start, end)."""
    size = 1 << max(16, int(len(points)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint32(1)) * up[: len(points)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class TextArrays:
    """Code points of several texts, each followed by one line feed."""

    points: np.ndarray
    text_starts: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray
    word_text: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> TextArrays:
        points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        text_starts = np.concatenate(([0], np.cumsum(lengths)))
        space = (points == 32) | ((points - np.uint32(9)) < 5)
        edges = np.flatnonzero(np.diff(space.view(np.int8), prepend=np.int8(1)))
        starts, ends = edges[0::2], edges[1::2]
        return cls(points, text_starts, starts, ends, np.searchsorted(text_starts, starts, "right") - 1)

    @property
    def n(self) -> int:
        return len(self.text_starts) - 1

    def per_text(self, positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count, or sum the weights of, ascending positions within each text."""
        at = np.searchsorted(positions, self.text_starts)
        if weights is None:
            return np.diff(at)
        return np.diff(np.concatenate(([0], np.cumsum(weights)))[at])

    def per_text_of_words(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.word_text, weights, self.n)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash for the characters of each span [start, end)."""
        return span_hashes(self.points, starts, ends)

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.word_starts, self.word_ends)

    def windows(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of `size` words inside one text, and each run's first word."""
        if len(words) < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        last = len(words) - size + 1
        total = words[:last].copy()
        for i in range(1, size):
            total = total * _BASE + words[i : last + i]
        first = np.flatnonzero(self.word_text[:last] == self.word_text[size - 1 :])
        return mix(total[first]), first
