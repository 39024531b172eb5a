"""Token ids of texts put together from remembered ids of their words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tradelake.llm.text_arrays import span_hashes

_SLOT_BITS = 21
#: Longer words are never looked up: texts can be made up so that such words share a hash.
_LONGEST = 64


class WordStore:
    """Encodes a word once for as long as it is remembered; words are known by their 64-bit hashes.

    cut maps the code points of several texts, and where each text starts, to
    the words' (starts, ends), in order. encode_words maps new words to (ids of
    all words in one array, number of ids of each word). All words are
    forgotten when they, or eight ids for each, exceed max_words.
    """

    def __init__(
        self,
        cut: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        max_words: int = 1_000_000,
    ):
        self.cut, self.encode_words, self.max_words = cut, encode_words, max_words
        self._clear()

    def _clear(self) -> None:
        # word 0 is no word: its hash differs from all others, which are odd
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.hashes = np.zeros(1, np.uint64)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(2, np.int64)

    def _numbers(self, text: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word in this store; words that it lacks are encoded and added."""
        hashes = span_hashes(points, starts, ends) | np.uint64(1)
        slots = hashes >> np.uint64(64 - _SLOT_BITS)
        numbers = self.slots[slots]
        long = ends - starts > _LONGEST
        new = np.flatnonzero((self.hashes[numbers] != hashes) | long)
        if len(new):
            alike = np.where(long[new], starts[new].astype(np.uint64) << np.uint64(1), hashes[new])
            _, first, same = np.unique(alike, return_index=True, return_inverse=True)
            at, known = new[first], len(self.hashes)
            spans = zip(starts[at].tolist(), ends[at].tolist(), strict=True)
            ids, counts = self.encode_words([text[start:end] for start, end in spans])
            numbers[new] = known + same
            self.slots[slots[at]] = np.arange(known, known + len(at))
            self.hashes = np.concatenate((self.hashes, hashes[at]))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
        return numbers

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if max(len(self.hashes), len(self.ids) // 8) > self.max_words:
            self._clear()
        text = "".join(texts)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        edges = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        starts, ends = self.cut(points, edges[:-1])
        numbers = self._numbers(text, points, starts, ends)
        first, counts = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        stops = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.arange(stops[-1]) + np.repeat(first - stops[:-1], counts)]
        return ids, np.diff(stops[np.searchsorted(starts, edges)])
