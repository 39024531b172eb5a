"""Weighted sets of word shingles, and samples that agree as often as the sets do.

A text is the set of its runs of five words, each weighted by its number of
occurrences times its inverse document frequency. Improved consistent weighted
sampling draws SAMPLES values from such a set; two sets get the same value with
a probability equal to their weighted Jaccard similarity.

Document frequencies and the random numbers of the sampling belong to hashed
features, FEATURES in all, so their tables have the same size for any corpus.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tradelake.llm.text_arrays import TextArrays, mix

SHINGLE_WORDS = 5
FEATURES = 1 << 16
SAMPLES = 36
PLAIN_SAMPLES = 24
_CHUNK = 4096


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: (text, hash, occurrences), ordered by text.

    A text of one to four words is a single shingle; one without words has none.
    """
    a = TextArrays.of(texts)
    words = a.word_hashes()
    found, first = a.windows(words, SHINGLE_WORDS)
    text = a.word_text[first]
    counts = np.bincount(a.word_text, minlength=a.n)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        at = np.searchsorted(a.word_text, short)
        whole = a.span_hashes(a.word_starts[at], a.word_ends[at + counts[short] - 1])
        text, found = np.concatenate((text, short)), np.concatenate((found, whole))
    keys = mix(found + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    _, first, times = np.unique(keys, return_index=True, return_counts=True)
    order = np.lexsort((found[first], text[first]))
    return text[first][order], found[first][order], times[order]


def feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def inverse_frequencies(document_counts: np.ndarray, documents: int) -> np.ndarray:
    """Weight of each feature; it stays positive even for a feature of every document."""
    return np.log1p(documents / np.maximum(document_counts, 1)).astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20_011)
    size = (FEATURES, SAMPLES)
    r, log_c = np.empty(size, np.float32), np.empty(size, np.float32)
    # some rows at a time: the draws are in double precision
    for first in range(0, FEATURES, _CHUNK):
        r[first : first + _CHUNK] = draw.gamma(2, 1, (_CHUNK, SAMPLES))
    for first in range(0, FEATURES, _CHUNK):
        log_c[first : first + _CHUNK] = np.log(draw.gamma(2, 1, (_CHUNK, SAMPLES)))
    return r, log_c, draw.random(size, np.float32)


def sample(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """SAMPLES values of each text, as 32-bit integers; all 0 for a text without words."""
    text, found, times = shingles(texts)
    result = np.full((len(texts), SAMPLES), np.inf, np.float32)
    features = feature(found)
    # rounded, so that machines with other logarithms draw the same values
    log_weight = (np.round(np.log(times * weights[features].astype(np.float64)) * 1024) / 1024).astype(np.float32)
    rs, log_cs, betas = _draws()
    for first in range(0, len(text), _CHUNK):
        part = slice(first, first + _CHUNK)
        r, beta = rs[features[part]], betas[features[part]]
        t = np.floor(log_weight[part, None] / r + beta)
        log_a = log_cs[features[part]] - r * (t - beta + 1)
        starts = np.flatnonzero(np.diff(text[part], prepend=-1))
        own = text[part][starts]
        result[own] = np.minimum(result[own], np.minimum.reduceat(log_a, starts, axis=0))
    values = result.view(np.int32).copy()
    values[~np.isfinite(result[:, 0])] = 0
    return values


def plain_samples(text: np.ndarray, found: np.ndarray, texts: int) -> np.ndarray:
    """PLAIN_SAMPLES values of each text's shingles, as if all weighed the same; all 0 for a text without words."""
    result = np.zeros((texts, PLAIN_SAMPLES), np.int64)
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    for i in range(PLAIN_SAMPLES if len(text) else 0):
        drawn = mix(found ^ np.uint64((i + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(33)
        result[text[starts], i] = np.minimum.reduceat(drawn, starts) + np.uint64(1)
    return result


def similarities(left: list[str], right: list[str], weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts at each place; 0 if one has no words."""
    n = len(left)
    text, found, times = shingles(left + right)
    weight = times * weights[feature(found)].astype(np.float64)
    pair, is_left = text % n, text < n
    keys = mix(found + pair.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    distinct, at = np.unique(keys, return_inverse=True)
    of_left = np.bincount(at[is_left], weight[is_left], len(distinct))
    of_right = np.bincount(at[~is_left], weight[~is_left], len(distinct))
    owner = np.zeros(len(distinct), np.int64)
    owner[at] = pair
    shared = np.bincount(owner, np.minimum(of_left, of_right), n)
    return shared / np.maximum(np.bincount(owner, np.maximum(of_left, of_right), n), 1e-12)
