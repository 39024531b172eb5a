"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. Three consecutive letters
are bound into one vector: the vectors of the first two are rotated by two
places and by one, and all three are multiplied. The sum of a text's bound
vectors is its profile; the sum of the profiles of a language's texts is the
language's prototype. A text gets the language whose prototype has the highest
cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.text_arrays import mix, slices

DIMENSIONS = 512
UNKNOWN = "und"
_SLICE_CHARS, _BLOCK_TEXTS = 200_000, 64


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For every code point its lower-case letter; a space for all that is no letter."""
    lower = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            small = c.lower()
            lower[point] = ord(small) if len(small) == 1 else point
    return lower


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """A row of +1 and -1 for each code point, the same in every process."""
    seeds = points.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(seeds + np.uint64(1))).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _bound(keys: np.ndarray) -> np.ndarray:
    """The bound vector of each key of three letters."""
    letters = np.stack([keys >> 42, (keys >> 21) & 0x1FFFFF, keys & 0x1FFFFF])
    known, at = np.unique(letters, return_inverse=True)
    vectors, at = letter_vectors(known), at.reshape(letters.shape)
    return np.roll(vectors, 2, axis=1)[at[0]] * np.roll(vectors, 1, axis=1)[at[1]] * vectors[at[2]]


def profiles(texts: list[str]) -> np.ndarray:
    """Unit-length profile of each text; zeros for a text without a letter."""
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    points = np.frombuffer((" " + "  ".join(texts) + " ").encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    owner = np.repeat(np.arange(len(texts)), lengths)
    letters = _lower_letters()[points].astype(np.int64)
    # one space between words
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32) | (owner[1:] != owner[:-1])
    letters, owner = letters[keep], owner[keep]
    inside = (owner[2:] == owner[:-2]) & (letters[1:-1] != 32)
    keys = ((letters[:-2] << 42) | (letters[1:-1] << 21) | letters[2:])[inside]
    owner = owner[2:][inside]
    if not len(keys):
        return result
    place, distinct = pd.factorize(keys)
    vectors = _bound(np.asarray(distinct)).astype(np.float32)
    for first in range(0, len(texts), _BLOCK_TEXTS):
        a, b = np.searchsorted(owner, (first, first + _BLOCK_TEXTS))
        here, at = pd.factorize(place[a:b])
        n = min(_BLOCK_TEXTS, len(texts) - first)
        counts = np.bincount((owner[a:b] - first) * len(at) + here, minlength=n * len(at)).reshape(n, len(at))
        if len(at):
            result[first : first + n] = counts.astype(np.float32) @ vectors[at]
    return result / np.maximum(np.linalg.norm(result, axis=1, keepdims=True), 1e-9)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summed profile per language of a task's texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for first, part in slices(batch["text"], _SLICE_CHARS):
            made, own = profiles(part), langs[first : first + len(part)]
            for lang in set(own.tolist()):
                totals[lang] = totals.get(lang, 0) + made[own == lang].sum(axis=0, dtype=np.float64)
    if totals:
        yield pa.record_batch(
            {"lang": pa.array(list(totals), pa.string()), "profile": pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))}
        )


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """Prototype of every non-null language of docs, from all its texts.

    The driver gets one vector of DIMENSIONS numbers per language.
    """
    rows = docs.filter(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sums = rows.mapInArrow(_sums, "lang string, profile array<double>")
    totals = sums.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    prototypes: dict[str, list[float]] = {}
    for row in totals.orderBy("lang", "pos").collect():
        prototypes.setdefault(row["lang"], []).append(row["total"])
    return {k: v for k, v in prototypes.items() if any(v)}


def language_of(prototypes: dict[str, list[float]]):
    """A function from a text column to a struct of lang_pred and score.

    score is the cosine with the best prototype, 0 at least. A text that is
    null or has no letter is `und` with score 0, as is any text when no
    language was learned.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for _, part in slices(texts, _SLICE_CHARS):
            made = profiles(part)
            cosines = np.column_stack((made @ matrix.T, np.full(len(part), -2.0)))
            best, known = cosines.argmax(axis=1), made.any(axis=1) & bool(names)
            langs += [names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())], names=["lang_pred", "score"]
        )

    # a filter on the result would otherwise predict a second time
    return F.arrow_udf(
        predict, T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    ).asNondeterministic()
