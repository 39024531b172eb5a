"""Counts that describe the form of a text: words, lines, repeats, character kinds."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.text_arrays import TextArrays, mix, slices

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?。！？…"
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for with was are be this from by it on as at "
    "der die das und den von zu mit sich ist ein eine auf für nicht im dem "
    "le la les des et un une que qui est pour dans du de en pas au "
    "el los las del se por con una no su al lo y"
).split()

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_same_as_last", "n_common_words",
    "n_letters", "n_capitals", "n_digits", "n_ends", "n_exclamations", "n_chars",
)
_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _END, _EXCLAMATION = 1, 2, 4, 8, 16, 32


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kinds of every code point, as bits."""
    kinds = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            kinds[point] = _LETTER | (_CAPITAL if c.isupper() else 0)
        elif c.isdigit():
            kinds[point] = _DIGIT
    for chars, kind in ((SYMBOLS, _SYMBOL), (SENTENCE_ENDS, _END), ("!", _EXCLAMATION)):
        for c in chars:
            kinds[ord(c)] |= kind
    return kinds


@lru_cache(maxsize=1)
def _common() -> np.ndarray:
    forms = [f for w in COMMON_WORDS for f in (w, w.capitalize(), w.upper())]
    return np.unique(TextArrays.of([" ".join(forms)]).word_hashes())


def _within_text(hashes: np.ndarray, text: np.ndarray) -> pd.Series:
    """Hashes that are equal only if they are of the same text."""
    return pd.Series(mix(hashes + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)))


def count(texts: list[str]) -> dict[str, np.ndarray]:
    """Every count of COUNTS for each text."""
    a = TextArrays.of(texts)
    words, kinds = a.word_hashes(), _kinds()[a.points]
    of_kind = lambda kind: np.add.reduceat((kinds & kind) > 0, a.text_starts[:-1], dtype=np.int64)

    line_ends = np.flatnonzero(a.points == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    filled = np.diff(np.searchsorted(a.word_starts, np.append(line_starts, len(a.points)))) > 0
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(a.text_starts, line_starts, "right") - 1
    lines = _within_text(a.span_hashes(line_starts, line_ends), line_text)

    windows, first = a.windows(words, 3)
    repeated = first[_within_text(windows, a.word_text[first]).duplicated(keep=False).to_numpy()]
    in_repeat = np.zeros(len(words) + 2, bool)
    for i in range(3):
        in_repeat[repeated + i] = True

    distinct = ~_within_text(words, a.word_text).duplicated().to_numpy()
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (a.word_text[1:] == a.word_text[:-1])
    common = _common()
    is_common = common[np.minimum(np.searchsorted(common, words), len(common) - 1)] == words
    per_word = lambda mask: np.bincount(a.word_text[mask], minlength=a.n)
    return {
        "n_words": np.bincount(a.word_text, minlength=a.n),
        "word_chars": a.per_text_of_words(a.word_ends - a.word_starts).astype(np.int64),
        "n_symbols": of_kind(_SYMBOL),
        "n_dup_lines": np.bincount(line_text[lines.duplicated().to_numpy()], minlength=a.n),
        "n_repeat_words": per_word(in_repeat[: len(words)]),
        "n_lines": np.bincount(line_text, minlength=a.n),
        "n_distinct_words": per_word(distinct),
        "n_same_as_last": per_word(same),
        "n_common_words": per_word(is_common),
        "n_letters": of_kind(_LETTER),
        "n_capitals": of_kind(_CAPITAL),
        "n_digits": of_kind(_DIGIT),
        "n_ends": of_kind(_END),
        "n_exclamations": of_kind(_EXCLAMATION),
        "n_chars": np.diff(a.text_starts) - 1,
    }


def _struct(texts: pa.Array) -> pa.Array:
    parts = [count(part) for _, part in slices(texts)]
    columns = [np.concatenate([p[c] for p in parts] or [[]]).astype(np.int64) for c in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(COUNTS))


#: Text column to a struct of all COUNTS; a null text counts as empty. Marked as not
#: deterministic, as a filter on the counts would otherwise compute them a second time.
text_counts = F.arrow_udf(_struct, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])).asNondeterministic()


def shares(counts: str) -> dict[str, Column]:
    """Ratios of the counts in a struct column that text_counts made, 0 for an empty text."""
    c = lambda name: F.col(f"{counts}.{name}")
    share = lambda part, whole: c(part) / F.greatest(c(whole), F.lit(1))
    return {
        "repeated": share("n_repeat_words", "n_words"),
        "same_as_last": share("n_same_as_last", "n_words"),
        "distinct": share("n_distinct_words", "n_words"),
        "common": share("n_common_words", "n_words"),
        "symbols": share("n_symbols", "n_words"),
        "ends": share("n_ends", "n_words"),
        "exclamations": share("n_exclamations", "n_words"),
        "duplicate_lines": share("n_dup_lines", "n_lines"),
        "capitals": share("n_capitals", "n_letters"),
        "letters": share("n_letters", "word_chars"),
        "word_length": share("word_chars", "n_words"),
    }
