"""How text filters interact: what each removes in every order they can run in.

One pass over the UTF-8 bytes of a slice of texts classifies every byte by a
table; the changes between space and word bytes are the word spans. The spans
go into a hash table that is verified byte by byte, which gives the exact
number of distinct words.

A document is then reduced to the letters of the filters it fails. Since the
outcome of any order depends on these letters alone, all orders are played
through on counts per combination, never on documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.text_arrays import TextArrays, mix

SPACE, CAPITAL, SYMBOL, FIRST_BYTE = 1, 2, 4, 8
SLICE_BYTES = 250_000
COUNTS = ("words", "distinct_words", "capitals", "symbols", "points")

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, FIRST_BYTE, np.uint8)
    kinds[0x80:0xC0] = 0
    kinds[[32, *range(9, 14)]] |= SPACE
    kinds[ord("A") : ord("Z") + 1] |= CAPITAL
    kinds[list(b"#$%&*|")] |= SYMBOL
    return kinds


KINDS = _byte_kinds()


def _repeated(a: TextArrays) -> np.ndarray:
    """Whether each word occurred before in its text, by hash, with equal hashes verified byte by byte."""
    keys = mix(a.word_hashes() + a.word_text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    one, other = order[same], order[same + 1]
    lengths = a.word_ends[one] - a.word_starts[one]
    repeated = np.zeros(len(keys), bool)
    repeated[other] = True
    equal = np.array_equal(lengths, a.word_ends[other] - a.word_starts[other]) and np.array_equal(a.word_text[one], a.word_text[other])
    if equal:
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        equal = np.array_equal(
            a.points[np.repeat(a.word_starts[one], lengths) + within], a.points[np.repeat(a.word_starts[other], lengths) + within]
        )
    if not equal:  # different words share a hash
        seen: set[tuple[int, bytes]] = set()
        for i, span in enumerate(zip(a.word_text.tolist(), a.word_starts.tolist(), a.word_ends.tolist(), strict=True)):
            word = (span[0], a.points[span[1] : span[2]].tobytes())
            repeated[i] = word in seen
            seen.add(word)
    return repeated


def count(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The COUNTS, one row each, of the texts that lie between consecutive bounds in the bytes."""
    n = len(bounds) - 1
    if not len(data):
        return np.zeros((len(COUNTS), n), np.int64)
    kinds = KINDS[data]
    in_word = (kinds & SPACE) == 0
    begins, ends = in_word.copy(), in_word.copy()
    begins[1:] &= ~in_word[:-1]
    ends[:-1] &= ~in_word[1:]
    first, last = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    begins[first], ends[last] = in_word[first], in_word[last]
    starts = np.flatnonzero(begins)
    a = TextArrays(data, bounds, starts, np.flatnonzero(ends) + 1, np.searchsorted(bounds, starts, "right") - 1)
    words = np.bincount(a.word_text, minlength=n)
    of_kind = [a.per_text(np.flatnonzero(kinds & kind)) for kind in (CAPITAL, SYMBOL, FIRST_BYTE)]
    return np.stack([words, words - np.bincount(a.word_text[_repeated(a)], minlength=n), *of_kind])


def _struct(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    parts, first = [np.zeros((len(COUNTS), 0), np.int64)], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        parts.append(count(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]))
        first = last
    return pa.StructArray.from_arrays([pa.array(row) for row in np.concatenate(parts, axis=1)], names=list(COUNTS))


#: Text column to a struct of all COUNTS; a null text counts as empty.
byte_counts = F.arrow_udf(_struct, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))


def failed_filters(counts: str) -> Column:
    """The letters of the filters A to D that a text with these counts fails.

    A: under 100 words. B: under 80 percent of the words are distinct. C: over
    10 percent capitals. D: any of the characters #$%&*|.
    """
    c = lambda name: F.col(f"{counts}.{name}")
    fails = {
        "A": c("words") < 100,
        "B": 100 * c("distinct_words") < 80 * c("words"),
        "C": 100 * c("capitals") > 10 * c("points"),
        "D": c("symbols") > 0,
    }
    return F.concat(*[F.when(fails[letter], letter).otherwise("") for letter in fails])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part (language) and combination of failed filters: n, good and toxic ones among them.

    E fails if a document with a smaller id has the same text. Of every text,
    one document is the first; documents are summed per text and labels
    before the first is found, so that no number of copies matters. Documents
    without an id come last; of rows that share an id one counts as first. A
    null text is empty, a null language the part ''. A document is good or
    toxic if any of its labels says so. Other columns are ignored.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    reduced = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        byte_counts("text").alias("counts"),
    ).select("doc_id", "part", "digest", failed_filters("counts").alias("failed"))
    alike = (
        reduced.join(marks, "doc_id", "left")
        .groupBy("digest", "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")).alias("least"))
    )
    # a text has few combinations of part and labels, however many copies
    holds_first = F.row_number().over(Window.partitionBy("digest").orderBy("least")) == 1
    first = F.when(holds_first, 1).otherwise(0)
    split = alike.withColumn("first", first).select(
        "part", "good", "toxic",
        F.explode(
            F.array(
                F.struct("failed", F.col("first").cast("long").alias("n")),
                F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("first")).alias("n")),
            )
        ).alias("of"),
    )
    n = F.col("of.n")
    return split.groupBy("part", "of.failed").agg(
        F.sum(n).alias("n"), F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic")
    )


def audit_orders(failures: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per part.

    kept and removed follow the order; redundant documents fail the filter but
    went earlier. unique_fails, and shapley, the filter's removals summed over
    all orders, are the same in every order: a document that fails k filters is
    removed by each of them in one of k orders.
    """
    steps = failures.select(
        "*", F.explode(F.array(*map(F.lit, ORDERS))).alias("filter_order")
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letter = F.expr("substring(filter_order, step, 1)")
    fails = F.expr("instr(failed, substring(filter_order, step, 1)) > 0")
    went_before = F.expr("translate(failed, left(filter_order, step - 1), '') <> failed")
    removed = fails & ~went_before
    total = lambda which, what: F.sum(F.when(which, what).otherwise(0)).cast("long")
    n = F.col("n")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~went_before, n).alias("kept"),
        total(removed, n).alias("removed"),
        total(fails & went_before, n).alias("redundant"),
        total(F.col("failed") == letter, n).alias("unique_fails"),
        total(removed, F.col("good")).alias("good_lost"),
        total(removed, F.col("toxic")).alias("toxic_lost"),
        total(fails, F.expr(f"n * ({len(ORDERS)} div length(failed))")).alias("shapley"),
    )
