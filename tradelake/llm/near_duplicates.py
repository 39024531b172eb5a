"""Groups of near-duplicate texts.

Texts are weighted sets of five-word shingles (see weighted_samples). Consistent
weighted samples are joined into bands; texts that agree in a band are
candidates. A comparison is the exact weighted Jaccard similarity, and linked
texts form classes. Within a band's group every text is first compared with two
others: the one with the smallest id, and the hub, which shares the most bands
with others and so is likely to be what the rest was copied from. This links
most copies with about two comparisons each. Where a group still holds several
classes, the texts outside its largest class are then compared with all texts
of other classes in the group, in blocks, so that no link within a group is
missed. Equal texts are put together beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.components import connected_components
from tradelake.llm.storage import stored
from tradelake.llm.text_arrays import mix, slices
from tradelake.llm.weighted_samples import (
    FEATURES,
    PLAIN_SAMPLES,
    SAMPLES,
    feature,
    inverse_frequencies,
    plain_samples,
    sample,
    shingles,
    similarities,
)

BAND_SAMPLES = 4
SIMILARITY = 0.8
PLAIN_BAND_SAMPLES = 3
PLAIN_AGREEMENT = 0.6
_PAIR_CHARS = 500_000
_BLOCK = 128


def _describe(texts: pa.Array) -> pa.Array:
    """Plain samples and distinct features (16 bits each) of every text; no samples for a text without words."""
    samples, features = [], []
    for _, part in slices(texts):
        text, found, _ = shingles(part)
        values = plain_samples(text, found, len(part))
        samples += [row if row[0] else [] for row in values.tolist()]
        used = np.unique(text * FEATURES + feature(found))
        ends = np.searchsorted(used, np.arange(1, len(part)) * FEATURES)
        features += [f.astype("<u2").tobytes() for f in np.split(used % FEATURES, ends)]
    return pa.StructArray.from_arrays(
        [pa.array(samples, pa.list_(pa.int64())), pa.array(features, pa.binary())], ["samples", "features"]
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each feature occurs; feature -1 counts the texts."""
    counts, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        texts += batch.num_rows
        found = np.frombuffer(b"".join(batch["features"].to_pylist()), "<u2")
        counts += np.bincount(found, minlength=FEATURES)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"feature": np.append(used, -1), "n": np.append(counts[used], texts)})


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over texts (id, text); the driver gets FEATURES numbers.

    A class of copies counts as one document, its first. Otherwise the words that
    many copies share would lose weight, and the copies their likeness.
    These classes come from samples in which all shingles weigh the same.
    """
    describe = F.arrow_udf(_describe, "struct<samples:array<bigint>,features:binary>")
    described = texts.select("id", F.md5("text").alias("digest"), describe("text").alias("d"))
    distinct = stored(
        described.groupBy("digest").agg(F.min("id").alias("id"), F.first("d").alias("d")).select("id", "d.*"), "plain-samples"
    )
    band = lambda i: F.xxhash64(i, F.slice("samples", i * PLAIN_BAND_SAMPLES + 1, PLAIN_BAND_SAMPLES))
    bands = F.transform(F.sequence(F.lit(0), F.lit(PLAIN_SAMPLES // PLAIN_BAND_SAMPLES - 1)), band)
    _, pairs = _candidates(distinct.filter(F.size("samples") > 0).select("id", F.explode(bands).alias("band")))
    side = lambda name: distinct.select(F.col("id").alias(name), F.col("samples").alias(f"samples_{name}"))
    agreeing = F.size(F.filter(F.zip_with("samples_a", "samples_b", lambda x, y: x == y), lambda same: same))
    alike = pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b").filter(
        agreeing >= PLAIN_AGREEMENT * PLAIN_SAMPLES
    )
    copies = connected_components(alike.select("a", "b")).filter("node <> root").select(F.col("node").alias("id"))
    counted = distinct.join(copies.hint("merge"), "id", "left_anti").select("features").mapInArrow(
        _count_features, "feature bigint, n bigint"
    )
    totals = counted.groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(FEATURES + 1)
    counts[totals["feature"]] = totals["n"]  # -1 is the last place
    return inverse_frequencies(counts[:-1], max(1, int(counts[-1])))


def _bands(weights):
    """A function from a text column to one hash per band; none for a text without words."""

    def bands(texts: pa.Array) -> pa.Array:
        rows = []
        for _, part in slices(texts):
            values = sample(part, weights.value).view(np.uint32).astype(np.uint64)
            empty = ~values.any(axis=1)
            keys = np.arange(SAMPLES // BAND_SAMPLES, dtype=np.uint64)[None, :]
            for i in range(BAND_SAMPLES):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i::BAND_SAMPLES])
            rows += [[] if e else r for e, r in zip(empty.tolist(), keys.view(np.int64).tolist(), strict=True)]
        return pa.array(rows, pa.list_(pa.int64()))

    return F.arrow_udf(bands, "array<bigint>")


def _similarity(weights):
    """A function from two text columns to their weighted Jaccard similarity."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes = np.cumsum(pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy(zero_copy_only=False))
        first, result = 0, []
        # only one slice of the texts is held as Python strings at a time
        while first < len(left):
            last = max(first + 1, int(np.searchsorted(sizes, _PAIR_CHARS + (sizes[first - 1] if first else 0), "right")))
            part = slice(first, last)
            result.append(similarities(left[part].to_pylist(), right[part].to_pylist(), weights.value))
            first = last
        return pa.array(np.concatenate(result or [[]]), pa.float64())

    return F.arrow_udf(compare, "double")


def _candidates(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of (id, band): the rows of bands with several ids, and pairs (a, b) of each id with two others of its band."""
    groups = members.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("low")).filter("n > 1")
    shared = stored(members.join(groups, "band"), "shared-bands")
    ties = shared.groupBy("id").agg(F.sum("n").alias("ties"))
    hubs = shared.join(ties, "id").filter("id <> low").groupBy("band").agg(F.max_by("id", F.struct("ties", -F.col("id"))).alias("hub"))
    pairs = stored(
        shared.join(hubs, "band")
        .select("id", F.explode(F.array("low", "hub")).alias("other")).filter("id <> other")
        .select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct(),
        "candidate-pairs",
    )
    return shared, pairs


def _links_between_classes(weights):
    """A function from one block of a band's group to links (a, b) that join its classes."""

    def find(block: pa.Table) -> pa.Table:
        ids, outside = block["id"].to_numpy(), block["outside"].to_numpy()
        _, of_class = np.unique(block["root"].to_numpy(), return_inverse=True)
        parts = [(first + t, f, n) for first, part in slices(block["text"].combine_chunks()) for t, f, n in [shingles(part)]]
        text, found, times = (np.concatenate(c) for c in zip(*parts, strict=True))
        weight = times * weights.value[feature(found)].astype(np.float64)
        total = np.bincount(text, weight, len(ids))
        bounds = np.searchsorted(text, np.arange(len(ids) + 1))
        inside = np.flatnonzero(~outside[text])
        text_in, found_in, weight_in = text[inside], found[inside], weight[inside]
        links = []
        for i in np.flatnonzero(outside):
            other = ~outside & (of_class != of_class[i])
            own, own_weight = found[bounds[i] : bounds[i + 1]], weight[bounds[i] : bounds[i + 1]]
            if not other.any() or not len(own):
                continue
            at = np.minimum(np.searchsorted(own, found_in), len(own) - 1)
            hit = np.flatnonzero(own[at] == found_in)
            common = np.bincount(text_in[hit], np.minimum(own_weight[at[hit]], weight_in[hit]), len(ids))
            for j in np.flatnonzero(other & (common >= SIMILARITY * (total + total[i] - common))):
                if of_class[j] != of_class[i]:
                    links.append((ids[i], ids[j]))
                    of_class[of_class == of_class[j]] = of_class[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return find


def _join_classes(roots: DataFrame, shared: DataFrame, texts: DataFrame, weights) -> DataFrame:
    """roots (node, root) after all classes that meet in a band's group have been compared there.

    Groups of up to three texts need no more comparisons than those with two partners.
    """
    rooted = shared.filter("n > 3").join(roots.hint("merge"), F.col("id") == F.col("node"), "left").select(
        "band", "id", "n", F.coalesce("root", "id").alias("root")
    )
    classes = rooted.groupBy("band", "root").agg(F.count("*").alias("size")).groupBy("band").agg(
        F.max_by("root", F.struct("size", "root")).alias("main"), (F.sum("size") - F.max("size")).alias("rest")
    )
    left = stored(rooted.join(classes.filter("rest > 0"), "band"), "open-groups")
    if left.isEmpty():
        return roots
    blocks = lambda n: F.ceil(F.col(n) / _BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    columns = ["band", "id", "root"]
    dealt = left.select(*columns, F.lit(False).alias("outside"), own("n").alias("x"), every("rest").alias("y")).union(
        left.filter("root <> main").select(*columns, F.lit(True), every("n"), own("rest"))
    )
    found = dealt.join(texts.hint("merge"), "id").groupBy("band", "x", "y").applyInArrow(
        _links_between_classes(weights), "a bigint, b bigint"
    )
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(found))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, class_id) for every row of docs; class_id is the smallest key of the row's class.

    Texts of one class are equal, or linked through similarities of SIMILARITY
    or more. A null text counts as empty; all empty texts are equal. A text
    without words is linked to equal texts only. An empty table gives an
    empty result. Rows may repeat; keys must not be null and must be integers.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(texts))
    rows = stored(texts.select("id", F.md5("text").alias("digest"), _bands(weights)("text").alias("bands")), "bands")
    distinct = stored(rows.groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "distinct-texts")

    shared, pairs = _candidates(distinct.select("id", F.explode("bands").alias("band")))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # a key that repeats with other texts keeps all of them
    # (always a shuffle: the candidates grow with the texts)
    compared = stored(texts.join(wanted.hint("merge"), "id").distinct(), "candidate-texts")
    side = lambda name: compared.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    links = pairs.join(side("a"), "a").join(side("b"), "b").filter(_similarity(weights)("text_a", "text_b") >= SIMILARITY)
    roots = _join_classes(connected_components(links.select("a", "b")), shared, compared, weights)
    classes = distinct.select("digest", "id").join(roots, F.col("id") == F.col("node"), "left")
    return rows.join(classes.select("digest", F.coalesce("root", "id").alias("class_id")), "digest").select(
        F.col("id").alias(key), "class_id"
    )
