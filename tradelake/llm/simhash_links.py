"""SimHash fingerprints and exact links between those that differ in few bits.

A covering family of bit masks finds the links: every bit position gets a
non-zero vector of radius + 1 bits, and every non-zero vector v of that length
gives the mask of positions whose vector has an odd product with v. Any radius
positions span too few dimensions to meet every v, so some mask misses all
bits in which a pair within the radius differs: the pair agrees under it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.llm.components import connected_components
from tradelake.llm.storage import stored

RADIUS = 3
BITS = 64
#: Fingerprints that one task compares with one another; larger groups are split by further bits.
LARGEST_GROUP = 20_000
#: Groups with over 1/HEAVY of all documents are fewer than this.
HEAVY = 1000
_CHUNK = 50_000


def covering_masks(radius: int = RADIUS) -> list[int]:
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def fingerprint(text: bytes) -> int:
    """Majority of each bit over the XXH64 hashes of all runs of three words; 0 without words."""
    words = text.lower().split()
    shingles = map(b" ".join, zip(words, words[1:], words[2:])) if len(words) > 2 else iter([b" ".join(words)])
    n, ones = max(len(words) - 2, 1) if words else 0, np.zeros(BITS, np.int64)
    for first in range(0, n, _CHUNK):
        part = islice(shingles, _CHUNK)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(42)), np.uint64, min(_CHUNK, n - first))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


@F.arrow_udf(T.LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    found = [fingerprint(t or b"") for i in range(0, len(texts), 100) for t in texts.slice(i, 100).to_pylist()]
    return pa.array(found, pa.int64())


def differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    # of signed numbers, numpy counts the bits of the absolute value
    return np.bitwise_count((a ^ b).view(np.uint64))


def components_within(values: np.ndarray, radius: int = RADIUS) -> tuple[list[int], list[int]]:
    """Links from the first value of each component to its others; each value is compared once with those left."""
    hubs, others = [], []
    while len(values) > 1:
        hub, values = values[0], values[1:]
        waiting = [hub]
        while waiting and len(values):
            near = differing_bits(values, waiting.pop()) <= radius
            found, values = values[near], values[~near]
            waiting.extend(found)
            hubs.extend(repeat(int(hub), len(found)))
            others.extend(found.tolist())
    return hubs, others


def _links_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with the same mask and key; a run may go on in the next batch."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((np.diff(rows[:2]) != 0).any(axis=0)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [rows.shape[1]]))
        values, sizes = rows[2], ends - starts
        pairs = starts[sizes == 2]
        pairs = pairs[differing_bits(values[pairs], values[pairs + 1]) <= RADIUS]
        a, b = [values[pairs]], [values[pairs + 1]]
        for i in np.flatnonzero(sizes > 2):
            hubs, others = components_within(values[starts[i] : ends[i]])
            a.append(np.array(hubs, np.int64))
            b.append(np.array(others, np.int64))
        return pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], schema)

    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate((held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])), axis=1)
        last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0)) if rows.shape[1] else []
        whole = last[-1] + 1 if len(last) else 0
        if whole:
            yield links(rows[:, :whole])
        held = rows[:, whole:]
    if held.shape[1]:
        yield links(held)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _finer(mask: int, parts: int = RADIUS + 1) -> list[int]:
    """The mask with each part of its missing bits added: a near pair differs in RADIUS bits, so it agrees on one part."""
    missing = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in missing[p::parts]) for p in range(parts)]


def near_links(values: DataFrame, largest: int = LARGEST_GROUP) -> DataFrame:
    """Links (a, b) that connect all distinct values of column `value` within RADIUS bits of each other.

    Values that agree under a mask meet in a group, where each links to one
    hub per component, so links never outnumber members. Groups over `largest`
    (at least 2^14, or 16 to try it on little data) are split by further bits first.
    """
    spark = values.sparkSession
    rows = values.select(F.lit(0).cast("long").alias("mask"), "value")
    finer, found = {0: covering_masks()}, None
    while True:
        table = [(_signed(m), _signed(f)) for m, fs in finer.items() for f in fs]
        rows = (
            rows.join(F.broadcast(spark.createDataFrame(table, "mask long, finer long")), "mask")
            .select(F.col("finer").alias("mask"), F.col("finer").bitwiseAND(F.col("value")).alias("key"), "value")
        )
        large = stored(rows.groupBy("mask", "key").count().filter(F.col("count") > largest).select("mask", "key"), "large-groups")
        split = bool(large.head(1))
        whole = rows.join(large, ["mask", "key"], "left_anti") if split else rows
        links = whole.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(_links_of_groups, "a long, b long")
        found = links if found is None else found.union(links)
        if not split:
            return found
        rows = rows.join(large, ["mask", "key"], "left_semi").select("mask", "value")
        finer = {f: _finer(f) for fs in finer.values() for f in fs}


def fingerprint_components(docs: DataFrame, largest: int = LARGEST_GROUP) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Fingerprints that differ in at most RADIUS bits are linked; component_id
    is the smallest doc_id reachable, NULL if no document there has an id. A
    null text is empty; texts without words share the fingerprint 0. Repeated
    rows stay. Other columns are ignored.

    Equal fingerprints are one class from the start, so links are only sought
    between classes, and a class of any size is one row.
    """
    prints = stored(docs.select("doc_id", _fingerprints(F.col("text").cast("binary")).alias("value")), "simhash")
    classes = stored(prints.groupBy("value").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "simhash-classes")
    roots = connected_components(near_links(classes.select("value"), largest)).toDF("value", "root")
    rooted = classes.join(roots.distinct(), "value", "left").withColumn("root", F.coalesce("root", "value"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = stored(rooted.join(least, "root").select("value", "n", "component_id"), "simhash-components")
    # classes with many documents are few, so they are broadcast and no task gets all of one
    heavy = found.filter(F.col("n") * HEAVY > prints.count()).select("value", "component_id")
    light = found.join(F.broadcast(heavy.select("value")), "value", "left_anti").select("value", "component_id")
    joined = prints.join(F.broadcast(heavy), "value").select("doc_id", "value", "component_id").union(
        prints.join(F.broadcast(heavy.select("value")), "value", "left_anti").join(light, "value").select("doc_id", "value", "component_id")
    )
    return joined.select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
