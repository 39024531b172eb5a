"""Collocations: phrases whose words occur together more often than apart.

Tasks count phrases of three and more words in a trie with hash containers and
spill whole subtrees as sorted runs. Pairs of words are counted by sorting
arrays of word numbers, which leaves such runs too. Spark brings the runs of
one prefix together and merges them.

A phrase is at most as frequent as its words and its pairs of neighbouring
words. So words are counted first, and phrases only where all pairs are
frequent. Nearly all pairs are rare, so a pass of its own finds the frequent ones
by short hashes of pairs of frequent words. Tasks know what is frequent by
bitmaps of fixed size. What shares a hash or a bit with something frequent
costs some counting and never changes a result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.storage import stored
from tradelake.llm.text_arrays import mix

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
#: Words, or phrases, that a task holds before it spills.
HELD = 1_000_000
#: Lower-case ASCII, and every character that ends a piece as a line feed.
_BYTES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Stands between pieces; no word is equal to it.
_BREAK = b"."
#: How many times as many pairs of words as phrases a task holds: they are plain numbers.
PAIRS_HELD = 4
#: Pairs are counted by numbers below this; two pairs that share one cost some counting.
PAIR_KEYS = 1 << 40
#: Bits of the maps of frequent words and pairs: 4 MB each, however large the corpus. Divides PAIR_KEYS.
MAP_BITS = 1 << 25
_BITS_IN_ROW = 32768
_READ_ROWS = 100
_RUN = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def words_of(texts: list[bytes]) -> list[bytes]:
    """The words of all texts, with _BREAK wherever a piece ends."""
    return b"\n".join(texts).translate(_BYTES).replace(b"\n", b" . ").split()


class Vocabulary:
    """Numbers and hashes of words; _BREAK is 0."""

    def __init__(self) -> None:
        self.words, self.numbers, self.hashes = [_BREAK], {_BREAK: 0}, _hashes([_BREAK])

    def __len__(self) -> int:
        return len(self.words)

    def encode(self, words: list[bytes]) -> np.ndarray:
        new = set(words).difference(self.numbers)
        self.numbers.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
        self.words.extend(new)
        if new:
            self.hashes = np.concatenate((self.hashes, _hashes(list(new))))
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))


class PhraseTrie:
    """Counts the phrases of three to LONGEST words in runs of word numbers.

    The trie's upper levels branch by word. Each leaf is a hash container of
    the rest of its phrases; one that outgrows `burst` turns into a branch with
    a container per next word. Memory is freed by spilling subtrees, largest first.
    """

    def __init__(self, burst: int = 20_000):
        self.burst, self.size = burst, 0
        self.boxes: dict[tuple, dict[tuple, int]] = {}
        self.branches: set[tuple] = set()

    def add(self, lang: str, ids: tuple[int, ...]) -> None:
        for i in range(len(ids) - 2):
            at = (lang, ids[i])
            if at in self.branches:
                at = (lang, ids[i], ids[i + 1])
            box = self.boxes.setdefault(at, {})
            before = len(box)
            for end in range(i + 3, min(i + LONGEST, len(ids)) + 1):
                rest = ids[i + len(at) - 1 : end]
                box[rest] = box.get(rest, 0) + 1
            self.size += len(box) - before
            if len(box) > self.burst and len(at) == 2:
                self.branches.add(at)
                for rest, n in self.boxes.pop(at).items():
                    self.boxes.setdefault((*at, rest[0]), {})[rest[1:]] = n

    def spill(self, keep: int = 0) -> Iterator[tuple[str, list[tuple[tuple[int, ...], int]]]]:
        """Remove subtrees until `keep` phrases are left; each leaves as a language and a sorted run."""
        for at in sorted(self.boxes, key=lambda k: len(self.boxes[k]), reverse=True):
            if self.size <= keep:
                break
            box = self.boxes.pop(at)
            self.size -= len(box)
            yield at[0], sorted((at[1:] + rest, n) for rest, n in box.items())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Some texts of one language at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, _READ_ROWS):
            of_lang: dict[str, list[bytes]] = {}
            part = batch.slice(first, _READ_ROWS)
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                of_lang.setdefault(lang, []).append(text)
            yield from of_lang.items()


def _run(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.repeat(lang, len(phrases)), phrases.cast(pa.string()), pa.array(counts, pa.int64())], _RUN)


def _count_words(held: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of single words."""
    seen: dict[str, Counter] = {}

    def spill() -> Iterator[pa.RecordBatch]:
        for lang, counts in seen.items():
            yield _run(lang, pa.array(list(counts), pa.binary()), np.fromiter(counts.values(), np.int64, len(counts)))
        seen.clear()

    for lang, texts in _texts(batches):
        counts = seen.setdefault(lang, Counter())
        counts.update(words_of(texts))
        del counts[_BREAK]
        if sum(map(len, seen.values())) > held:
            yield from spill()
    yield from spill()


def _count_pairs(held: int, frequent, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of pairs of frequent words, with their counts."""
    vocabulary, seen, size = Vocabulary(), [], 0

    def spill() -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.int64)]), return_counts=True)
        yield pa.record_batch([pa.array(keys), pa.array(counts.astype(np.int64))], ["pair", "n"])

    for lang, texts in _texts(batches):
        ids = vocabulary.encode(words_of(texts))
        hashes = vocabulary.hashes[ids]
        kept = (ids > 0) & _is_set(frequent.value, _pair_keys(lang, hashes, vocabulary.hashes[:1]))
        both = np.flatnonzero(kept[:-1] & kept[1:])
        seen.append(_pair_keys(lang, hashes[both], hashes[both + 1]).astype(np.int64))
        size += len(ids)
        if size > held:
            yield from spill()
            vocabulary, seen, size = Vocabulary(), [], 0
    yield from spill()


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _pair_keys(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of words, given by their hashes; a single word is paired with _BREAK."""
    seed = np.uint64(xxhash.xxh64_intdigest(lang.encode()))
    return mix(mix(first + seed) + second) % np.uint64(PAIR_KEYS)


def _is_set(bits: bytes, keys: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(MAP_BITS)
    held = np.frombuffer(bits, np.uint8)[at >> np.uint64(3)]
    return (held >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _keys_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        of_lang: dict[str, list[bytes]] = {}
        for lang, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            of_lang.setdefault(lang, []).append(word.encode())
        for lang, words in of_lang.items():
            yield pa.record_batch([pa.array(_pair_keys(lang, _hashes(words), _hashes([_BREAK])).astype(np.int64))], ["pair"])


def _frequent_map(keys: DataFrame) -> Broadcast:
    """A bitmap of the keys of words or pairs, MAP_BITS / 8 bytes, for all tasks."""
    rows = keys.select(F.expr(f"pair % {MAP_BITS}").alias("bit")).groupBy(
        F.expr(f"bit div {_BITS_IN_ROW}").alias("row")
    ).agg(F.expr(f"bitmap_construct_agg(bit % {_BITS_IN_ROW})").alias("bits"))
    width, bits = _BITS_IN_ROW // 8, bytearray(MAP_BITS // 8)
    for row in rows.toLocalIterator():
        bits[row["row"] * width : (row["row"] + 1) * width] = row["bits"]
    return keys.sparkSession.sparkContext.broadcast(bytes(bits))


def _count_longer(held: int, frequent, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of phrases of two and more words in which every pair is frequent."""
    vocabulary, trie, pairs, size = Vocabulary(), PhraseTrie(), {}, 0

    def spill_pairs() -> Iterator[pa.RecordBatch]:
        words = pa.array(vocabulary.words, pa.binary())
        for lang, parts in pairs.items():
            found, counts = np.unique(np.concatenate(parts), return_counts=True)
            for i in range(0, len(found), 50_000):
                part = found[i : i + 50_000]
                phrases = pc.binary_join_element_wise(words.take(pa.array(part >> 32)), words.take(pa.array(part & 0xFFFFFFFF)), b" ")
                yield _run(lang, phrases, counts[i : i + 50_000])
        pairs.clear()

    def spill(keep: int) -> Iterator[pa.RecordBatch]:
        words = vocabulary.words
        of_lang: dict[str, list] = {}
        for lang, run in trie.spill(keep):
            of_lang.setdefault(lang, []).extend(run)
        for lang, run in of_lang.items():
            phrases = pa.array([b" ".join([words[i] for i in ids]) for ids, _ in run], pa.binary())
            yield _run(lang, phrases, np.array([n for _, n in run]))

    for lang, texts in _texts(batches):
        ids = vocabulary.encode(words_of(texts))
        joined = _is_set(frequent.value, _pair_keys(lang, vocabulary.hashes[ids[:-1]], vocabulary.hashes[ids[1:]]))
        joined &= (ids[:-1] > 0) & (ids[1:] > 0)
        pairs.setdefault(lang, []).append((ids[:-1] << 32 | ids[1:])[joined])
        size += np.count_nonzero(joined)
        edges = np.flatnonzero(np.diff(joined, prepend=False, append=False))
        starts, ends = edges[0::2], edges[1::2] + 1
        for start, end in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist(), strict=True):
            trie.add(lang, tuple(ids[start:end].tolist()))
        if trie.size > held:
            yield from spill(held // 2)
        if size > PAIRS_HELD * held or len(vocabulary) > held:
            yield from spill_pairs()
            size = 0
        if len(vocabulary) > held:
            yield from spill(0)
            vocabulary, trie = Vocabulary(), PhraseTrie()
    yield from spill_pairs()
    yield from spill(0)


def _merged(runs: DataFrame) -> DataFrame:
    """One row per phrase: the runs that share their first two words meet in one partition and are added up there."""
    prefix = F.xxhash64(F.substring_index("phrase", " ", 2))
    return (
        runs.withColumn("prefix", prefix).repartition("prefix")
        .groupBy("prefix", "lang", "phrase").agg(F.sum("n").alias("n")).drop("prefix")
    )


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, held: int = HELD) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all phrases of up to LONGEST words found `least` times, and (lang, total) words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    columns = "lang string, phrase string, n long"
    words = stored(_merged(texts.mapInArrow(partial(_count_words, held), columns)), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.filter(F.col("n") >= least)
    frequent = _frequent_map(words.select("lang", "phrase").mapInArrow(_keys_of_words, "pair long"))
    # nearly all pairs are rare: they are known by numbers until the frequent ones are found
    pairs = texts.mapInArrow(partial(_count_pairs, held, frequent), "pair long, n long").repartition("pair")
    pairs = stored(pairs.groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "pairs")
    longer = _merged(texts.mapInArrow(partial(_count_longer, held, _frequent_map(pairs)), columns)).filter(F.col("n") >= least)
    return stored(words.unionByName(longer), "frequent-phrases"), totals


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, held: int = HELD) -> DataFrame:
    """The `top` phrases of each language by how much more often their words occur together than apart.

    Of all cuts of a phrase in two, the one with the lowest score counts; the
    first of equal ones. Phrases that never occur outside a longer candidate
    are left out. A null text is empty, a null language 'und'; documents
    without words add nothing, repeated rows count each time. Other columns
    are ignored.
    """
    frequent, totals = frequent_phrases(docs, least, held)
    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice(words, first, length), " ")
    size = F.size(words)
    phrases = frequent.filter(F.col("phrase").contains(" "))
    shorter = phrases.filter(size > 2).select(
        "lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), F.col("n").alias("longer")
    )
    covered = shorter.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(covered, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (F.col("longer") < F.col("n")))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("*", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    left, right = (frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right"))
    # products of counts may pass 64 bits
    exact = "cast({} as decimal(18, 0))".format
    score = F.expr(f"(1000 * ({exact('a')} * {exact('total')})) div ({exact('l')} * {exact('r')})")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(F.broadcast(totals), "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("best"))
    by_score = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    return (
        lowest.withColumn("rank", F.row_number().over(by_score))
        .filter(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "best.a", "best.l", "best.r", F.col("best.total").alias("n"), "best.score")
    )
