"""Packing of documents into training sequences of several lengths.

Every document is routed to the smallest context size that holds it; what
exceeds the largest size fills windows of its own. Tiers are packed from the
longest to the shortest. The gap that a document leaves in its window is filled
with documents of shorter tiers, the last of which is cut to fit, so windows
are full. Windows of one size are grouped into steps of equal token count.

Packing happens where the documents lie: each task packs its own partition in
one pass and keeps no more than a group of documents in memory. At most the
last windows of a partition are not full.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.text_arrays import slices
from tradelake.llm.word_store import WordStore

CONTEXTS = (512, 1024, 2048, 4096)
STEP_TOKENS = 8 * CONTEXTS[-1]
GROUP_TOKENS = 1_000_000
END_ID = 2
_WORDS_AT_ONCE = 1000
# Kinds of characters: 0 space, 1 letter, 2 mark, 3 digit, 4 other. A combining
# mark ends a run of letters, so letters whose small form holds one are left out.
_KINDS = np.full(0x110000, 4, np.uint8)
_KINDS[[i for i in range(0x250) if chr(i).isalpha() and chr(i).lower().isalpha()]] = 1
_KINDS[[ord(c) for c in ".,;:!?#$%&*()\""]] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[[ord(" "), ord("\n")]] = 0
_COLUMNS = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, context int, step_id bigint"

#: A part of a document: (number of the document, first token, tokens).
Part = tuple[int, int, int]


class TierPacker:
    """Fills windows from queues of document parts, one queue for each context size."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS):
        self.contexts = contexts
        self.waiting: list[list[Part]] = [[] for _ in contexts]

    def add(self, doc: int, start: int, length: int) -> list[tuple[int, list[Part]]]:
        """Queue a document; windows that it fills alone are returned."""
        full, largest = [], self.contexts[-1]
        while length >= largest:
            full.append((largest, [(doc, start, largest)]))
            start, length = start + largest, length - largest
        if length:
            self.waiting[bisect_left(self.contexts, length)].append((doc, start, length))
        return full

    def _fill(self, gap: int, tier: int) -> list[Part]:
        """Parts of shorter tiers, or of the same tier if there are none, for a gap."""
        parts = []
        while gap:
            source = next((t for t in range(tier, -1, -1) if self.waiting[t] and self.contexts[t] <= gap), None)
            if source is None:
                source = next((t for t in range(tier + 1) if self.waiting[t]), None)
            if source is None:
                break
            doc, start, length = self.waiting[source].pop()
            used = min(gap, length)
            parts.append((doc, start, used))
            gap -= used
            if used < length:
                self.add(doc, start + used, length - used)
        return parts

    def pack(self, last: bool = False) -> Iterator[tuple[int, list[Part]]]:
        """Windows (context size, parts). Unless it is the last call, what does not fill one keeps waiting."""
        for tier in range(len(self.contexts) - 1, -1, -1):
            size = self.contexts[tier]
            while self.waiting[tier]:
                first = self.waiting[tier].pop()
                parts = [first, *self._fill(size - first[2], tier)]
                if sum(p[2] for p in parts) < size and not last:
                    for part in parts:
                        self.add(*part)
                    return
                yield size, parts


def cut_words(points: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts of texts that get the same ids alone.

    The tokenizer starts a new token at white space, at a digit, and at a mark after a letter.
    """
    kinds = _KINDS[points]
    first = np.zeros(len(points) + 1, bool)
    before, after = kinds[:-1], kinds[1:]
    first[1:-1] = ((before == 0) != (after == 0)) | ((before == 1) & (after == 2)) | (after == 3)
    first[text_starts] = True
    starts = np.flatnonzero(first[:-1])
    ends = np.append(starts[1:], len(points))[: len(starts)]
    is_word = kinds[starts] != 0
    return starts[is_word], ends[is_word]


def _lowered(text: str) -> str:
    """A text in lower case, which the tokenizer ignores, so that fewer distinct words are left.

    Texts with a capital sigma, whose small form depends on the place, with a
    dotted capital I, whose small form holds a combining mark, or with marks
    like those of special tokens keep their case.
    """
    return text if "\u03a3" in text or "\u0130" in text or "<|" in text else text.lower()


@lru_cache(maxsize=1)
def _store(tokenizer_json: str) -> WordStore:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word; words are encoded many at a time, with a space between them."""
        ids, counts = [], []
        for first in range(0, len(words), _WORDS_AT_ONCE):
            part = words[first : first + _WORDS_AT_ONCE]
            found = tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in part])
            owner = np.searchsorted(ends, [start for start, _ in found.offsets], "right")
            ids.append(np.array(found.ids, np.int32))
            counts.append(np.bincount(owner.astype(np.int64), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    return WordStore(cut_words, encode_words)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> DataFrame:
    """One row for each part of a document in a sequence.

    Columns: key, `start` and `length` of the part in its document, `ids`
    (32-bit little-endian), `doc_tokens`, `sequence_id`, `offset` in the
    sequence, `context` (the sequence's size) and `step_id`. A document is its
    tokens and end_id; a null or empty text is only end_id. The tokenizer must
    ignore case and white space between words. Sequence ids derive from the partition,
    so docs should be read from storage, where partitions stay the same when a
    task runs again.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    kept_type = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, packer = _store(tokenizer.value), TierPacker()
        tokens: dict[int, tuple[object, np.ndarray]] = {}
        first_id, windows, steps, held, seen = TaskContext.get().partitionId() << 33, 0, {}, 0, 0

        def rows(made) -> Iterator[pa.RecordBatch]:
            nonlocal windows
            out = []
            for size, parts in made:
                offset, n = 0, steps.get(size, 0)
                steps[size] = n + 1
                # a step holds windows of one size
                step = first_id + n * size // STEP_TOKENS * len(CONTEXTS) + CONTEXTS.index(size)
                for doc, start, length in parts:
                    own, ids = tokens[doc]
                    part = ids[start : start + length].astype("<u4").tobytes()
                    out.append((own, start, length, part, len(ids), first_id + windows, offset, size, step))
                    offset += length
                windows += 1
            if out:
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
                )

        names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_id"]
        types = [None, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
        for batch in batches:
            types[0], keys = batch["key"].type, batch["key"].to_pylist()
            for at, texts in slices(batch["text"]):
                ids, counts = store.encode([_lowered(t) for t in texts])
                full, ends = [], np.cumsum(counts)
                for i, (end, count) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True)):
                    tokens[seen] = keys[at + i], np.append(ids[end - count : end], np.int32(end_id))
                    full += packer.add(seen, 0, count + 1)
                    held, seen = held + count + 1, seen + 1
                yield from rows(full)
                if held >= GROUP_TOKENS:
                    yield from rows(packer.pack())
                    tokens = {part[0]: tokens[part[0]] for tier in packer.waiting for part in tier}
                    held = 0
        yield from rows(packer.pack(last=True))

    return (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(pack, f"key {kept_type}, {_COLUMNS}")
        .withColumnRenamed("key", key)
    )
