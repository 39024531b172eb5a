"""Byte-pair encoding with a SentencePiece model, in vectorised merge rounds.

A text is cut into words that no piece of the vocabulary can span. The
distinct words of a batch form one flat array of symbols. Each round finds
the best-ranked adjacent pair of every word, merges its occurrences from the
left, and drops the words that have no pair left. Characters without a piece
fall back to their UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.text_arrays import slices
from tradelake.llm.word_store import WordStore

SPACE = "▁"
_NONE = np.iinfo(np.int32).max
_POINTS = 0x110000
_SLOT_BITS = 19
_DECODED_ROWS = 100
# Kinds of characters: 0 space, 1 letter, 2 ASCII mark, 3 digit, 4 other.
_KINDS = np.array([1 if chr(i).isalpha() else 2 if i < 128 else 4 for i in range(_POINTS)], np.uint8)
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[ord(SPACE)] = 0


def _points_of(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def cut_words(points: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words: spaces and the letters, ASCII marks or single digit after them."""
    kinds = _KINDS[points]
    first = np.zeros(len(points) + 1, bool)
    before, after = kinds[:-1], kinds[1:]
    first[1:-1] = (before != 0) & ((after == 0) | (after == 3) | (before == 3) | (before + after == 3))
    first[text_starts] = True
    starts = np.flatnonzero(first[:-1])
    return starts, np.append(starts[1:], len(points))[: len(starts)]


@dataclass(frozen=True)
class Pieces:
    """The pieces of a model in id order; kind is n(ormal), b(yte), c(ontrol) or u(nknown)."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str
    end_id: int

    @classmethod
    def load(cls, model_path: str) -> Pieces:
        """Read a BPE model that keeps white space and adds a leading space."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        texts = tuple(model.id_to_piece(i) for i in ids)
        kinds = "".join(
            "b" if model.is_byte(i) else "c" if model.is_control(i) else "u" if model.is_unknown(i) else "n"
            for i in ids
        )
        normal = [t for t, k in zip(texts, kinds, strict=True) if k == "n"]
        starts = np.cumsum([0, *map(len, normal)])[:-1]
        if len(cut_words(_points_of(normal), starts)[0]) != len(normal):
            raise ValueError("a piece of this model spans several words; words cannot be encoded alone")
        if model.encode("  a  ") != model.encode("  a  ".replace(" ", SPACE)) or model.decode(
            model.encode("  a  ")
        ) != "  a  ":
            raise ValueError("this model changes white space before encoding")
        return cls(texts, tuple(model.get_score(i) for i in ids), kinds, model.eos_id())


class PieceCodec:
    """Encoder and decoder for one vocabulary, with a bounded store of encoded words."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        size = len(pieces.texts)
        normal = {t: i for i, (t, k) in enumerate(zip(pieces.texts, pieces.kinds, strict=True)) if k == "n"}
        self.bytes = {int(pieces.texts[i][1:-1], 16): i for i, k in enumerate(pieces.kinds) if k == "b"}
        self.surfaces = [
            bytes([int(t[1:-1], 16)]) if k == "b" else b"" if k == "c"
            else " ⁇ ".encode() if k == "u" else t.replace(SPACE, " ").encode()
            for t, k in zip(pieces.texts, pieces.kinds, strict=True)
        ]
        self.surface_bytes = np.frombuffer(b"".join(self.surfaces), np.uint8)
        self.surface_ends = np.cumsum([0, *map(len, self.surfaces)])
        # bytes above 127 form characters only together, and a leading space may follow an empty piece
        self.alone = np.array([k == "b" and s > b"\x7f" for s, k in zip(self.surfaces, self.pieces.kinds, strict=True)])
        self.empty = np.diff(self.surface_ends) == 0
        self.spaced = np.array([s.startswith(b" ") for s in self.surfaces])
        self.symbols = np.arange(size, size + _POINTS, dtype=np.int32)
        for text, i in normal.items():
            if len(text) == 1:
                self.symbols[ord(text)] = i
        _, ranks = np.unique(-np.array(pieces.scores), return_inverse=True)
        pairs = {}
        for text, i in normal.items():
            for cut in range(1, len(text)):
                left, right = (
                    normal.get(part, size + ord(part) if len(part) == 1 else None)
                    for part in (text[:cut], text[cut:])
                )
                if left is not None and right is not None:
                    pairs[(left << 21) | right] = i
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.pair_ranks = ranks[self.merged].astype(np.int32)
        # A piece can be merged at all its places at once unless it forms a
        # pair that ranks before it; then its places are merged one by one.
        own = np.concatenate((ranks, np.full(_POINTS, -1))).astype(np.int64)
        self.one_by_one = np.zeros(size, bool)
        for side in (self.keys >> 21, self.keys & ((1 << 21) - 1)):
            early = side[self.pair_ranks <= own[side]]
            self.one_by_one[early[early < size]] = True
        # Most pairs have a slot of their own; the rest are searched among few.
        slots = self._slots(self.keys)
        taken, first = np.unique(slots, return_index=True)
        self.slot_pair = np.full(1 << _SLOT_BITS, len(self.keys), np.int32)
        self.slot_pair[taken] = first
        self.shared = np.delete(np.arange(len(self.keys)), first)
        self.slot_shared = np.zeros(1 << _SLOT_BITS, bool)
        self.slot_shared[slots[self.shared]] = True
        self.keys = np.append(self.keys, -1)
        self.merged = np.append(self.merged, -1)
        self.pair_ranks = np.append(self.pair_ranks, _NONE)
        self.store = WordStore(cut_words, self.encode_words)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 21) | right
        slots = self._slots(keys)
        pair = self.slot_pair[slots]
        missed = self.keys[pair] != keys
        pair[missed] = len(self.keys) - 1
        again = np.flatnonzero(missed & self.slot_shared[slots])
        if len(again):
            rest = self.keys[self.shared]
            at = np.minimum(np.searchsorted(rest, keys[again]), len(rest) - 1)
            found = rest[at] == keys[again]
            pair[again[found]] = self.shared[at[found]]
        return self.pair_ranks[pair], self.merged[pair]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of every word after all merges: (symbols, word of each symbol)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbols[_points_of(words)]
        word = np.repeat(np.arange(len(words)), lengths)
        rank, made = self._ranks(symbols, word, np.arange(len(symbols)))
        done_symbols, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(word)))
            live = np.repeat(best < _NONE, sizes)
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(word[~live])
                symbols, word, rank, made = symbols[live], word[live], rank[live], made[live]
                best, sizes = best[best < _NONE], sizes[best < _NONE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            # of overlapping places (a run of equal symbols), every second one from the left
            runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))) % 2 == 0]
            first = np.diff(word[at], prepend=-1) != 0
            at = at[first | ~self.one_by_one[made[at]]]
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = (np.cumsum(keep) - 1)[at]
            symbols, word, rank, made = symbols[keep], word[keep], rank[keep], made[keep]
            for near in (changed, np.maximum(changed - 1, 0)):
                rank[near], made[near] = self._ranks(symbols, word, near)
        if not done_words:
            return symbols, word
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _ranks(self, symbols, word, at) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of the pair that starts at each place."""
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, made = self._look_up(symbols[at], symbols[after])
        return np.where((after > at) & (word[after] == word[at]), rank, _NONE).astype(np.int32), made

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        symbols, word = self.merge(words)
        size = len(self.pieces.texts)
        rare = np.flatnonzero(symbols >= size)
        if len(rare):
            parts = [[self.bytes[b] for b in chr(s - size).encode()] for s in symbols[rare].tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[rare] = [len(part) for part in parts]
            is_rare = np.repeat(symbols >= size, counts)
            symbols, word = np.repeat(symbols, counts), np.repeat(word, counts)
            symbols[is_rare] = [i for part in parts for i in part]
        return symbols, np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        return self.store.encode([SPACE + t.replace(" ", SPACE) if t else "" for t in texts])

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text

    def decode_all(self, ids: np.ndarray, edges: np.ndarray) -> pa.Array:
        """Texts of several runs of ids, which lie between consecutive edges."""
        filled = np.flatnonzero(np.diff(edges))
        first = ids[edges[filled]]
        starts, sizes = self.surface_ends[ids], np.diff(self.surface_ends)[ids]
        spaced = edges[filled][self.spaced[first]]
        starts[spaced] += 1
        sizes[spaced] -= 1
        ends = np.concatenate(([0], np.cumsum(sizes)))
        data = self.surface_bytes[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        texts = pa.StringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(ends[edges].astype(np.int32)), pa.py_buffer(data)
        )
        odd = np.zeros(len(texts), bool)
        odd[np.searchsorted(edges, np.flatnonzero(self.alone[ids]), "right") - 1] = True
        odd[filled[self.empty[first]]] = True
        if not odd.any():
            return texts
        again = [self.decode(ids[edges[i] : edges[i + 1]].tolist()) for i in np.flatnonzero(odd)]
        return pc.replace_with_mask(texts, pa.array(odd), pa.array(again, pa.string()))


@lru_cache(maxsize=2)
def _codec(pieces: Pieces) -> PieceCodec:
    return PieceCodec(pieces)


def encoder(spark: SparkSession, model_path: str, end: bool = True):
    """A function from a text column to its array of ids, with an end id if asked for.

    A null text counts as empty. The model file is read on the driver only.
    """
    pieces = spark.sparkContext.broadcast(Pieces.load(model_path))

    def encode(texts: pa.Array) -> pa.Array:
        codec, ids, counts = _codec(pieces.value), [], []
        for _, part in slices(texts):
            part_ids, part_counts = codec.encode(part)
            if end:
                part_ids = np.insert(part_ids, np.cumsum(part_counts), codec.pieces.end_id)
                part_counts = part_counts + 1
            ids.append(part_ids.astype(np.int32))
            counts.append(part_counts)
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(counts or [[]])))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids or [np.zeros(0, np.int32)]))

    return F.arrow_udf(encode, "array<int>")


def decoder(spark: SparkSession, model_path: str):
    """A function from a column of id arrays to texts; a null array gives an empty text."""
    pieces = spark.sparkContext.broadcast(Pieces.load(model_path))

    def decode(ids: pa.Array) -> pa.Array:
        codec, texts = _codec(pieces.value), []
        for first in range(0, len(ids), _DECODED_ROWS):
            part = ids.slice(first, _DECODED_ROWS)
            counts = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
            texts.append(codec.decode_all(part.flatten().to_numpy(), np.concatenate(([0], np.cumsum(counts)))))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return F.arrow_udf(decode, "string")


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by one space."""
    return F.array_join(ids.cast("array<string>"), " ")
