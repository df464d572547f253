"""Byte-level BPE encoding with the merges of many words done at once in numpy, and decoding.

A text is split by a pattern and each piece is encoded on its own.  Distinct
pieces are laid out by length in padded matrices of token ids, one row each.  In
every round each row merges its leftmost pair of lowest rank; ranks of pairs
come from an open-addressing hash table, and merged rows are compacted.  Pieces
above ``MATRIX_BYTES`` bytes follow the same order of merges with a heap, whose
cost does not grow with the square of their length.
"""

from __future__ import annotations

import base64
import heapq
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm.batches import slices, struct_array, utf8

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MATRIX_BYTES = 128
#: Encoded pieces a task remembers between batches before it starts afresh.
CACHE_PIECES = 400_000
NO_PAIR = np.iinfo(np.int32).max
MIX = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``<base64 token> <rank>``."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PairTable:
    """(left id, right id) -> id of the merged token, looked up for whole arrays at a time."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (2 * len(pairs)).bit_length())
        size = 1 << self.bits
        self.keys = np.full(size, -1, np.int64)
        self.merged = np.full(size, NO_PAIR, np.int32)
        keys = np.fromiter(((a << 32) | b for a, b in pairs), np.int64, len(pairs))
        ids = np.fromiter(pairs.values(), np.int32, len(pairs))
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            _, first = np.unique(slot[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[slot[placed]], self.merged[slot[placed]] = keys[placed], ids[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, ids, slot = keys[rest], ids[rest], (slot[rest] + 1) & (size - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids; ``NO_PAIR`` where a pair does not merge."""
        keys = (left.astype(np.int64) << 32) | right
        slot = self._slot(keys)
        out = self.merged[slot]
        there = self.keys[slot]
        out[there != keys] = NO_PAIR
        open_ = np.flatnonzero((there != keys) & (there != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return out


@dataclass
class Vocabulary:
    """Ranks (which are the token ids) in the forms that encoding and decoding need."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pairs: dict[tuple[int, int], int]
    table: PairTable

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Every split of a token into two tokens is a pair that merges into it."""
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        pairs = {(ranks[token[:at]], ranks[token[at:]]): rank for token, rank in ranks.items()
                 for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks}
        return cls(tokens, np.array([ranks[bytes([byte])] for byte in range(256)], np.int32), pairs, PairTable(pairs))


def merge_rows(ids: np.ndarray, lengths: np.ndarray, table: PairTable) -> list[list[int]]:
    """Encode rows of byte ids, padded to one width; returns each row's token ids."""
    out: list[list[int]] = [[]] * len(ids)
    rows = np.arange(len(ids))
    inside = np.arange(ids.shape[1])[None, 1:] < lengths[:, None]
    ranks = np.where(inside, table.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(inside.shape), NO_PAIR)
    while len(rows):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
        every = np.arange(len(rows))
        best = ranks[every, at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
        done = best == NO_PAIR
        if done.any():
            for row, found, length in zip(rows[done], ids[done].tolist(), lengths[done].tolist(), strict=True):
                out[row] = found[:length]
            go = ~done
            rows, ids, lengths, ranks, at, best = rows[go], ids[go], lengths[go], ranks[go], at[go], best[go]
            every = every[:len(rows)]
            if not len(rows):
                break
        # Drop the right half of each merged pair: what lies behind it moves up by one.
        width = int(lengths.max())
        ids, ranks = ids[:, :width], ranks[:, :width - 1]
        columns = np.arange(width - 1)[None, :]
        ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
        ids[every, at] = best
        if width > 2:
            ranks = np.take_along_axis(ranks, columns[:, :-1] + (columns[:, :-1] >= at[:, None]), axis=1)
            lengths = lengths - 1
            for start in (at - 1, at):
                near = np.flatnonzero((start >= 0) & (start + 1 < lengths))
                ranks[near, start[near]] = table.find(ids[near, start[near]], ids[near, start[near] + 1])
            past = np.flatnonzero((at + 1 >= lengths) & (at < ranks.shape[1]))
            ranks[past, at[past]] = NO_PAIR
        else:
            lengths, ranks = lengths - 1, ranks[:, :0]
    return out


def merge_long(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """Encode one long piece: the same merges in the same order, picked from a heap."""
    ids = vocabulary.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
    after = [*range(1, len(ids)), -1]
    before = [*range(-1, len(ids) - 1)]
    pairs = vocabulary.pairs
    waiting = [(rank, at, left, right) for at, (left, right) in enumerate(zip(ids, ids[1:], strict=False))
               if (rank := pairs.get((left, right))) is not None]
    heapq.heapify(waiting)
    while waiting:
        rank, at, left, right = heapq.heappop(waiting)
        behind = after[at]
        if ids[at] != left or behind < 0 or ids[behind] != right:
            continue
        ids[at], ids[behind], after[at] = rank, -1, after[behind]
        if after[at] >= 0:
            before[after[at]] = at
        for start in (before[at], at):
            if start >= 0 and after[start] >= 0:
                pair = ids[start], ids[after[start]]
                if pair in pairs:
                    heapq.heappush(waiting, (pairs[pair], start, *pair))
    return [token for token in ids if token >= 0]


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """Token ids of each non-empty piece, in matrices of similar lengths."""
    out: list[list[int]] = [[]] * len(pieces)
    lengths = np.array([len(piece) for piece in pieces], np.int64)
    edges = [0, 2, 4, 6, 8, 12, 16, 24, 32, 64, MATRIX_BYTES]
    for low, high in zip(edges, edges[1:], strict=False):
        chosen = np.flatnonzero((lengths > low) & (lengths <= high))
        for start in range(0, len(chosen), 1 << 15):
            part = chosen[start:start + (1 << 15)]
            padded = b"".join(pieces[at].ljust(high, b"\0") for at in part)
            ids = vocabulary.byte_ids[np.frombuffer(padded, np.uint8)].reshape(len(part), high)
            for at, found in zip(part, merge_rows(ids, lengths[part], vocabulary.table), strict=True):
                out[at] = found
    for at in np.flatnonzero(lengths > MATRIX_BYTES):
        out[at] = merge_long(pieces[at], vocabulary)
    return out


class Encoder:
    """Encodes texts, remembering the pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.split, self.seen = vocabulary, regex.compile(pattern).findall, {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(text.decode("utf-8", "replace")) for text in texts]
        if len(self.seen) > CACHE_PIECES:
            self.seen = {}
        new = list(set().union(*split) - self.seen.keys())
        found = encode_pieces([piece.encode() for piece in new], self.vocabulary)
        self.seen.update(zip(new, (struct.pack(f"<{len(ids)}I", *ids) for ids in found), strict=True))
        return [np.frombuffer(b"".join(map(self.seen.__getitem__, pieces)), "<u4") for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


ENCODED = pa.struct([("ids", pa.binary()), ("decoded", pa.binary())])


def round_trip(spark: SparkSession, text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """``ids``: a text's token ids, packed as little-endian unsigned 32-bit integers; ``decoded``: their bytes.

    The vocabulary (a few megabytes) is broadcast; null counts as empty text.
    """
    shared = spark.sparkContext.broadcast(ranks)
    held: list[Encoder] = []

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def convert(column: pa.Array) -> pa.Array:
        if not held:
            held.append(Encoder(Vocabulary.of(shared.value), pattern))
        parts = []
        for texts in slices(column):
            ids = held[0].encode(texts)
            parts.append(struct_array(ENCODED, [[x.tobytes() for x in ids], [held[0].decode(x) for x in ids]]))
        return pa.concat_arrays(parts) if parts else pa.array([], ENCODED)

    return convert(utf8(text))


def tokenize(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_tokens``, ``ids`` (packed) and ``decoded`` (the bytes read back from them).

    Whole texts are encoded, without special tokens; null and empty texts have
    no tokens; other columns are ignored, whatever their names.
    """
    coded = docs.select(F.col(id_col), round_trip(docs.sparkSession, F.col(text_col), ranks, pattern).alias("_coded"))
    return coded.select(id_col, (F.octet_length("_coded.ids") / 4).cast("bigint").alias("n_tokens"), "_coded.*")
