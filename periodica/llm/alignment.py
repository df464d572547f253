"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers spell every text in the same bytes, so each token covers a range
of them.  Per batch, ``merge_asof`` finds for each token's start the token of the
other side that covers it; both directions together give all overlaps.  Where two
overlapping tokens end together, a group of tokens ends that both sides share.

Neither tokenizer joins a word to the space after it, so a task tokenises
each distinct word once and puts the texts' tokens together from those.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from periodica.llm.batches import slices, struct_array, utf8

WORD_START = re.compile(r"(?<=\S) (?=\S)")
SLICE_BYTES = 1 << 18
MAX_KNOWN = 6 << 20  # characters, with 20 more for each word
LISTS_AT_ONCE = 256
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, groups binary, links array<bigint>"
ALIGNED_ARROW = pa.struct([(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_overlaps")]
                          + [("groups", pa.binary()), ("links", pa.list_(pa.int64()))])


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of two tokenizer files: a byte-level BPE (JSON) and a SentencePiece model with byte fallback."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str, pieces_path: str) -> TokenizerFiles:
        with open(byte_level_path, encoding="utf-8") as byte_level, open(pieces_path, "rb") as pieces:
            return cls(byte_level.read(), pieces.read())


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next from U+0100."""
    shown = [byte for byte in range(256) if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


class _Side:
    """One tokenizer's tokens of some words, and how its tokens are spelt and numbered."""

    def __init__(self, spelling: list[bytes], ends: tuple[bytes, bytes]):
        self.spelling = spelling
        self.lengths = np.array([len(token) for token in spelling])
        self.names = [np.array([b"%d" % at + end for at in range(len(spelling))], object) for end in ends]

        self.forget()

    def forget(self) -> None:
        self.ids = self.counts = np.zeros(0, np.int64)

    def learn(self, encoded: list[list[int]]) -> None:
        """Number further words, given the tokens of each."""
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(encoded), np.int64, counts.sum())]
        self.counts = np.r_[self.counts, counts]

    def spell(self, encoded: list[list[int]]) -> bytes:
        return b"".join(map(self.spelling.__getitem__, chain.from_iterable(encoded)))

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of the words with these numbers, one after the other, and how many each word has."""
        counts = self.counts[words]
        shift = (np.cumsum(self.counts) - self.counts)[words] - (np.cumsum(counts) - counts)
        return self.ids[np.repeat(shift, counts) + np.arange(counts.sum())], counts


class Aligner:
    """Tokenises texts both ways and relates the tokens."""

    def __init__(self, files: TokenizerFiles):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.byte_level = Tokenizer.from_str(files.byte_level)
        self.byte_level.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        letters = _byte_letters()
        names = [self.byte_level.id_to_token(at) for at in range(self.byte_level.get_vocab_size())]
        self.a = _Side([bytes(letters.get(letter, 63) for letter in name) for name in names], (b",", b"|"))
        pieces = [self.pieces.id_to_piece(at) for at in range(self.pieces.get_piece_size())]
        self.b = _Side([bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(at) else piece.replace("▁", " ").encode()
                        for at, piece in enumerate(pieces)], (b",", b";"))
        inner = isinstance(self.byte_level.pre_tokenizer, ByteLevel) and not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.split = WORD_START.split if inner else lambda text: [text]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.letters = 0
        self.spelt = np.zeros(0, bool)
        self.a.forget()
        self.b.forget()

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The numbers of some words; new ones are tokenised, and all are forgotten when they grow too many."""
        if self.letters > MAX_KNOWN:
            self._forget()
        new = [word for word in words if word not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.letters += sum(map(len, new)) + 20 * len(new)
            self.spelt = np.r_[self.spelt, self._learn(new)]
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _learn(self, words: list[str]) -> np.ndarray:
        """Tokenise words, each with a space before it; false for those that the tokens spell differently."""
        spaced = [" " + word for word in words]
        a = [encoding.ids for encoding in self.byte_level.encode_batch(spaced, add_special_tokens=False)]
        b = self.pieces.encode(words, num_threads=1)
        self.a.learn(a)
        self.b.learn(b)
        if self.a.spell(a) == self.b.spell(b) == "".join(spaced).encode():
            return np.ones(len(words), bool)
        return np.array([self.a.spell([x]) == self.b.spell([y]) == word.encode() for x, y, word in zip(a, b, spaced, strict=True)], bool)

    def align(self, texts: list[str]) -> list:
        """For each text the fields of ALIGNED; zeros and nothing where the tokens do not spell the text."""
        words = [self.split(text) if text else [] for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        numbers, distinct = pd.factorize(np.array([word for some in words for word in some], object))
        out = [np.zeros(len(texts), np.int64) for _ in range(4)] + [[b""] * len(texts), [[]] * len(texts)]
        if not len(numbers):
            return out
        numbers = self._numbers(distinct.tolist())[numbers]
        owner = np.repeat(np.arange(len(texts)), sizes)
        good = np.bincount(owner, ~self.spelt[numbers], len(texts)) == 0
        numbers, owner = numbers[good[owner]], owner[good[owner]]
        good &= sizes > 0
        docs = np.flatnonzero(good)
        if not len(docs):
            return out
        (a, a_counts), (b, b_counts) = self.a.of(numbers), self.b.of(numbers)
        a_doc, b_doc = np.repeat(owner, a_counts), np.repeat(owner, b_counts)
        a_end, b_end = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        # Positions run on from text to text, so one number is the key of both text and place.
        a_at = pd.DataFrame({"start": a_end - self.a.lengths[a]})
        b_at = pd.DataFrame({"start": b_end - self.b.lengths[b]})
        b_over = pd.merge_asof(a_at, b_at.assign(token=np.arange(len(b))), on="start")["token"].to_numpy()
        a_over = pd.merge_asof(b_at, a_at.assign(token=np.arange(len(a))), on="start")["token"].to_numpy()
        only_b = a_at["start"].to_numpy()[a_over] != b_at["start"].to_numpy()  # else the first direction has the pair
        pair_a = np.r_[np.arange(len(a)), a_over[only_b]]
        pair_b = np.r_[b_over, np.flatnonzero(only_b)]
        together = a_end[pair_a] == b_end[pair_b]
        # Each place where both end has one pair; in order of the texts these are the ends of the groups.
        last_a, last_b = np.sort(pair_a[together]), np.sort(pair_b[together])
        out[0], out[1] = np.bincount(a_doc, minlength=len(texts)), np.bincount(b_doc, minlength=len(texts))
        out[2], out[3] = (np.bincount(a_doc[tokens], minlength=len(texts)) for tokens in (last_a, pair_a))
        groups = self._groups(a, b, last_a, last_b)
        token_ends = np.cumsum(out[0] + out[1])
        links = (a[last_a] << 32) | b[last_b]
        link_ends = np.cumsum(out[2])
        for doc in docs:
            out[4][doc] = b"".join(groups[token_ends[doc] - out[0][doc] - out[1][doc]:token_ends[doc]])[:-1]
            out[5][doc] = links[link_ends[doc] - out[2][doc]:link_ends[doc]]
        return out

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> list[bytes]:
        """All tokens' numbers with the sign that follows each, group by group, those of the first tokenizer first."""
        a_sizes, b_sizes = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        out = np.empty(len(a) + len(b), object)
        a_names, b_names = self.a.names[0][a], self.b.names[0][b]
        a_names[last_a], b_names[last_b] = self.a.names[1][a[last_a]], self.b.names[1][b[last_b]]
        out[np.arange(len(a)) + np.repeat(last_b + 1 - b_sizes, a_sizes)] = a_names
        out[np.arange(len(b)) + np.repeat(last_a + 1, b_sizes)] = b_names
        return out.tolist()


def align_tokens(docs: DataFrame, files: TokenizerFiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and how the tokens of both tokenizers lie over its text.

    The first tokenizer reads the text with a space before it; the second adds that space itself.

    * ``n_a``, ``n_b``: tokens of each; ``n_overlaps``: pairs of tokens that share bytes
    * ``groups``: ``a1,a2|b1;a3|b2,b3``, token ids between the places where both sides' tokens end; ``n_groups``
    * ``links``: the pairs of tokens that end together, each as ``a * 2**32 + b``

    Texts that are null or empty, or that the tokens spell differently, have no tokens.  Other columns do not matter.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(files)
        for batch in batches:
            at = 0
            for some in slices(batch.column(1), SLICE_BYTES):
                found = struct_array(ALIGNED_ARROW, aligner.align([text.decode() for text in some])).flatten()
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(some)), *found],
                                                 [batch.schema.names[0], *(field.name for field in ALIGNED_ARROW)])
                at += len(some)

    texts = docs.select(F.col(id_col), utf8(F.col(text_col)).alias("_text"))
    return texts.mapInArrow(aligned, StructType([texts.schema[0], *StructType.fromDDL(ALIGNED).fields]))


def count_links(aligned: DataFrame) -> DataFrame:
    """Adds ``n_links``, ``count_sum`` and ``n_best`` for the column ``links`` of a stored table.

    The count of a pair of ids is how often it is linked in all documents; ``count_sum`` adds it up over a
    document's links, and ``n_best`` says how many of them have the highest count of their second id.

    Tokens that end together spell the same end, so a token has no more partners than twice its bytes: the
    table of counts is bounded by the two vocabularies, whatever the number of documents, and every task gets it.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toArrow()
    links, often = (counts.column(name).to_numpy() for name in ("link", "count"))
    best = np.zeros(int((links & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(best, links & 0xFFFFFFFF, often)
    is_best = (often == best[links & 0xFFFFFFFF]).astype(np.int64)

    @F.arrow_udf("n_links bigint, n_best bigint, count_sum bigint")
    def summed(column: pa.Array) -> pa.Array:
        return link_sums(column, links, is_best, often)

    return aligned.withColumn("_counted", summed("links")).select(*aligned.columns, "_counted.*")


def link_sums(column: pa.Array, links: np.ndarray, is_best: np.ndarray, often: np.ndarray) -> pa.StructArray:
    """Per list of links their number and the sums of ``is_best`` and ``often``, which go with the sorted ``links``.

    A batch can hold thousands of long texts, so only some lists at a time are looked up.
    """
    sums = [np.zeros((3, 0), np.int64)]
    for first in range(0, len(column), LISTS_AT_ONCE):
        some = column.slice(first, LISTS_AT_ONCE)
        ends = np.r_[0, np.cumsum(some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))]
        at = np.searchsorted(links, some.flatten().to_numpy(zero_copy_only=False))
        sums.append(np.stack([np.diff(ends), *(np.diff(np.r_[0, np.cumsum(values[at])][ends]) for values in (is_best, often))]))
    return struct_array(pa.struct([(name, pa.int64()) for name in ("n_links", "n_best", "count_sum")]), list(np.hstack(sums)))
