"""Which documents repeat passages of a benchmark: a set join filtered by each window's rarest word.

A benchmark item is cut into windows of ``window`` consecutive words (a shorter
item is one window).  A document can only hold a window if it holds all its
words, so it is enough to look up the rarest one: words are ordered by how often
the whole corpus uses them, and each distinct window is filed under the first in
that order, once, with all items that hold it.  A stretch of a document is
looked up only under its own rarest word, only at lengths that items have and
only within one text; what a short signature of its words leaves over is
compared word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodica.llm.batches import slices, unused_name, utf8

#: Benchmark text taken at a time: bounds what is broadcast; larger benchmarks take more passes.
BLOCK_BYTES = 32 << 20
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
#: Odd multiplier that spreads a window's words over 64 bits, of which the upper half is its signature.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Stands for words that no item has, and for the end of a text.
NOWHERE = -1

Items = list[tuple[str | None, bytes]]
FOUND = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                   ("items", pa.list_(pa.string()))])
FOUND_DDL = "struct<n_words: bigint, starts: array<bigint>, ends: array<bigint>, items: array<string>>"


@dataclass(frozen=True)
class Windows:
    """The distinct windows of one length, in the order of their keys."""

    keys: np.ndarray
    #: Whether any window is filed under a word, by the word's place in the order.
    filed: np.ndarray
    #: Where each window's words stand in the benchmark.
    starts: np.ndarray
    #: Window k belongs to ``items[bounds[k]:bounds[k + 1]]``.
    bounds: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class BenchmarkIndex:
    """A block of the benchmark: its words from rare to frequent, its texts in these terms, its windows by length."""

    order: dict[bytes, int]
    tokens: np.ndarray
    names: list[str | None]
    windows: dict[int, Windows]


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def corpus_counts(docs: DataFrame, vocabulary: Broadcast, text_col: str = "text") -> dict[bytes, int]:
    """How often all documents together use each word of the (bounded) vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for texts in slices(batch["text"]):
                for text in texts:
                    seen.update(filter(vocabulary.value.__contains__, words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                         names=["word", "n"])

    counts = docs.select(utf8(F.col(text_col)).alias("text")).mapInArrow(count, "word binary, n bigint")
    return {bytes(row.word): row.n for row in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def encode(texts: Iterable[bytes], order: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words as places in ``order``, each text closed by ``NOWHERE``, and where each text starts."""
    tokens: list[int] = []
    starts = [0]
    for text in texts:
        tokens.extend(map(order.get, words(text), repeat(NOWHERE)))
        tokens.append(NOWHERE)
        starts.append(len(tokens))
    return np.array(tokens, np.int32), np.array(starts, np.int64)


def window_keys(tokens: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the keys of the windows that start at each token: rarest word, then signature.

    The key is negative where a window holds ``NOWHERE``.
    """
    rarest, spread = tokens.astype(np.int64), np.zeros(len(tokens), np.uint64)
    for length in range(1, min(longest, len(tokens)) + 1):
        last = tokens[length - 1:]
        rarest = np.minimum(rarest[:len(last)], last)
        spread = (spread[:len(last)] + last.astype(np.uint64) + np.uint64(1)) * SPREAD
        yield length, np.where(rarest < 0, NOWHERE, rarest << 32 | (spread >> np.uint64(32)).astype(np.int64))


def same_words(a: np.ndarray, at: np.ndarray, b: np.ndarray, to: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows ``a[at:at + length]`` equal ``b[to:to + length]``, as indices into ``at``."""
    left = np.arange(len(at))
    for offset in range(length):
        left = left[a[at[left] + offset] == b[to[left] + offset]]
    return left


def index_windows(items: Items, counts: dict[bytes, int], window: int) -> BenchmarkIndex:
    """File every distinct window of the items under its rarest word."""
    vocabulary = {word for _, text in items for word in words(text)}
    order = {word: at for at, word in enumerate(sorted(vocabulary, key=lambda word: (counts.get(word, 0), word)))}
    tokens, starts = encode((text for _, text in items), order)
    n_words = np.diff(starts) - 1
    windows = {}
    for length, keys in window_keys(tokens, window):
        at = np.flatnonzero(keys >= 0) if length == window else starts[:-1][n_words == length]
        if not len(at):
            continue
        at = at[np.argsort(keys[at], kind="stable")]
        item = np.searchsorted(starts, at, "right") - 1
        again = np.zeros(len(at), bool)
        again[1 + same_words(tokens, at[1:], tokens, at[:-1], length)] = True
        once = ~again | (np.diff(item, prepend=-1) != 0)
        at, item, again = at[once], item[once], again[once]
        first = np.flatnonzero(~again)
        filed = np.zeros(len(order), bool)
        filed[keys[at[first]] >> 32] = True
        windows[length] = Windows(keys[at[first]], filed, at[first].astype(np.int32), np.append(first, len(at)),
                                  item.astype(np.int32))
    return BenchmarkIndex(order, tokens, [name for name, _ in items], windows)


def union_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint sorted spans that cover the same positions."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_windows(tokens: np.ndarray, index: BenchmarkIndex) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length at which windows occur: where in ``tokens``, and which ones."""
    for length, keys in window_keys(tokens, max(index.windows, default=0)):
        if (known := index.windows.get(length)) is None:
            continue
        at = np.flatnonzero(keys >= 0)
        at = at[known.filed[keys[at] >> 32]]
        first = np.searchsorted(known.keys, keys[at], "left")
        many = np.searchsorted(known.keys, keys[at], "right") - first
        which = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        same = same_words(tokens, at, index.tokens, known.starts[which], length)
        if len(same):
            yield length, at[same], which[same]


def search_texts(texts: list[bytes], index: BenchmarkIndex) -> list[tuple[int, list[tuple[int, int]], set[str | None]]]:
    """Per text: number of words, the spans of words that equal a window, and the items these windows belong to."""
    tokens, starts = encode(texts, index.order)
    found = [(int(n) - 1, [], set()) for n in np.diff(starts)]
    for length, at, which in find_windows(tokens, index):
        known = index.windows[length]
        text = np.searchsorted(starts, at, "right") - 1
        for row, start in zip(text.tolist(), (at - starts[text]).tolist(), strict=True):
            found[row][1].append((start, start + length))
        # A passage that many items share is looked up once for each text that holds it.
        for row, window in np.unique(np.stack([text, which], 1), axis=0).tolist():
            found[row][2].update(index.names[item] for item in known.items[known.bounds[window]:known.bounds[window + 1]])
    return found


def _finder(index: Broadcast):
    """Adds what one block of the benchmark finds to what earlier blocks found."""

    @F.arrow_udf(FOUND_DDL)
    def find(column: pa.Array, earlier: pa.Array) -> pa.Array:
        rows, before = [], iter(earlier.to_pylist())
        for texts in slices(column):
            for n_words, spans, hit in search_texts(texts, index.value):
                if old := next(before):
                    spans += zip(old["starts"], old["ends"], strict=True)
                    hit.update(old["items"])
                spans = union_spans(spans)
                rows.append({"n_words": n_words, "starts": [a for a, _ in spans], "ends": [b for _, b in spans],
                             "items": sorted(hit - {None})})
        return pa.array(rows, FOUND)

    return find


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterable[Items]:
    """The items, read about ``BLOCK_BYTES`` of text at a time."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), utf8(F.col(text_col)).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        yield [(row.item, bytes(row.text)) for row in rows]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text") -> tuple[DataFrame, Column]:
    """``docs`` with what was found in each row, and the column (of ``FOUND``'s fields) that holds it.

    Null and empty texts, of documents or items, have no words.  Items that share
    an id count once; a hit of an item without an id marks words but names nothing.
    """
    spark = docs.sparkSession
    found, name = F.lit(None).cast(FOUND_DDL), unused_name(docs, "benchmark_text")
    for at, items in enumerate(benchmark_blocks(benchmark, item_col, item_text_col)):
        if at:
            docs = docs.checkpoint()
            found = F.col(name)
        vocabulary = spark.sparkContext.broadcast({word for _, text in items for word in words(text)})
        index = index_windows(items, corpus_counts(docs, vocabulary, text_col), window)
        docs = docs.withColumn(name, _finder(spark.sparkContext.broadcast(index))(utf8(F.col(text_col)), found))
    return docs, F.col(name)


def report_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_hit`` (words inside a window that occurs), ``items``
    (ids of the items found, sorted as strings) and ``contaminated``."""
    rows = docs.select(id_col, text_col)
    rows, found = find_benchmark_text(rows, benchmark, window, text_col)
    hit = F.aggregate(F.arrays_zip(found["starts"], found["ends"]), F.lit(0).cast("bigint"),
                      lambda total, span: total + span["ends"] - span["starts"])
    return (rows.select(id_col, found["n_words"].alias("n_words"), hit.alias("n_hit"), found["items"].alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of the benchmark, with all their columns."""
    rows, found = find_benchmark_text(docs, benchmark, window, text_col)
    return rows.filter(F.size(found["starts"]) == 0).select(docs.columns)
