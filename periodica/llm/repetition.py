"""Quality rules: word statistics of a text and repetition found with a suffix array.

A suffix array over the words of each text puts equal passages side by side.
Neighbouring suffixes share a longest common prefix (LCP); each LCP interval of
at least ``min_repeat`` words is a maximal repeated passage.  The union of all
such passages gives the covered share of the words, the highest LCP the longest
repeat.  A text is rejected when either exceeds its limit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodica.llm.batches import slices, struct_array, utf8

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

STATS = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("covered_words", pa.int64()), ("longest_repeat", pa.int64()),
])
STATS_DDL = "struct<" + ", ".join(f"{field.name}: bigint" for field in STATS) + ">"


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the quality rules; counts and lengths are in words.

    ``max_covered_percent`` lies between a short text that repeats its headline
    (about 20) and a long one with a block pasted at three places (about 30).
    A single repeat is too long above ``max_longest_repeat`` words, or in a long
    text, such as a book that quotes a page twice, above ``max_longest_percent`` of it.
    """

    min_words: int = 50
    max_repeat_words_percent: int = 50
    min_repeat: int = 10
    max_covered_percent: int = 25
    max_longest_repeat: int = 100
    max_longest_percent: int = 5


def suffix_ranks(tokens: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... tokens (prefix doubling).

    ``tokens`` are small integers, ``ends`` the end of the text each belongs to;
    texts must not share tokens.  The last array ranks whole suffixes.  Only
    suffixes that are still tied are sorted again, so texts without long
    repeats need a few rounds.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    starts = np.flatnonzero(np.diff(tokens[order], prepend=-1))
    sizes = np.diff(starts, append=n)
    # Every level is kept, so ranks take four bytes where they fit.
    rank = np.empty(n, np.int32 if n < 1 << 31 else np.int64)
    rank[order] = np.repeat(starts, sizes)
    levels = [rank]
    tied = order[np.repeat(sizes > 1, sizes)]
    width = 1
    while len(tied):
        after = tied + width
        inside = after < ends[tied]
        second = np.zeros(len(tied), np.int64)
        second[inside] = rank[after[inside]] + 1
        key = rank[tied].astype(np.int64) * (n + 1) + second
        by_key = np.argsort(key, kind="stable")
        key, tied = key[by_key], tied[by_key]
        first = rank[tied]
        at = np.arange(len(tied))
        class_start = np.maximum.accumulate(np.where(np.diff(first, prepend=-1) != 0, at, 0))
        new = np.diff(key, prepend=-1) != 0
        group_start = np.maximum.accumulate(np.where(new, at, 0))
        rank = rank.copy()
        rank[tied] = first + group_start - class_start
        levels.append(rank)
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(tied))
        tied = tied[np.repeat(sizes > 1, sizes)]
        width *= 2
    return levels


def neighbour_prefixes(levels: list[np.ndarray], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array and, for each entry, the LCP with the entry before it."""
    n = len(ends)
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    lcp = np.zeros(n, np.int64)
    # Entries whose first token differs from their neighbour's have LCP 0.
    at = 1 + np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    left, right = suffixes[at - 1], suffixes[at]
    left_end, right_end = ends[left], ends[right]
    length = np.zeros(len(at), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + length, right + length
        inside = (a + (1 << level) <= left_end) & (b + (1 << level) <= right_end)
        same = np.zeros(len(at), bool)
        same[inside] = levels[level][a[inside]] == levels[level][b[inside]]
        length[same] += 1 << level
    lcp[at] = length
    return suffixes, lcp


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any span [start, start + length)."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def _per_text(values: np.ndarray, bounds: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    """Reduce ``values`` over the texts delimited by ``bounds``; 0 for texts without words."""
    out = np.zeros(len(bounds) - 1, np.int64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = reduce.reduceat(values, bounds[full])
    return out


def repetition(texts: list[list[bytes]], min_repeat: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words in repeated 3-word windows, words in repeats of ``min_repeat`` or more, longest repeat."""
    counts = np.array([len(words) for words in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    n = int(bounds[-1])
    if not n:
        return (np.zeros(len(texts), np.int64),) * 3
    words = np.empty(n, object)
    words[:] = [word for text in texts for word in text]
    codes, _ = pd.factorize(words)
    text_of = np.repeat(np.arange(len(texts)), counts)
    ends = bounds[1:][text_of]
    tokens, _ = pd.factorize(text_of * (int(codes.max()) + 1) + codes)
    suffixes, lcp = neighbour_prefixes(suffix_ranks(tokens, ends), ends)
    # The deepest LCP interval holding a suffix is the longest passage that starts there and recurs.
    longest = np.empty(n, np.int64)
    longest[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    windows = np.flatnonzero(longest >= 3)
    repeats = np.flatnonzero(longest >= min_repeat)
    in_window = covered(windows, np.full(len(windows), 3), n)
    in_repeat = covered(repeats, longest[repeats], n)
    return (_per_text(in_window.astype(np.int64), bounds, np.add),
            _per_text(in_repeat.astype(np.int64), bounds, np.add),
            _per_text(longest, bounds, np.maximum))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def quality_stats(min_repeat: int) -> Callable[[Column], Column]:
    """A function of UTF-8 bytes returning the fields of ``STATS``."""

    @F.arrow_udf(STATS_DDL)
    def stats(column: pa.Array) -> pa.Array:
        parts = []
        for texts in slices(column):
            words = [text.split() for text in texts]
            parts.append(struct_array(STATS, [
                [len(w) for w in words],
                # Code points: bytes that do not continue a UTF-8 sequence.
                [len(b"".join(w).decode("utf-8", "replace")) for w in words],
                [sum(map(text.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS))))) for text in texts],
                [duplicate_lines(text) for text in texts],
                *repetition(words, min_repeat),
            ]))
        return pa.concat_arrays(parts) if parts else pa.array([], STATS)

    return stats


def base_failed(stats: Column, limits: QualityLimits) -> Column:
    """Too short, or too many words in repeated 3-word windows."""
    return ((stats["n_words"] < limits.min_words)
            | (stats["n_repeat_words"] * 100 > stats["n_words"] * limits.max_repeat_words_percent))


def repeats_too_much(stats: Column, limits: QualityLimits) -> Column:
    """Repeated passages cover too much of the text, or one of them is too long."""
    return ((stats["covered_words"] * 100 > stats["n_words"] * limits.max_covered_percent)
            | ((stats["longest_repeat"] > limits.max_longest_repeat)
               & (stats["longest_repeat"] * 100 > stats["n_words"] * limits.max_longest_percent)))


def judge_quality(docs: DataFrame, limits: QualityLimits = QualityLimits(),
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, statistics, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail; repeated rows are judged one by
    one; other columns of ``docs`` are ignored, whatever their names.
    """
    stats = quality_stats(limits.min_repeat)
    judged = docs.select(F.col(id_col), stats(utf8(F.col(text_col))).alias("_stats"))
    failed = base_failed(F.col("_stats"), limits)
    return judged.select(id_col, "_stats.*", failed.alias("base_failed"),
                         (~failed & ~repeats_too_much(F.col("_stats"), limits)).alias("kept"))


def keep_good(docs: DataFrame, limits: QualityLimits = QualityLimits(), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns."""
    stats = quality_stats(limits.min_repeat)(utf8(F.col(text_col)))
    return docs.filter(~base_failed(stats, limits) & ~repeats_too_much(stats, limits))
