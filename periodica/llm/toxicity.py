"""Toxicity scores from a logistic model that is kept neutral towards group names.

The model sees which words, and which word beginnings, occur in a text.  While
it is fitted, every labelled sentence that names a group is paired with a copy
that names another group of the same kind, and a change of score between the
two is penalised.  Naming a group therefore cannot raise a text's score by itself.

The model is fitted on a bounded sample of the labelled rows (``max_rows``);
every text is scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from periodica.llm.batches import slices, utf8

WORD = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")

#: Terms of one line may stand for each other; a sentence stays neutral or toxic whichever it names.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)


@dataclass(frozen=True)
class FitOptions:
    """How the model is fitted.

    ``max_rows`` bounds the sample of labelled rows, ``max_swaps`` the sentences
    of each that are paired with a swapped copy.
    """

    max_rows: int = 10_000
    max_swaps: int = 20
    max_features: int = 512
    min_texts: int = 3
    min_evidence: float = 20.0
    l2: float = 0.1
    swap_penalty: float = 10.0
    steps: int = 25


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features; a model fitted on no rows scores every text 0."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -np.inf

    def score(self, text: str) -> float:
        """The probability that the text is toxic."""
        total = self.bias + sum(map(self.weights.__getitem__, features(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-total))) if total > -500 else 0.0


def features(text: str) -> set[str]:
    """Distinct lower-case words, and their beginnings of four and five letters, marked by ``*``."""
    words = set(WORD.findall(text.lower()))
    return words | {word[:4] + "*" for word in words} | {word[:5] + "*" for word in words if len(word) > 4}


def swapped(sentence: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """The sentence with every identity term replaced by the next of its kind; None if it names none."""
    other = {term: group[(at + 1) % len(group)] for group in groups for at, term in enumerate(group)}
    lower = sentence.lower()
    changed = WORD.sub(lambda match: other.get(match[0], match[0]), lower)
    return changed if changed != lower else None


def swap_differences(text: str) -> Iterator[tuple[set[str], set[str]]]:
    """For every sentence naming a group: features that only it has, and those only its swapped copy has."""
    for sentence in SENTENCE_END.split(text):
        if (other := swapped(sentence)) is not None:
            mine, its = features(sentence), features(other)
            yield mine - its, its - mine


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a row is kept back for measuring: CRC-32 of its id as text, modulo ``folds``, is 0."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


@F.arrow_udf(ArrayType(StringType()))
def _features(column: pa.Array) -> pa.Array:
    return pa.array([list(features(text.decode("utf-8", "replace"))) for texts in slices(column) for text in texts],
                    pa.list_(pa.string()))


def labelled_sample(docs: DataFrame, labels: DataFrame, options: FitOptions, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """(text, toxic) of at most ``max_rows`` labelled rows outside the held-out fold, chosen by a hash of the id."""
    chosen = (labels.filter(F.col(label_col).isNotNull() & ~is_held_out(F.col(id_col)))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(options.max_rows))
    texts = docs.select(F.col(id_col).alias("_id"), utf8(F.col(text_col)).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "toxic")


def choose_features(sample: DataFrame, options: FitOptions) -> list[str]:
    """The features that separate toxic from other texts best, by a chi-squared statistic.

    ``min_evidence`` keeps out words that a small sample links to toxicity by chance.
    """
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == total:
        return []
    share = toxic / total
    counted = (sample.select("toxic", F.explode(_features("text")).alias("feature"))
               .groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
               .filter(F.col("n") >= options.min_texts))
    excess = F.pow(F.col("k") - F.col("n") * share, 2) / (F.col("n") * share * (1 - share))
    best = counted.filter(excess >= options.min_evidence).orderBy(excess.desc(), "feature").limit(options.max_features)
    return [row.feature for row in best.select("feature").collect()]


def fit(docs: DataFrame, labels: DataFrame, options: FitOptions = FitOptions(), **columns: str) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled rows; rows without a label are not used."""
    sample = labelled_sample(docs, labels, options, **columns).checkpoint()
    if sample.isEmpty():
        return ToxicityModel()
    names = choose_features(sample, options)
    index = {name: at for at, name in enumerate(names)}

    def encode(batches):
        """Rows: the label (null for a swapped sentence), features present, features its swapped copy has instead."""
        def at(found: set[str]) -> list[int]:
            return sorted(index[name] for name in found & index.keys())

        for batch in batches:
            rows = []
            for data, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                text = data.decode("utf-8", "replace")
                rows.append((toxic, at(features(text)), []))
                rows += [(None, at(mine), at(its)) for mine, its in islice(swap_differences(text), options.max_swaps)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in
                 zip(zip(*rows), (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())), strict=True)],
                names=["toxic", "present", "instead"])

    rows = sample.mapInArrow(encode, "toxic int, present array<int>, instead array<int>").collect()
    examples = sorted((row.toxic, row.present) for row in rows if row.toxic is not None)
    swaps = sorted((row.present, row.instead) for row in rows if row.toxic is None and (row.present or row.instead))
    weights, bias = solve([x for _, x in examples], np.array([y for y, _ in examples], float), swaps,
                          len(names), options)
    return ToxicityModel({name: float(w) for name, w in zip(names, weights, strict=True)}, float(bias))


def solve(present: list[list[int]], toxic: np.ndarray, swaps: list[tuple[list[int], list[int]]],
          n_features: int, options: FitOptions) -> tuple[np.ndarray, float]:
    """Newton's method for logistic loss + l2 * |w|^2 / 2 + swap_penalty * mean squared score change / 2."""
    x = np.zeros((len(present), n_features + 1), np.float32)
    x[:, -1] = 1
    for row, found in zip(x, present, strict=True):
        row[found] = 1
    penalty = np.diag(np.r_[np.full(n_features, options.l2), 1e-3])
    for mine, its in swaps:
        change = np.zeros(n_features + 1)
        change[mine], change[its] = 1, -1
        at = np.flatnonzero(change)
        penalty[np.ix_(at, at)] += options.swap_penalty * len(present) / len(swaps) * np.outer(change[at], change[at])
    w = np.zeros(n_features + 1)
    for _ in range(options.steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + penalty @ w
        curve = (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], w[-1]


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of each whole text, 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([model.score(text.decode("utf-8", "replace")) for texts in slices(column) for text in texts],
                        pa.float64())

    return score(utf8(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).

    Repeated rows are scored one by one; other columns are ignored, whatever their names.
    """
    scored = docs.select(F.col(id_col), is_held_out(F.col(id_col)).alias("held_out"),
                         toxicity_score(model, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    return docs.filter(toxicity_score(model, F.col(text_col)) < 0.5)
