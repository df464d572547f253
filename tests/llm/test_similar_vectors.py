"""Near-duplicate vectors against comparing all pairs."""

import math

import numpy as np
import pytest

from periodica.llm.similar_vectors import near_duplicate_vectors, possible_pairs, quantise

VECTORS = "vec_id long, embedding array<float>, label int"


def brute_force(rows, threshold):
    def usable(row):
        return row[2] is not None and row[1] and None not in row[1] and np.isfinite(row[1]).all() and any(row[1])

    links = {at: set() for at in range(len(rows))}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if usable(a) and usable(b) and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], np.float32).astype(float), np.array(b[1], np.float32).astype(float)
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
    out = []
    for at, row in enumerate(rows):
        reached, waiting = {at}, [at]
        while waiting:
            waiting += (new := links[waiting.pop()] - reached)
            reached |= new
        least = min(rows[other][0] for other in reached)
        out.append((row[0], len(links[at]), least, row[0] == least))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres at distances on both sides of the threshold, copies, and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    near = [centres[at % 12] + rng.normal(size=16) * rng.choice([0.05, 0.1, 0.15, 0.3]) for at in range(300)]
    vectors = [vector.tolist() for vector in near] + [near[0].tolist()] * 5 + [(near[1] * 4).tolist(), [0.0] * 16, [], None,
               [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    labels = [int(label) if label < 3 else None for label in rng.integers(0, 4, len(vectors))]
    labels[-8:] = [0] * 8
    return [(int(vec_id), vector, label) for vec_id, vector, label in zip(rng.permutation(len(vectors)), vectors, labels)]


@pytest.mark.parametrize("max_tile", [2048, 20])
def test_equals_all_pairs(spark, rows, max_tile):
    found = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), max_tile=max_tile)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 0.98)


def test_bounds_lose_no_pair():
    rng = np.random.default_rng(4)
    for size in (1, 3, 64, 1500):
        vectors = rng.normal(size=(1, size)) + rng.normal(size=(200, size)) * 0.2
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        codes = quantise(vectors)
        possible = set(zip(*map(np.ndarray.tolist, possible_pairs(codes, codes, 0.98)), strict=True))
        assert possible >= set(zip(*map(np.ndarray.tolist, np.nonzero(vectors @ vectors.T >= 0.98)), strict=True))
        assert size < 3 or len(possible) < 200 * 200


def test_empty_table_and_clashing_columns(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    rows = [(7, [1.0, 0.0], 1, "a", "b", 1), (3, [1.0, 0.1], 1, "a", "b", 1), (5, [0.0, 1.0], 1, None, None, None)]
    table = spark.createDataFrame(rows, VECTORS + ", node string, unit string, n_links int")
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == [(3, 1, 3, True), (5, 0, 5, True), (7, 1, 3, False)]
