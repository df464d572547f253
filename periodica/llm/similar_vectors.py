"""Near-duplicate vectors: exact cosine links within a label, found with 8-bit products.

Equal vectors are one node of the graph.  The nodes of a label are compared in
tiles of bounded size.  A tile multiplies vectors rounded to 8 bits; the length of
each vector's rounding error bounds how far a product can be off, and only pairs
that may reach the threshold are computed again in double precision.  A tile
returns counts and at most one link per vector, however many pairs it finds.

Tiles that cannot hold a link are left out: vectors are filed under the nearest of
a few directions, and two files need no tile if even their closest members are too
far apart.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from periodica.llm.batches import joinable, struct_array
from periodica.llm.components import connected_components

MAX_DIRECTIONS = 256
SLACK = 1e-6  # above the rounding of 32-bit products and of angles
EXACT_SUM = (1 << 24) // (127 * 127)  # so many products of 8-bit numbers add up exactly in 32-bit floats
TILE_RESULT = "node binary, n_links long, root binary"


@F.arrow_udf(BinaryType())
def unit_vector(column: pa.Array) -> pa.Array:
    """The vector at length 1, as 64-bit floats; null for one that is null, empty or zero, or holds null, NaN or infinity."""
    out = []
    for value in column:
        vector = np.array(value.as_py() or [], np.float64)  # null becomes NaN
        largest = np.abs(vector).max(initial=0)
        if not 0 < largest < math.inf:
            out.append(None)
            continue
        vector = vector / largest + 0.0  # no -0.0, so that equal vectors have equal bytes
        out.append((vector / np.sqrt(vector @ vector)).tobytes())
    return pa.array(out, pa.binary())


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, each vector's scale, and the length of its rounding error."""
    scale = np.abs(vectors).max(axis=1, initial=0) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def possible_pairs(a: tuple, b: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of quantised vectors whose cosine may reach the threshold.

    With x = x' + e and y = y' + f, the products xy and x'y' differ by at most |e| + |f| + |e||f|.
    """
    (a_codes, a_scale, a_error), (b_codes, b_scale, b_error) = a, b
    product = np.zeros((len(a_codes), len(b_codes)))
    for at in range(0, a_codes.shape[1], EXACT_SUM):
        product += a_codes[:, at:at + EXACT_SUM].astype(np.float32) @ b_codes[:, at:at + EXACT_SUM].astype(np.float32).T
    product *= a_scale[:, None] * b_scale
    return np.nonzero(product + (1 + a_error)[:, None] * (1 + b_error) >= 1 + threshold - SLACK)


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots of all groups after linking a[i] with b[i]; each root is its group's smallest number."""
    while (apart := parent[a] != parent[b]).any():
        a, b = parent[a[apart]], parent[b[apart]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (further := parent[parent]).tolist() != parent.tolist():
            parent = further
    return parent


def tile_links(left: np.ndarray, right: np.ndarray | None, copies: np.ndarray, threshold: float,
               strip: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of a tile, left ones first: how many vectors (with copies) each links to, and its group.

    Without ``right``, the left vectors are compared with each other.
    """
    own = right is None
    vectors = left if own else np.concatenate([left, right])
    first = 0 if own else len(left)
    codes = quantise(vectors)
    others = tuple(part[first:] for part in codes)
    n_links, parent = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    for at in range(0, len(left), strip):
        a, b = possible_pairs(tuple(part[at:min(at + strip, len(left))] for part in codes), others, threshold)
        a, b = a + at, b + first
        if own:
            a, b = a[a < b], b[a < b]
        cosine = np.concatenate([np.einsum("ij,ij->i", vectors[a[some:some + 65536]], vectors[b[some:some + 65536]])
                                 for some in range(0, max(len(a), 1), 65536)])
        a, b = a[cosine >= threshold], b[cosine >= threshold]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        parent = _join(parent, a, b)
    return n_links, parent


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, max_tile: int = 2048, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of one label are linked if their cosine is at least ``threshold`` (above 0).  ``n_links``
    counts the other rows linked directly, equal vectors included; ``component_id`` is the smallest id that
    links lead to, the row's own included; the row that has it is kept.  Vectors without a label or a
    direction (null, zero, or with a part that is null or not finite) have no links; nor have vectors of
    different length with each other.  Other columns do not matter.
    """
    rows = (vectors.select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"), unit_vector(F.col(vector_col).cast("array<double>")).alias("unit"))
            .withColumn("node", F.when(F.col("label").isNotNull(), F.unhex(F.md5(F.concat(F.col("label").cast("string").cast("binary"), F.lit(b" "), "unit")))))
            .checkpoint())
    nodes = rows.filter("node is not null").groupBy("node", "label", "unit").agg(F.min("_id").alias("least"), F.count("*").alias("copies"))
    nodes = nodes.withColumn("size", F.length("unit")).checkpoint()

    # A hash orders the nodes, so the first ones are an even sample.
    sample = [row.unit for row in nodes.select("node", "unit").orderBy("node").limit(MAX_DIRECTIONS).collect()]

    def directions(size: int, wanted: int) -> np.ndarray:
        some = [np.frombuffer(unit) for unit in sample if len(unit) == size][:wanted]
        return np.stack(some) if some else np.eye(1, size // 8)

    place_type = pa.struct([("file", pa.int32()), ("angle", pa.float64())])

    @F.arrow_udf("file int, angle double")
    def filed(units: pa.Array, wanted: pa.Array) -> pa.Array:
        out = np.zeros(len(units), np.int32), np.zeros(len(units))
        kinds = np.array([units.cast(pa.large_binary()).to_pandas().str.len().to_numpy(), wanted.to_numpy()])
        for kind in np.unique(kinds, axis=1).T:
            which = np.flatnonzero((kinds == kind[:, None]).all(axis=0))
            cosine = _matrix(units.take(pa.array(which))) @ directions(*map(int, kind)).T
            out[0][which] = cosine.argmax(axis=1)
            out[1][which] = np.arccos(np.clip(cosine.max(axis=1), -1, 1))
        return struct_array(place_type, list(out))

    @F.arrow_udf("double")
    def between(sizes: pa.Array, wanted: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([float(np.arccos(np.clip(at[x] @ at[y], -1, 1)))
                         for size, n, x, y in zip(*(column.to_pylist() for column in (sizes, wanted, a, b)), strict=True)
                         for at in [directions(size, n)]], pa.float64())

    labels = nodes.groupBy("label", "size").agg(F.least(F.lit(MAX_DIRECTIONS), F.ceil(F.count("*") / max_tile)).cast("int").alias("wanted"))
    placed = nodes.join(joinable(labels), ["label", "size"]).withColumn("place", filed("unit", "wanted"))
    placed = placed.select("node", "label", "size", "unit", "copies", "wanted", "place.*").checkpoint()
    files = placed.groupBy("label", "size", "wanted", "file").agg(F.max("angle").alias("radius"), F.ceil(F.count("*") / max_tile).alias("blocks"))
    placed = placed.join(joinable(files.select("label", "size", "file", "blocks")), ["label", "size", "file"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks"))

    # Every pair of files that may hold a link, then every pair of their blocks.
    a, b = (files.select("label", "size", "wanted", *(F.col(name).alias(f"{side}_{name}") for name in ("file", "radius", "blocks"))) for side in "ab")
    near = F.col("a_radius") + F.col("b_radius") + math.acos(threshold) + SLACK
    tiles = (a.join(b, ["label", "size", "wanted"]).filter("a_file <= b_file")
             .filter(between("size", "wanted", "a_file", "b_file") <= near)
             .withColumn("a_block", F.explode(F.sequence(F.lit(0), F.col("a_blocks") - 1)))
             .withColumn("b_block", F.explode(F.sequence(F.lit(0), F.col("b_blocks") - 1)))
             .filter("a_file < b_file or a_block <= b_block")
             .withColumn("tile", F.struct("label", "size", "a_file", "a_block", "b_file", "b_block")))
    sides = tiles.select("tile", F.explode(F.array_distinct(F.array(
        F.struct(F.col("a_file").alias("file"), F.col("a_block").alias("block")),
        F.struct(F.col("b_file").alias("file"), F.col("b_block").alias("block"))))).alias("at")).select("tile", "at.*")
    sides = sides.select("tile", "tile.label", "tile.size", "file", "block",
                         ((F.col("file") == F.col("tile.a_file")) & (F.col("block") == F.col("tile.a_block"))).alias("left"))

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks().sort_by([("left", "descending"), ("node", "ascending")])
        units, n_left = _matrix(tile["unit"]), int(np.sum(tile["left"].to_numpy()))
        n_links, group = tile_links(units[:n_left], units[n_left:] if n_left < len(units) else None, tile["copies"].to_numpy(), threshold)
        linked = pa.array(np.flatnonzero(n_links))
        nodes = tile["node"].combine_chunks()
        return pa.table({"node": nodes.take(linked), "n_links": pa.array(n_links).take(linked), "root": nodes.take(pa.array(group)).take(linked)})

    found = (placed.join(sides, ["label", "size", "file", "block"]).select("tile", "left", "node", "unit", "copies")
             .groupBy("tile").applyInArrow(compare, TILE_RESULT).checkpoint())
    linked = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    roots = connected_components(found.select("node", "root"))
    least = nodes.select("node", "least", "copies")
    groups = roots.join(least, "node").groupBy("root").agg(F.min("least").alias("component_id"))
    answer = (least.join(linked, "node", "left").join(roots.join(groups, "root").select("node", "component_id"), "node", "left")
              .select("node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "least").alias("component_id")))
    return (rows.select("_id", "node").join(joinable(answer), "node", "left")
            .select(F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "_id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
