"""Near-duplicate groups by SimHash fingerprints, linked with BK-trees.

Two fingerprints within ``max_distance`` bits agree on at least two of
``max_distance + 2`` equal blocks of bits.  Each fingerprint is therefore filed
under every pair of its blocks; fingerprints filed together form a shard.  In
each shard a BK-tree, whose children are keyed by their Hamming distance to the
parent, finds the members within the distance while it follows only edges that
can lead there.  A shard above ``max_shard`` members is filed again by the bits
its members do not share yet, until the shards are small; no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from periodica.llm.batches import joinable, slices, unused_name, utf8
from periodica.llm.components import connected_components

BITS = 64
ALL_BITS = (1 << BITS) - 1
LINKS = ArrayType(StructType([StructField("a", LongType()), StructField("b", LongType())]))


def text_fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of each text: a bit is set if over half of its shingles' XXH64 (seed 42) have it set.

    Words are separated by ASCII white space, A-Z are lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words has no bit set.
    """
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes: list[int] = []
    counts = []
    for text in texts:
        words = text.lower().split()
        before = len(hashes)
        if len(words) >= shingle:
            hashes.extend(map(digest, map(b" ".join, zip(*(words[at:] for at in range(shingle))))))
        elif words:
            hashes.append(digest(b" ".join(words)))
        counts.append(len(hashes) - before)
    counts = np.array(counts)
    out = np.zeros(len(texts), "<u8")
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
        starts = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        out[full] = np.packbits(2 * ones > counts[full][:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer; null counts as empty."""

    @F.arrow_udf("bigint")
    def prints(column: pa.Array) -> pa.Array:
        parts = [text_fingerprints(texts, shingle).view("<i8") for texts in slices(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return prints(utf8(text))


def hamming(a: int, b: int) -> int:
    """The number of differing bits of two 64-bit integers, signed or not."""
    return ((a ^ b) & ALL_BITS).bit_count()


class BKTree:
    """Integers arranged so that each child hangs on its parent by their Hamming distance."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        """Insert a value that the tree does not hold yet."""
        node, children = self.root
        while (distance := hamming(node, value)) in children:
            node, children = children[distance]
        children[distance] = (value, {})

    def within(self, value: int, radius: int) -> Iterable[int]:
        """All held values at most ``radius`` bits away."""
        waiting = [self.root]
        while waiting:
            node, children = waiting.pop()
            distance = hamming(node, value)
            if distance <= radius:
                yield node
            if len(children) <= 2 * radius + 1:
                waiting += [child for edge, child in children.items() if abs(edge - distance) <= radius]
            else:
                waiting += [children[edge] for edge in range(distance - radius, distance + radius + 1)
                            if edge in children]


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join members into the same groups as all pairs within the radius would.

    At most one link per member: to the group it falls into when it is added.
    """
    group = {}

    def top(value: int) -> int:
        while group[value] != value:
            group[value] = value = group[group[value]]
        return value

    links = []
    first, *rest = members
    tree, group[first] = BKTree(first), first
    for value in rest:
        group[value] = value
        for other in tree.within(value, radius):
            if (a := top(other)) != (b := top(value)):
                group[b] = a
                links.append((value, other))
        tree.add(value)
    return links


def sharing_masks(fixed: int, distance: int) -> list[int]:
    """Masks of bits, ``fixed`` ones included: values that agree on ``fixed`` and differ in at
    most ``distance`` bits agree on all bits of at least one mask."""
    free = [bit for bit in range(BITS) if not fixed >> bit & 1]
    blocks = [sum(1 << bit for bit in free[at::distance + 2]) for at in range(distance + 2)]
    return [fixed | a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, max_distance: int = 2, max_shard: int = 1024) -> DataFrame:
    """Links (a, b) that connect the distinct values of column ``fp`` as all pairs within the distance do."""
    if max_shard < 2 << max_distance:
        raise ValueError(f"max_shard must be at least {2 << max_distance}: smaller shards cannot be split further")

    @F.arrow_udf(LINKS)
    def search(shards: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in shard_links(shard, max_distance)] for shard in shards.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    masks = {0: sharing_masks(0, max_distance)}
    waiting, links = prints.select("fp", F.lit(0).cast("long").alias("mask")), []
    while True:
        finer = F.create_map(*(part for old, new in masks.items() for part in
                               (F.lit(_signed(old)), F.array(*(F.lit(_signed(mask)) for mask in new)))))
        filed = (waiting.select("fp", F.explode(finer[F.col("mask")]).alias("mask"))
                 .withColumn("shared", F.col("fp").bitwiseAND(F.col("mask"))))
        sizes = filed.groupBy("mask", "shared").agg(F.count("*").alias("size")).filter("size > 1")
        filed = filed.join(joinable(sizes), ["mask", "shared"]).checkpoint()
        links.append(filed.filter(F.col("size") <= max_shard).groupBy("mask", "shared")
                     .agg(F.sort_array(F.collect_list("fp")).alias("members"))
                     .select(F.explode(search("members")).alias("link")).select("link.*"))
        waiting = filed.filter(F.col("size") > max_shard).select("fp", "mask")
        masks = {mask: sharing_masks(mask, max_distance) for new in masks.values() for mask in new}
        if waiting.isEmpty():
            break
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2, max_shard: int = 1024,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_distance``
    bits lead to, the row's own included (null only if no such row has an id).
    Equal fingerprints are one node of the graph, so groups of copies cost one
    row each after the first, map-side combined, aggregation.
    """
    prints = docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col), shingle).alias("fp")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("_id").alias("least"))
    roots = connected_components(near_links(nodes.select("fp"), max_distance, max_shard))
    roots = roots.select(F.col("node").alias("fp"), "root")
    groups = roots.join(nodes, "fp").groupBy("root").agg(F.min("least").alias("group_least"))
    linked = roots.join(groups, "root").select("fp", "group_least")
    found = nodes.join(linked, "fp", "left").select("fp", F.coalesce("group_least", "least").alias("component_id"))
    return prints.join(joinable(found), "fp").select(F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0"))
                                           .alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The row with the smallest id of each near-duplicate group, with all its columns.

    Rows are told apart by id and text, so different texts stay even where they
    share an id or have none; a row without an id stays only if its group has no other.
    """
    key = unused_name(docs, "row")
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    groups = near_duplicate_groups(docs.select(row.alias(key), text_col), id_col=key, text_col=text_col, **options)
    kept = groups.select(F.col("component_id").alias(key)).distinct()
    return docs.withColumn(key, row).join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)
