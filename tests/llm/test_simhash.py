import random
from collections import defaultdict

import pytest
import xxhash

from periodica.llm.components import connected_components
from periodica.llm.simhash import keep_one_per_group, near_duplicate_groups, near_links, text_fingerprints


def test_fingerprint_by_definition():
    words = "The quick brown fox jumps over the lazy dog".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert int(text_fingerprints([b"THE quick brown\nfox jumps over the lazy dog"], 3)[0]) == want
    assert text_fingerprints([b"", b"A b"], 3).tolist() == [0, xxhash.xxh64_intdigest("a b", 42)]


def groups_of(pairs):
    out = defaultdict(set)
    for node, root in pairs:
        out[root].add(node)
    return {frozenset(group) for group in out.values() if len(group) > 1}


def brute(values):
    root = {value: value for value in values}
    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2 and root[a] != root[b]:
                old = root[a]
                root = {value: root[b] if r == old else r for value, r in root.items()}
    return groups_of(root.items())


@pytest.mark.parametrize("max_shard", [1024, 8])
def test_links_equal_comparing_all_pairs(spark, max_shard):
    rng = random.Random(3)
    values = {0, -1, -2 ** 63}
    for _ in range(6):
        value = rng.getrandbits(64) - 2 ** 63
        for _ in range(30):
            value ^= sum({1 << rng.randrange(63) for _ in range(rng.randrange(1, 4))})
            values.add(value)
    values = sorted(values)
    prints = spark.createDataFrame([(value,) for value in values], "fp long")
    found = connected_components(near_links(prints, 2, max_shard)).collect()
    assert groups_of((row.node, row.root) for row in found) == brute(values)


def test_long_chain_is_one_component(spark):
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    assert {row.root for row in connected_components(chain).collect()} == {0}


def test_odd_rows(odd_docs, no_docs):
    found = [(row.doc_id, row.component_id) for row in near_duplicate_groups(odd_docs).orderBy("doc_id").collect()]
    assert found == [(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (4, 4), (5, 4), (6, 6)]
    kept = keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(row.doc_id for row in kept.collect()) == [0, 3, 4, 6]
    assert near_duplicate_groups(no_docs).count() == keep_one_per_group(no_docs).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "first text without id"), (None, "second one without any id"), (None, "shared words of three"), (7, "shared words of three"),
            (1, "one text under an id"), (1, "quite another text under it"), (1, "one text under an id")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, set(rows) - {(None, "shared words of three")}))
