import random
import re

import numpy as np
import pytest

from periodica.llm import decontamination
from periodica.llm.decontamination import drop_contaminated, index_windows, report_contamination, search_texts

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def benchmark(spark):
    rows = [(10, ITEM), (9, "Short Item"), (9, "short item"), (8, None), (7, "..."), (None, "nameless item")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_hits_by_hand(spark, monkeypatch):
    rows = {1: ITEM.upper().replace(" ", ", "), 2: " ".join(ITEM.split()[:9]), 3: f"x {' '.join(ITEM.split()[1:11])} y short  item",
            4: "nameless item", 5: "item short"}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    want = {1: (12, 12, ["10"]), 2: (9, 0, []), 3: (14, 12, ["10", "9"]), 4: (2, 2, []), 5: (2, 0, [])}
    for block in (decontamination.BLOCK_BYTES, 40):  # one pass, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = report_contamination(docs, benchmark(spark)).collect()
        assert {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in found} == want
    assert {row.doc_id for row in drop_contaminated(docs, benchmark(spark)).collect()} == {2, 5}


def test_odd_rows(spark, odd_docs, no_docs):
    assert report_contamination(odd_docs, benchmark(spark)).filter("contaminated").count() == 0
    assert drop_contaminated(odd_docs, benchmark(spark)).columns == odd_docs.columns
    assert report_contamination(no_docs, benchmark(spark)).count() == 0
    assert report_contamination(odd_docs, benchmark(spark).limit(0)).count() == 8


def test_passages_that_items_share_are_filed_once():
    """Made-up items that all quote one passage, some of them twice."""
    items = [(str(at), f"start{at} {ITEM} end{at} {ITEM if at % 2 else ''}".encode()) for at in range(50)]
    index = index_windows(items, {}, 12)
    shared = [at for at, n in enumerate(np.diff(index.windows[12].bounds)) if n > 1]
    assert len(shared) == 1
    n_words, spans, found = search_texts([f"x {ITEM} y".encode()], index)[0]
    assert (n_words, spans, found) == (14, [(1, 13)], {str(at) for at in range(50)})


def test_equal_signatures_are_told_apart_by_their_words(monkeypatch):
    monkeypatch.setattr(decontamination, "SPREAD", np.uint64(0))
    index = index_windows([("a", b"rare one two"), ("b", b"rare two one"), ("c", b"rare one two")], {b"one": 5, b"two": 5}, 3)
    found = search_texts([b"rare two one", b"so rare one two", b"rare one", b""], index)
    assert [items for _, _, items in found] == [{"b"}, {"a", "c"}, set(), set()]


def test_columns_named_like_results_stay(spark):
    docs = spark.createDataFrame([(1, ITEM, "kept"), (2, "clean", "kept")], "doc_id long, text string, benchmark_text string")
    assert [tuple(row) for row in drop_contaminated(docs, benchmark(spark)).collect()] == [(2, "clean", "kept")]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 60])
def test_random_texts_equal_brute_force(spark, monkeypatch, block_bytes):
    """Made-up texts of few words, so that windows recur in many places and items."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)

    def text(most):
        return "".join(rng.choice(["a", "B", "é", "c3"]) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(rng.randint(0, most)))

    items, docs = [(at % 25, text(9)) for at in range(30)], [(at, text(60)) for at in range(80)]
    expected = {}
    for doc_id, body in docs:
        words, hit, found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", body.lower()), set(), set()
        for item_id, item in items:
            wanted = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", item.lower())
            for start in range(max(1, len(wanted) - 3)):
                window = wanted[start:start + 4]
                for at in range(len(words) - len(window) + 1) if window else ():
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        expected[doc_id] = (len(words), len(hit), sorted(found))
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    rows = report_contamination(*tables, window=4).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in rows} == expected
