"""Collocations against counting every phrase one by one."""

import random
import re
from collections import Counter

import pytest

from periodica.llm.collocations import collocations, phrase_counts

DOCS = "doc_id long, text string, lang string"


def brute_force(rows, min_count, top, absorbed_percent):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[at:at + size])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}
        scored = []
        for phrase, a in frequent.items():
            if any(phrase in (longer[:-1], longer[1:]) and 100 * b >= absorbed_percent * a
                   for longer, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, so that phrases repeat; with odd white space, signs and letters."""
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "big", "É", "é", "apple", "\U0001f600", "x y", "a\x1cb"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ; "]
    out = [(at, "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None]))
           for at in range(120)]
    passage = "one passage that many texts share word for word"
    return out + [(None, None, "en"), (0, "", "de"), (1, "!?", None)] + [(at, passage, "en") for at in range(40)]


@pytest.mark.parametrize("top", [2000, 7])
def test_equals_counting_every_phrase(spark, rows, top):
    found = collocations(spark.createDataFrame(rows, DOCS), min_count=4, top=top)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 4, top, 50)


def test_small_runs_and_many_buckets_count_the_same(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    whole = phrase_counts(docs, 3).filter("width > 0")
    parts = phrase_counts(docs.repartition(5), 3, bucket_bytes=500, run_bytes=100).filter("width > 0")
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))


def test_empty_table_and_clashing_columns(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
    docs = spark.createDataFrame([("a b. a b", "en", 1, 2, 3)], "text string, lang string, phrase int, n int, width int")
    assert [tuple(row) for row in collocations(docs, min_count=2).collect()] == [("en", 1, "a b", 2, 2, 2, 4, 1_000_000)]


def test_a_very_long_text_without_ends(spark):
    docs = spark.createDataFrame([(1, "over and " * 300_000, "en")], DOCS)
    assert [tuple(row)[2:6] for row in collocations(docs).collect()] == [
        ("and over and", 299_999, 300_000, 300_000), ("over and over", 299_999, 300_000, 300_000)]
