import random

from periodica.llm.repetition import judge_quality, keep_good, repetition


def brute(words, min_repeat):
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            length = 0
            while i != j and max(i, j) + length < len(words) and words[i + length] == words[j + length]:
                length += 1
            longest[i] = max(longest[i], length)
    windows = {i + k for i, length in enumerate(longest) if length >= 3 for k in range(3)}
    repeats = {i + k for i, length in enumerate(longest) if length >= min_repeat for k in range(length)}
    return len(windows), len(repeats), max(longest, default=0)


def test_suffix_array_equals_comparing_all_pairs():
    rng = random.Random(0)
    for _ in range(100):
        texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.choice([0, 1, 4, 25]))] for _ in range(4)]
        assert [tuple(map(int, row)) for row in zip(*repetition(texts, 5))] == [brute(text, 5) for text in texts]


def test_verdicts(spark):
    clean = " ".join(f"w{i}" for i in range(300))
    passage = " ".join(f"p{i}" for i in range(120))
    rows = {1: clean, 2: f"{clean} {passage} {clean[::-1]} {passage}", 3: "spam " * 80, 4: "too short",
            5: f"{clean}\nÄ# b\nÄ# b\n \n "}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {row.doc_id: row for row in judge_quality(docs).collect()}
    assert {i for i, row in found.items() if row.kept} == {1, 5}
    assert {i for i, row in found.items() if row.base_failed} == {3, 4}
    assert found[2].longest_repeat == 120
    assert (found[5].n_dup_lines, found[5].n_symbols, found[5].n_words) == (1, 2, 304)
    assert found[5].word_chars == sum(map(len, rows[5].split()))
    assert {row.doc_id for row in keep_good(docs).collect()} == {1, 5}


def test_pasted_blocks_and_clean_text(spark):
    """Made-up texts: a 95-word block pasted at separate places of 1,000 words, and short texts that repeat a headline."""
    words = [f"w{i}" for i in range(1000)]

    def pasted(size, length, times):
        block, rest = [f"b{i}" for i in range(length)], size - length * times
        parts = [words[rest * i // times:rest * (i + 1) // times] for i in range(times)]
        return " ".join(word for part in parts for word in block + part)

    texts = {"four": pasted(1000, 95, 4), "three": pasted(1000, 95, 3), "headline": pasted(120, 13, 2), "clean": " ".join(words)}
    found = {row.doc_id: row for row in judge_quality(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()}
    assert [found["four"].covered_words, found["three"].covered_words, found["headline"].covered_words] == [380, 285, 26]
    assert not any(row.base_failed for row in found.values())
    assert {name for name, row in found.items() if row.kept} == {"headline", "clean"}


def test_long_texts_may_quote_a_passage_twice(spark):
    """Made-up texts: one passage of 150 words, twice, in a short and in a long text."""
    quote = " ".join(f"q{i}" for i in range(150))
    rows = [(n, f"{quote} {' '.join(f'w{i}' for i in range(n))} {quote}") for n in (1000, 5000)]
    assert [row.doc_id for row in keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [5000]


def test_odd_rows(odd_docs, no_docs):
    rows = judge_quality(odd_docs).collect()
    assert len(rows) == 8
    assert {row.doc_id for row in rows if row.kept} == {6}
    assert keep_good(odd_docs).columns == odd_docs.columns
    assert judge_quality(no_docs).count() == keep_good(no_docs).count() == 0
