"""Token alignment against comparing every pair of tokens, text by text."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from periodica.llm.alignment import TokenizerFiles, align_tokens, count_links, link_sums
from periodica.llm.bpe import read_ranks

DOCS = "doc_id long, text string"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def files():
    return TokenizerFiles.read(path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def brute_force():
    """Whole texts tokenised by the libraries themselves; bytes of the first side come from its rank file."""
    first = Tokenizer.from_file(path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    bytes_of = {rank: token for token, rank in read_ranks(path("byte_bpe_50k.tiktoken")).items()}

    def spans(ids, spelt):
        at, out = 0, []
        for token, data in zip(ids, spelt, strict=True):
            out.append((token, at, at + len(data)))
            at += len(data)
        return out

    def align(text):
        if not text:
            return 0, 0, 0, "", []
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        a_bytes = [bytes_of[token] for token in a]
        b_bytes = [bytes([int(second.id_to_piece(token)[3:5], 16)]) if second.is_byte(token)
                   else second.id_to_piece(token).replace("▁", " ").encode() for token in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return 0, 0, 0, "", []
        a, b = spans(a, a_bytes), spans(b, b_bytes)
        overlaps = sum(x[1] < y[2] and y[1] < x[2] for x in a for y in b)
        links = [(x[0], y[0]) for x in a for y in b if x[2] == y[2]]
        groups, before = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(token) for token, _, at in side if before < at <= end) for side in (a, b)))
            before = end
        return len(a), len(b), overlaps, ";".join(groups), links

    return align


TEXTS = [None, "", " ", "  two  spaces ", "\n", "a\nb \t c", "Grüße aus Köln, 東京と\U0001f600!", "<|endoftext|> and </s><s> <unk><0x41>",
         "it's the 1234th  time\r\n\r\n  indented = code()", "▁ is a mark", "x▁ y", "same words here", "same words here",
         " nbsp em 　 wide", "nul\x00 and \x1f\x1c unit", "é combined ﬁ ligature Å", "word" * 50]


def test_equals_comparing_all_tokens(spark, files, brute_force):
    aligned = align_tokens(spark.createDataFrame(list(enumerate(TEXTS)), DOCS), files).checkpoint()
    found = {row.doc_id: row for row in count_links(aligned).collect()}
    expected = [brute_force(text) for text in TEXTS]
    often = Counter(link for *_, links in expected for link in links)
    best = {b: max(count for (_, other), count in often.items() if other == b) for _, b in often}
    for at, (n_a, n_b, overlaps, groups, links) in enumerate(expected):
        row = found[at]
        assert (row.n_a, row.n_b, row.n_overlaps, row.groups.decode(), row.n_groups) == (n_a, n_b, overlaps, groups, len(links)), TEXTS[at]
        assert (row.n_links, row.count_sum) == (len(links), sum(often[link] for link in links))
        assert row.n_best == sum(often[link] == best[link[1]] for link in links)


def test_empty_table_long_text_and_clashing_columns(spark, files):
    assert count_links(align_tokens(spark.createDataFrame([], DOCS), files).checkpoint()).count() == 0
    docs = spark.createDataFrame([(1, "word and other words " * 20_000, "x", 2)], DOCS + ", links string, n_a int")
    row = count_links(align_tokens(docs, files).checkpoint()).first()
    assert row.n_a >= 80_000 and row.n_links == row.n_groups == row.n_best


def test_links_of_a_large_batch_are_summed_a_few_texts_at_a_time():
    links, often = np.arange(10), np.arange(10) + 1
    column = pa.array([None, []] + [[1, 3, 3]]).take(pa.array([0, 1] + [2] * 500))
    assert [tuple(row.values()) for row in link_sums(column, links, often % 2, often).to_pylist()] == [(0, 0, 0)] * 2 + [(3, 0, 10)] * 500
    large = pa.ListArray.from_arrays(np.arange(0, 2_000_001, 200, dtype=np.int32), np.arange(2_000_000) % 10)
    tracemalloc.start()
    assert link_sums(large, links, often % 2, often).field("n_links").to_pylist() == [200] * 10_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < large.nbytes / 2
