import os
import random

import pytest
import tiktoken

from periodica.llm.bpe import SPLIT_PATTERN, Encoder, Vocabulary, read_ranks, tokenize


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_same_ids_as_the_tiktoken_library(ranks):
    reference = tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["", " ", "it's  <|endoftext|>\n", "ab" * 2000, "日本語" * 60, "the" * 43]
    texts += ["".join(rng.choice("aabcdeth  \n12.,é中😀") for _ in range(rng.choice([2, 40, 400]))) for _ in range(500)]
    encoder = Encoder(Vocabulary.of(ranks))
    found = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in found] == [reference.encode_ordinary(text) for text in texts]
    assert [encoder.decode(ids).decode() for ids in found] == texts


def test_odd_rows(odd_docs, no_docs, ranks):
    texts = sorted((row.doc_id, row.text or "") for row in odd_docs.collect())
    rows = tokenize(odd_docs, ranks).collect()
    assert sorted((row.doc_id, row.decoded.decode()) for row in rows) == texts
    assert all(4 * row.n_tokens == len(row.ids) for row in rows)
    assert tokenize(no_docs, ranks).count() == 0
