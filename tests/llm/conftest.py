import pytest

DOCS = "doc_id long, text string, n_words string, score string, component_id string"


@pytest.fixture()
def odd_docs(spark):
    """Made-up documents: null, empty, repeated and very long texts, and columns named like results."""
    long_text = "".join(f"word{i} " for i in range(60_000))
    texts = [None, "", " \n\t", "one", "same words here", "same words here", long_text]
    return spark.createDataFrame([(i, text, "x", None, "y") for i, text in enumerate(texts)] + [(4, "same words here", "x", None, "y")], DOCS)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
