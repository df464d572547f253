"""Property tests: the Spark tokeniser and casts agree with a plain-Python statement of the rules."""

import re

from hypothesis import given, settings, strategies as st

from periodica.operators import series as SE

# Made-up line fragments mixing the separators and number spellings seen in landed files.
PIECES = st.sampled_from(["PRS1", "prs2", "2019", "2O13", "2013.5", "-2.0", "+3", "1e3", ".5", "-", "(NA)",
                          " ", "  ", "\t", "\r", "\xa0", "\x0b", "\f", "Q01", "series_id", "1d", "9" * 12, ""])
LINE = st.lists(PIECES, max_size=9).map("".join)

WS = re.compile(r"[ \t\n\x0b\f\r]+")


def py_tokens(line):
    return WS.split(line.strip(" "))


def py_year(tok):
    if tok is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", tok):
        return None
    n = int(re.match(r"[+-]?[0-9]+", tok).group(0))
    return n if -2**31 <= n < 2**31 else None


def py_value(tok):
    if tok is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", tok):
        return None
    return float(tok)


@settings(max_examples=6, deadline=None)
@given(st.lists(LINE, min_size=50, max_size=200))
def test_tokens_and_casts_agree_with_python(spark, lines):
    df = spark.createDataFrame([("p", v) for v in lines], "source_path string, value string")
    toks = SE.tokenize_line(df).collect()
    casts = SE.lenient_cast(df).collect()
    for line, t, c in zip(lines, toks, casts):
        expected = py_tokens(line)
        get = lambda i: expected[i] if i < len(expected) else None
        assert (t.tok0, t.tok1, t.tok2, t.tok3, t.n_tokens) == (get(0), get(1), get(2), get(3), len(expected))
        assert c.year == py_year(get(1)) and c.value == py_value(get(3))


@settings(max_examples=4, deadline=None)
@given(st.lists(LINE, min_size=50, max_size=200))
def test_every_line_is_clean_or_quarantined(spark, lines):
    df = spark.createDataFrame([("p", v) for v in lines], "source_path string, value string")
    clean = SE.parse_time_series(df).dropna(subset=["year", "value"]).count()
    assert clean + SE.line_quarantine(df).count() == len(lines)


@settings(max_examples=4, deadline=None)
@given(st.lists(LINE, min_size=50, max_size=200))
def test_first_token_equals_split_token(spark, lines):
    from pyspark.sql import functions as F

    from periodica.functions import text as T

    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = df.select(T.first_token("value").alias("a"), T.token(T.tokens("value"), 0).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
