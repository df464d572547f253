"""Series-line parsing: filter, tokens, lenient casts, observations, quarantine."""

from periodica.operators import series as SE

# Lines in the published layout; values and ids are made up for the test.
LINES = [
    "series_id        \tyear\tperiod\t       value\tfootnote_codes",
    "A   \t2019\tQ01\t  1.5\t",
    "A\t2019\tQ02\t-2.0\tR",
    "B\t2020\tQ01\t-",
    "B\t2021",
    "",
    "   C\t2019\tQ01\t1.0",
    "\tC\t2019\tQ01\t1.0",
    "D\t2O13\tQ01\t1.0",
    "D\t2013.7\tQ02\t(NA)",
    "E\xa02019\tQ01\t3.0",
    "F\t2019\tQ03\t  4.25\t\r",
    "F\t99999999999\tQ04\t1e2",
    "F\t2019\tQ05\t1d",
]


def _df(spark, lines):
    return spark.createDataFrame([("s3://b/x", v) for v in lines], "source_path string, value string")


def test_filter_keeps_letter_or_digit_starts(spark):
    kept = [r.value for r in SE.filter_data_lines(_df(spark, LINES)).collect()]
    assert LINES[0] in kept
    assert "" not in kept and "   C\t2019\tQ01\t1.0" not in kept and "\tC\t2019\tQ01\t1.0" not in kept
    assert len(kept) == len(LINES) - 3


def test_tokens_keep_edge_empties(spark):
    rows = {r.value: r for r in SE.tokenize_line(_df(spark, LINES)).collect()}
    assert rows["\tC\t2019\tQ01\t1.0"].tok0 == "" and rows["\tC\t2019\tQ01\t1.0"].tok1 == "C"
    assert rows[""].n_tokens == 1 and rows[""].tok0 == "" and rows[""].tok1 is None
    assert rows["A   \t2019\tQ01\t  1.5\t"].n_tokens == 5
    assert rows["F\t2019\tQ03\t  4.25\t\r"].n_tokens == 5
    # U+00A0 does not separate.
    assert rows["E\xa02019\tQ01\t3.0"].tok0 == "E\xa02019"


def test_lenient_cast(spark):
    rows = {r.line: r for r in SE.lenient_cast(_df(spark, LINES)).collect()}
    assert rows["D\t2O13\tQ01\t1.0"].year is None
    assert rows["D\t2013.7\tQ02\t(NA)"].year == 2013 and rows["D\t2013.7\tQ02\t(NA)"].value is None
    assert rows["B\t2020\tQ01\t-"].value is None
    assert rows["F\t99999999999\tQ04\t1e2"].year is None and rows["F\t99999999999\tQ04\t1e2"].value == 100.0
    assert rows["F\t2019\tQ05\t1d"].value is None
    assert rows["A\t2019\tQ02\t-2.0\tR"].value == -2.0


def test_parse_time_series_matches_fixture_table(spark):
    got = sorted((tuple(r) for r in SE.parse_time_series(_df(spark, LINES[:6])).collect()), key=repr)
    assert got == sorted([("A", "Q01", 2019, 1.5), ("A", "Q02", 2019, -2.0),
                          ("B", "Q01", 2020, None), ("B", None, 2021, None)], key=repr)


def test_keep_header(spark):
    got = [tuple(r) for r in SE.parse_time_series(_df(spark, LINES[:1]), keep_header=True).collect()]
    assert got == [("series_id", "period", None, None)]


def test_quarantine_reasons_first_match(spark):
    rows = {r.line: r.reason for r in SE.line_quarantine(_df(spark, LINES)).collect()}
    assert rows[LINES[0]] == "header"
    assert rows[""] == "dropped" and rows["   C\t2019\tQ01\t1.0"] == "dropped"
    assert rows["B\t2021"] == "short"
    assert rows["D\t2O13\tQ01\t1.0"] == "bad_year"
    assert rows["D\t2013.7\tQ02\t(NA)"] == "bad_value"
    assert rows["B\t2020\tQ01\t-"] == "bad_value"
    assert "A   \t2019\tQ01\t  1.5\t" not in rows
    assert "F\t2019\tQ03\t  4.25\t\r" not in rows


def test_quarantine_and_observations_partition_data_lines(spark):
    df = _df(spark, LINES)
    clean = SE.parse_time_series(df).dropna(subset=["year", "value"]).count()
    rejected = SE.line_quarantine(df).count()
    assert clean + rejected == len(LINES)
