"""Catalogue titles, outliers and document structure on rows made up for these tests."""

import datetime as dt
import random
import statistics

import pytest

from periodica.operators.history import value_outliers
from periodica.operators.population import structure_changes, value_paths
from periodica.operators.titles import catalogue_changes, industry_report, rebase_index_series

OBS = "series_id string, period string, year int, value double"
TITLES = "series_id string, series_title string"


def test_catalogue_changes_across_buckets(spark):
    old, new = "s3://archive-example-test/landing/labour/pr/ingest_dt=", "s3://landing-example-test/landing/labour/pr/ingest_dt="
    rows = [(f"{old}2026/02/02/pr.catalog", "series_id\tseries_title"), (f"{old}2026/02/02/pr.catalog", "A  \tOne\r"),
            (f"{old}2026/02/02/pr.catalog", "B\tTwo"), (f"{old}2026/02/02/pr.catalog", "B\tBoth"), (f"{old}2026/02/02/pr.catalog", "\tNone"),
            (f"{old}2026/02/09/pr.catalog", "A\t  "), (f"{old}2026/02/30/pr.catalog", "A\tNo day"), (f"{old}2026/02/pr.catalog", "A\tNo day"),
            (f"{new}2026/03/02/pr.catalog", "A\tone"), (f"{new}2026/03/02/x/pr.catalog", "A\tNested"), (f"{new}2026/03/02/pr.catalog", "C\tNew"),
            (f"{new}2026/03/03/pr.catalog", "A\tOne"), (f"{new}2026/03/03/pr.catalog", "C\tNew"), (f"{new}2026/03/03/pr.txt", "D\tText")]
    found = catalogue_changes(spark.createDataFrame(rows, "source_path string, value string"))
    assert sorted((row.ingest_date.day, row.prev_date.day, *row[:1], *row[3:]) for row in found.collect()) == [
        (2, 2, "A", "changed", "One", "one"), (2, 2, "B", "removed", "Both", None), (2, 2, "C", "added", None, "New"),
        (3, 2, "A", "changed", "one", "One")]


def test_industry_report_and_its_totals(spark):
    titles = [("A", "Index, Farms ,Percent"), ("B", "Index,Farms, Percent, more"), ("C", "Index, Mines, Percent"), ("D", "Index, , Percent"), ("E", None)]
    obs = [("A", "Q05", 2020, 1.0), ("A", "Q05", 2020, 1.0), ("A", "Q05", 2020, 3.0), ("B", "Q05", 2020, 4.0), ("C", "Q05", 2020, 9.0),
           ("C", "Q05", 2021, 8.0), ("C", "Q01", 2020, 100.0), ("D", "Q05", 2020, 5.0), ("E", "Q05", 2020, 5.0), ("C", "Q05", None, 5.0), ("B", "Q05", 2021, None)]
    found = industry_report(spark.createDataFrame(obs, OBS), spark.createDataFrame(titles, TITLES)).collect()
    assert sorted((row.year, str(row.industry), row.is_total, row.n_series, row.mean_value) for row in found) == [
        (2020, "Farms", False, 2, 3.0), (2020, "Mines", False, 1, 9.0), (2020, "None", True, 3, 5.0),
        (2021, "Mines", False, 1, 8.0), (2021, "None", True, 1, 8.0)]
    assert {(row.measure, row.unit) for row in found} == {("Index", "Percent")}


def test_rebased_series_keep_their_ratios(spark):
    titles = [("A", "Output, \t INDEX (2012=100), x"), ("B", "Index"), ("C", "Reindexed, My index"), ("Z", "index"), ("N", "index")]
    obs = [("A", "Q05", 2017, 0.3), ("A", "Q01", 2018, 0.6), ("B", "Q05", 2016, 5.0), ("C", "Q05", 2017, 1.0), ("Z", "Q05", 2017, 0.0), ("N", None, 2017, 1.0)]
    found = rebase_index_series(spark.createDataFrame(obs, OBS), spark.createDataFrame(titles, TITLES), 2017).collect()
    assert sorted(map(tuple, found)) == [("A", "Q01", 2018, 0.6, 0.3, 200.0), ("A", "Q05", 2017, 0.3, 0.3, 100.0),
                                         ("B", "Q05", 2016, 5.0, None, None), ("Z", "Q05", 2017, 0.0, 0.0, None)]


def test_outliers_equal_brute_force(spark):
    rng = random.Random(1)
    values = {(series, period, year): round(rng.gauss(100, 1) + (rng.random() < 0.1) * 20, 3)
              for series in "AB" for period in ("Q01", "Q05") for year in range(1990, 2020) if rng.random() < 0.8}
    values |= {("C", "Q01", year): 1.0 + (year == 2005) for year in range(2000, 2010)}
    values |= {("D", "Q01", year): 1.0 for year in (2147483647, 2147483646, -2147483648)}
    expected = []
    for (series, period, year), value in values.items():
        near = [other for (s, p, y), other in values.items() if (s, p) == (series, period) and y != year and abs(y - year) <= 5]
        if len(near) >= 4:
            middle = statistics.median(near)
            spread = statistics.median(abs(other - middle) for other in near)
            if round(abs(value - middle), 6) > round(5 * spread, 6):
                expected.append((series, period, year, value, len(near), pytest.approx(middle), pytest.approx(spread)))
    rows = [(*key, value) for key, value in values.items()] * 2 + [("A", None, 2000, 1e9), ("A", "Q01", None, 1e9), ("A", "Q01", 2000, None)]
    assert sorted(map(tuple, value_outliers(spark.createDataFrame(rows, OBS)).collect())) == sorted(expected, key=lambda row: row[:3])
    assert len(expected) > 5


def test_structure_changes(spark):
    uri = "s3://landing-example-test/landing/population/ingest_dt="
    docs = [(f"{uri}2026/03/02/population.json", '{"data":[{"Year":"2013","n":1}],"a.b":null}'), (f"{uri}2026/03/03/population.json", "{x\n\n"),
            (f"{uri}2026/03/04/population.json", '{"data":[{"Year":2013},{"Year":1e3,"Year":"x"}]}\n[true]\n{"x":'),
            (f"{uri}2026/03/05/population.json.tmp", "1"), (f"{uri}2026/02/31/population.json", "1"), (f"{uri}latest/population.json", "1")]
    found = structure_changes(spark.createDataFrame(docs, "source_path string, body string")).collect()
    assert {row[:2] for row in found} == {(dt.date(2026, 3, 2), dt.date(2026, 3, 4))}
    assert sorted((row.change, row.json_path, row.json_type) for row in found) == [
        ("added", "$", "array"), ("added", "$.data[].Year", "number"), ("added", "$[]", "boolean"),
        ("removed", "$.a.b", "null"), ("removed", "$.data[].n", "number")]
    assert set(value_paths('{"a":[[]],"\\ud800":{}}')) == {("$", "object"), ("$.a", "array"), ("$.a[]", "array"), ("$.?", "object")}
