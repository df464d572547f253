"""Reports: best year ties and nulls, the population join, summaries and top-k."""

from periodica.operators import reports as R

OBS = "series_id string, period string, year int, value double"


def _obs(spark, rows):
    return spark.createDataFrame(rows, OBS)


def test_best_year_tie_goes_to_later_year(spark):
    rows = [("S", "Q01", 2019, 5.0), ("S", "Q01", 2020, 2.0), ("S", "Q02", 2020, 3.0)]
    assert [tuple(r) for r in R.report_best_year(_obs(spark, rows)).collect()] == [("S", 2020, 5.0)]


def test_best_year_null_sums_last_and_null_year_lowest(spark):
    rows = [("T", "Q01", 2019, -1.0), ("T", "Q01", 2020, None),
            ("U", "Q01", 2019, None), ("U", "Q01", 2020, None), ("U", "Q01", None, None),
            ("V", "Q01", None, 7.0), ("V", "Q01", 2001, 7.0)]
    got = {r.series_id: (r.best_year, r.summed_value_for_best_year)
           for r in R.report_best_year(_obs(spark, rows)).collect()}
    assert got == {"T": (2019, -1.0), "U": (2020, None), "V": (2001, 7.0)}


def test_best_year_matches_window_formulation(spark):
    import random
    from pyspark.sql import Window, functions as F
    rnd = random.Random(7)
    rows = [(f"S{rnd.randint(0, 30)}", "Q01", rnd.choice([None, 2000, 2001, 2002, 2003]),
             rnd.choice([None, 1.0, 2.0, -1.0, 0.0])) for _ in range(2000)]
    obs = _obs(spark, rows)
    sums = R.yearly_sum(obs)
    w = Window.partitionBy("series_id").orderBy(F.desc_nulls_last("year_sum"), F.desc_nulls_last("year"))
    expected = (sums.withColumn("rn", F.row_number().over(w)).where("rn = 1")
                .select("series_id", "year", "year_sum"))
    assert sorted(map(tuple, R.report_best_year(obs).collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)


def test_joined_keeps_unmatched_and_duplicates_years(spark):
    obs = _obs(spark, [("S", "Q01", 2019, 1.0), ("S", "Q02", 2020, 2.0), ("S", "Q03", None, 3.0)])
    pop = spark.createDataFrame([(2019, 10), (2019, 11), (None, 5)], "year int, population bigint")
    got = sorted(((r.period, r.population) for r in R.report_joined(obs, pop).collect()),
                 key=lambda t: (t[0], t[1] is None, t[1]))
    assert got == [("Q01", 10), ("Q01", 11), ("Q02", None), ("Q03", None)]


def test_summary_counts_years_not_values(spark):
    obs = _obs(spark, [("S", "Q01", 2019, 2.0), ("S", "Q02", 2020, None), ("S", "Q03", None, 4.0)])
    r = R.series_summary(obs).collect()[0]
    assert (r.min_year, r.max_year, r.n_obs, r.mean_value) == (2019, 2020, 2, 3.0)


def test_top_series_ties_by_id(spark):
    rows = [(s, "Q01", 2000 + i, 1.0) for s, n in [("B", 3), ("A", 3), ("C", 1)] for i in range(n)]
    top = R.top_series(R.series_summary(_obs(spark, rows)), 2).collect()
    assert [(r.rank, r.series_id, r.n_obs) for r in top] == [(1, "A", 3), (2, "B", 3)]


def test_duplicates_and_profile(spark):
    obs = _obs(spark, [("S", "Q01", 2019, 1.0), ("S", "Q01", 2019, 1.0), ("S", "Q01", 2019, 2.0),
                       ("S", "q01", 2019, None), ("S", None, None, None), ("S", None, None, None)])
    dups = {(r.period, r.year): (r.n_rows, r.n_distinct_values, r.min_value, r.max_value)
            for r in R.duplicate_observations(obs).collect()}
    assert dups == {("Q01", 2019): (3, 2, 1.0, 2.0), (None, None): (2, 0, None, None)}
    prof = {r.period: (r.n_rows, r.n_years) for r in R.period_profile(obs).collect()}
    assert prof == {"Q01": (3, 1), "q01": (1, 1), None: (2, 0)}


def test_union_report_parts_by_name(spark):
    a = spark.createDataFrame([("S", 2019)], "series_id string, best_year int")
    b = spark.createDataFrame([(2.5, 2020, "S")], "summed_value_for_best_year double, best_year int, series_id string")
    got = [tuple(r) for r in R.union_report_parts([a, b, a], R.BEST_YEAR_COLUMNS).collect()]
    assert sorted(got, key=repr) == sorted([("S", 2019, None), ("S", 2020, 2.5), ("S", 2019, None)], key=repr)


def test_series_gaps(spark):
    rows = [("S", "Q01", 2000, 1.0), ("S", "Q02", 2000, 1.0), ("S", "Q03", 2000, None), ("S", "Q04", 2000, 1.0),
            ("S", "Q02", 2001, 1.0), ("S", "Q05", 2002, 1.0), ("S", "Q01", None, 1.0), ("T", "Q03", 2010, 2.0),
            ("U", "Q01", 2000, 1.0), ("U", "Q01", 2147483647, 1.0)]
    got = sorted(map(tuple, R.series_gaps(_obs(spark, rows)).collect()))
    last = 2147483647
    assert got == [("S", "Q01", 2001, 2001), ("S", "Q03", 2001, 2001), ("S", "Q04", 2001, 2001),
                   ("T", "Q01", 2010, 2010), ("T", "Q02", 2010, 2010), ("T", "Q04", 2010, 2010),
                   ("U", "Q01", 2001, last - 1), ("U", "Q02", 2000, last), ("U", "Q03", 2000, last), ("U", "Q04", 2000, last)]
