"""Physical plans: pushed filters, pruned columns, broadcast join, JVM-side parsing."""

import datetime as dt

from periodica.layout import DEFAULT_LAYOUT as LAYOUT
from periodica.operators import history as H
from periodica.operators import reports as R
from periodica.operators.series import in_years_of, parse_time_series
from periodica.plans import refresh as RF
from periodica.sources.tables import landing_zone


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_path_filter_reaches_the_scan(spark, sf001):
    obs = RF.newest_observations(landing_zone(spark, sf001), LAYOUT)
    plan = _plan(obs)
    assert "PushedFilters: [IsNotNull(source_path), EqualTo(source_path," in plan
    assert "ReadSchema: struct<source_path:string,value:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_joined_broadcasts_population(spark, sf001):
    zone = landing_zone(spark, sf001)
    joined = R.report_joined(RF.newest_observations(zone, LAYOUT), RF.newest_population(zone, LAYOUT))
    plan = _plan(joined)
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_best_year_has_map_side_partial_aggregation(spark, sf001):
    best = R.report_best_year(RF.newest_observations(landing_zone(spark, sf001), LAYOUT))
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


DAY = dt.date(2026, 1, 1)
OBSERVATIONS = "ingest_date date, series_id string, year int, period string, value double"


def test_revisions_move_once_and_split_lines_once(spark):
    lines = spark.createDataFrame([(DAY, "A 2020 Q01 1")], "ingest_date date, value string")
    plan = _plan(H.revision_size_by_age(parse_time_series(lines, keep=["ingest_date"]), [DAY, DAY + dt.timedelta(1)]))
    assert plan.count("Exchange hashpartitioning(series_id") == 1 and plan.count("split(") == 1


def test_only_years_of_the_recent_file_are_compared(spark):
    next_day = DAY + dt.timedelta(1)
    history = spark.createDataFrame([(day, "A", year, "Q01", 1.0) for day in (DAY, next_day) for year in (1990, 2020, None)], OBSERVATIONS)
    recent = spark.createDataFrame([(DAY, "B", 2020, "Q02", 2.0), (next_day, "B", None, None, None)], OBSERVATIONS)
    assert {(row.ingest_date, row.year) for row in in_years_of(history, recent).collect()} == {(DAY, 2020), (next_day, None)}
