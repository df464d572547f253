"""The review step: read back the processed table and one run's reports, then
list the series with the most observations and their summaries."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from periodica.operators import reports as R
from periodica.plans.refresh import BEST_YEAR_REPORT, JOINED_REPORT, RefreshTargets
from periodica.sinks import tables as S


@dataclass
class Review:
    time_series: DataFrame
    population: DataFrame
    best_year: DataFrame
    joined: DataFrame
    summary: DataFrame
    top: DataFrame


def review(spark: SparkSession, targets: RefreshTargets, run_date: dt.date, k: int = 10) -> Review:
    """Read the processed tables (year from directories) and every CSV part of
    the run's two reports; summarise series and rank the ``k`` largest."""
    ts = S.read_by_year(spark, targets.time_series, S.TIME_SERIES_SCHEMA)
    pop = S.read_by_year(spark, targets.population, S.POPULATION_SCHEMA)
    best = S.read_csv_report(spark, targets.reports_root, run_date, BEST_YEAR_REPORT, S.BEST_YEAR_SCHEMA)
    joined = S.read_csv_report(spark, targets.reports_root, run_date, JOINED_REPORT, S.JOINED_SCHEMA)
    summary = R.series_summary(ts)
    top = R.top_series(summary, k).select("rank", "series_id", "min_year", "max_year", "n_obs",
                                          "mean_value")
    return Review(ts, pop, best, joined, summary, top)


def check_reports(found: Review) -> None:
    """Read both reports and fail if they do not cover exactly the processed table's series."""
    series = found.time_series.select("series_id").distinct()
    for name, report in ((BEST_YEAR_REPORT, found.best_year), (JOINED_REPORT, found.joined)):
        named = report.select("series_id").distinct()
        missing, unknown = series.exceptAll(named).count(), named.exceptAll(series).count()
        if missing or unknown:
            raise RuntimeError(f"{name}: {missing} series of the processed table are missing, {unknown} are not in it")
