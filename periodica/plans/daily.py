"""The scheduled day, and a backfill of past days' best-year reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodica.functions import paths as P
from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators import landing as L
from periodica.operators import reports as R
from periodica.operators.series import parse_time_series, tag_files
from periodica.plans.ingest import IngestTargets, ingest_population_snapshot, ingest_series_snapshot
from periodica.plans.refresh import RefreshTargets, refresh_reports
from periodica.sinks import tables as S
from periodica.sources.tables import LandingZone


def landed_zone(spark: SparkSession, targets: IngestTargets, landed_at: dt.datetime,
                layout: Layout = DEFAULT_LAYOUT) -> LandingZone:
    """The landing-zone view (listing, lines, documents) of the landed-object table."""
    objects, lines, docs = L.landed_zone_rows(S.read_landed(spark, targets.landing_root),
                                              landed_at, layout)
    return LandingZone(objects, lines, docs)


def daily_run(spark: SparkSession, zone: LandingZone, pages: DataFrame, fetched: DataFrame,
              ingest: IngestTargets, refresh: RefreshTargets, day: dt.date, clock: dt.datetime,
              env: str = "dev", layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Series ingest, population ingest, then the analytics job over the updated zone.

    The analytics step runs only after both ingests succeed and only when the
    day's series data file landed with content; otherwise no report is written.
    """
    ingest_series_snapshot(spark, pages, fetched, ingest, day, clock, env, layout)
    ingest_population_snapshot(spark, fetched, ingest, day, clock, env, layout)
    landed = S.read_landed(spark, ingest.landing_root)
    has_data = (landed.where((F.col("dataset") == layout.series_dataset)
                             & (F.col("ingest_date") == F.lit(day))
                             & (F.col("file_name") == layout.series_file)
                             & (F.octet_length("content") > 0))
                .select("key").limit(1).count())
    if has_data == 0:
        raise RuntimeError(f"{layout.series_file} did not land on {day}; no reports written")
    updated = zone.union(landed_zone(spark, ingest, clock, layout))
    return refresh_reports(spark, updated, refresh, day, layout)


def _run_dates(zone: LandingZone, layout: Layout) -> DataFrame:
    return (zone.objects
            .where(F.col("object_path").startswith(layout.dataset_uri(layout.series_dataset)))
            .select(P.ingest_date("object_path").alias("ingest_date"))
            .where(F.col("ingest_date").isNotNull()).distinct())


def backfill_best_year(zone: LandingZone, layout: Layout = DEFAULT_LAYOUT,
                       days: list[dt.date] | None = None) -> DataFrame:
    """For every series snapshot day D, the best-year report the daily job would write on D.

    The run dates are the dated series objects; the daily job on D picks the
    greatest snapshot not after D, which is D itself.  Sums group by (day,
    series, year), then the best year by (day, series), for all days in one
    job.  With ``days``, only those days' files are read.
    """
    if days is None:
        days = sorted(r["ingest_date"] for r in _run_dates(zone, layout).collect())
    uri = layout.dataset_uri(layout.series_dataset)
    files = [(f"{uri}ingest_dt={day:%Y/%m/%d}/{layout.series_file}", day) for day in days]
    obs = parse_time_series(tag_files(zone.lines, files, "source_path string, run_date date"), keep=["run_date"])
    sums = obs.groupBy("run_date", "series_id", "year").agg(R.exact_sum("value").alias("year_sum"))
    return R.best_of_yearly_sums(sums, "run_date")


def write_backfill(spark: SparkSession, zone: LandingZone, reports_root: str, layout: Layout = DEFAULT_LAYOUT,
                   days_per_batch: int = 7, stop_after: int | None = None) -> DataFrame | None:
    """Write each day's report under ``run_date=D/``, oldest days first; a rerun replaces them.

    Days go out in batches, one job each.  A progress log beside the reports
    tells a stopped run, which is resumed from its first unwritten batch, from a
    finished one, after which every day is written again.  ``stop_after`` ends
    the run after that many batches, as a stop would.
    """
    root = reports_root.rstrip("/")
    days = sorted(r["ingest_date"] for r in _run_dates(zone, layout).collect())
    log = S.ProgressLog(spark, f"{root}/_progress")
    done = log.open_run()
    todo = [day for day in days if f"{day}" not in done]
    for start in range(0, len(todo), days_per_batch):
        if stop_after is not None and start >= stop_after * days_per_batch:
            return None
        chunk = todo[start:start + days_per_batch]
        report = backfill_best_year(zone, layout, chunk).persist()
        report.write.mode("overwrite").options(**S.CSV_OPTIONS, partitionOverwriteMode="dynamic").partitionBy("run_date").csv(root)
        with_rows = {row.run_date for row in report.select("run_date").distinct().collect()}
        for day in set(chunk) - with_rows:  # an empty report replaces an earlier one, too
            report.where("false").drop("run_date").write.mode("overwrite").options(**S.CSV_OPTIONS).csv(f"{root}/run_date={day}")
        report.unpersist()
        log.add([f"{day}" for day in chunk])
    log.close_run()
    return (spark.read.schema(f"{S.BEST_YEAR_SCHEMA}, run_date date").options(**S.CSV_OPTIONS).csv(root)
            .select("run_date", *R.BEST_YEAR_COLUMNS))
