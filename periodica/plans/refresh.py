"""The daily analytics job: newest snapshots to processed tables and reports.

1. Pick the newest series and population snapshots, each independently; a
   dataset without a dated object fails the run.
2. Parse the series file's lines and the population document; replace the two
   year-partitioned processed tables.
3. Build both reports from the processed tables just written (columnar and
   pruned, instead of re-parsing raw text) and replace that run date's CSVs.

Every write replaces a fixed location, so rerunning after a stop at any point
ends with the same tables and reports as one clean run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators import population as POP
from periodica.operators import reports as R
from periodica.operators.series import parse_time_series, quarantine_reason, snapshot_lines
from periodica.operators.snapshots import Snapshot, newest_snapshot
from periodica.sinks import tables as S
from periodica.sources.tables import LandingZone


def newest_series_lines(zone: LandingZone, layout: Layout = DEFAULT_LAYOUT,
                        not_after: dt.date | None = None) -> tuple[Snapshot, DataFrame]:
    snap = newest_snapshot(zone.objects, layout.series_dataset, layout, not_after)
    return snap, snapshot_lines(zone.lines, snap, layout.series_file)


def newest_observations(zone: LandingZone, layout: Layout = DEFAULT_LAYOUT,
                        keep_header: bool = False, not_after: dt.date | None = None) -> DataFrame:
    """Typed observations of the newest series snapshot's data file."""
    _, lines = newest_series_lines(zone, layout, not_after)
    return parse_time_series(lines, keep_header=keep_header)


def observations_of(zone: LandingZone, day: dt.date, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Typed observations of the series snapshot of one given day."""
    snap = Snapshot(layout.series_dataset, day,
                    f"{layout.dataset_uri(layout.series_dataset)}ingest_dt={day:%Y/%m/%d}/")
    return parse_time_series(snapshot_lines(zone.lines, snap, layout.series_file))


def newest_population_docs(zone: LandingZone, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    snap = newest_snapshot(zone.objects, layout.population_dataset, layout)
    return zone.documents.where(F.col("source_path") == F.lit(snap.file(layout.population_file)))


def newest_population(zone: LandingZone, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``(year, population)`` rows of the newest population document, record by record."""
    return POP.parse_population(newest_population_docs(zone, layout)).select("year", "population")


@dataclass(frozen=True)
class RefreshTargets:
    """Where the job writes: the processed root and the reports root."""

    processed_root: str
    reports_root: str

    @property
    def time_series(self) -> str:
        return f"{self.processed_root.rstrip('/')}/time_series"

    @property
    def population(self) -> str:
        return f"{self.processed_root.rstrip('/')}/population"

    @property
    def quarantine(self) -> str:
        return f"{self.processed_root.rstrip('/')}/quarantine"


def route_lines(spark: SparkSession, zone: LandingZone, targets: RefreshTargets,
                layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Write the newest series snapshot's clean lines to the processed table and the others, with
    a reason, to the quarantine table; return the latter."""
    _, lines = newest_series_lines(zone, layout)
    tagged = lines.withColumn("reason", quarantine_reason()).persist(StorageLevel.DISK_ONLY)
    rejected = tagged.where(F.col("reason").isNotNull())
    rejected.select("source_path", F.col("value").alias("line"), "reason").write.mode("overwrite").parquet(targets.quarantine)
    S.write_by_year(parse_time_series(tagged.where(F.col("reason").isNull())), targets.time_series)
    tagged.unpersist()
    return spark.read.parquet(targets.quarantine)


BEST_YEAR_REPORT = "report_best_year"
JOINED_REPORT = "report_joined"
STEPS = ("time_series", "population", BEST_YEAR_REPORT, JOINED_REPORT)


def refresh_reports(spark: SparkSession, zone: LandingZone, targets: RefreshTargets,
                    run_date: dt.date, layout: Layout = DEFAULT_LAYOUT,
                    single_part_reports: bool = False, stop_after: str | None = None) -> DataFrame:
    """Run the analytics job and return the best-year report.

    ``stop_after`` names a step (see ``STEPS``) after which the run returns
    early, as an interrupted run would; rerunning completes the same output.
    """
    obs = newest_observations(zone, layout)
    pop = newest_population(zone, layout)
    S.write_by_year(obs, targets.time_series)
    if stop_after == "time_series":
        return None
    S.write_by_year(pop, targets.population)
    if stop_after == "population":
        return None
    ts = S.read_by_year(spark, targets.time_series, S.TIME_SERIES_SCHEMA)
    popr = S.read_by_year(spark, targets.population, S.POPULATION_SCHEMA)
    best = R.report_best_year(ts)
    S.write_csv_report(best, targets.reports_root, run_date, BEST_YEAR_REPORT, single_part_reports)
    if stop_after == BEST_YEAR_REPORT:
        return None
    S.write_csv_report(R.report_joined(ts, popr), targets.reports_root, run_date, JOINED_REPORT,
                       single_part_reports)
    return S.read_csv_report(spark, targets.reports_root, run_date, BEST_YEAR_REPORT, S.BEST_YEAR_SCHEMA)
