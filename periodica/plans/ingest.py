"""Ingest jobs: land a day's fetched payloads, record manifest puts, return receipts.

Downloading is outside Spark; these jobs start from the fetched payload table.
Landing replaces the dataset's day, also when nothing was fetched, and the
manifest merge is last-write-wins by ``source_path``, so rerunning a day (or
restarting after a stop part-way) ends with one clean copy of the day's objects
and one manifest row per object.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators import landing as L
from periodica.operators.manifest import manifest_records, typed_puts
from periodica.sinks import tables as S


@dataclass(frozen=True)
class IngestTargets:
    """The landed-object table and the manifest store."""

    landing_root: str
    manifest_root: str


def seed_manifest(spark: SparkSession, targets: IngestTargets, log: DataFrame) -> None:
    """Load existing manifest puts (``updated_at`` as ISO text) into an empty store."""
    store = S.ManifestStore(spark, targets.manifest_root)
    if store.current_version() is None:
        store.merge(typed_puts(log))


def _landed_day(spark: SparkSession, targets: IngestTargets, dataset: str, day: dt.date) -> DataFrame:
    return (S.read_landed(spark, targets.landing_root)
            .where((F.col("dataset") == dataset) & (F.col("ingest_date") == F.lit(day))))


def _record(spark: SparkSession, targets: IngestTargets, landed: DataFrame, clock: dt.datetime,
            env: str, layout: Layout) -> None:
    S.ManifestStore(spark, targets.manifest_root).merge(manifest_records(landed, clock, env, layout))


def ingest_series_snapshot(spark: SparkSession, pages: DataFrame, fetched: DataFrame,
                           targets: IngestTargets, day: dt.date, clock: dt.datetime,
                           env: str = "dev", layout: Layout = DEFAULT_LAYOUT,
                           payloads: DataFrame | None = None) -> DataFrame:
    """Land the day's listed, successfully fetched series files; return the receipt.

    ``payloads`` may pass an already selected batch (for example a subset, as
    an interrupted first attempt would have landed).
    """
    batch = payloads if payloads is not None else L.series_payloads(pages, fetched, day, layout)
    S.replace_landed_day(batch, targets.landing_root, layout.series_dataset, day)
    landed = _landed_day(spark, targets, layout.series_dataset, day)
    _record(spark, targets, landed, clock, env, layout)
    return landed.agg(F.array_sort(F.collect_set("key")).alias("uploaded_keys")).select(
        F.lit("ok").alias("status"), F.lit(env).alias("env"),
        F.lit(layout.bucket).alias("landing_bucket"), "uploaded_keys")


def ingest_population_snapshot(spark: SparkSession, fetched: DataFrame, targets: IngestTargets,
                               day: dt.date, clock: dt.datetime, env: str = "dev",
                               layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Validate the day's population JSON, land it as one line, record the put.

    The body is checked before anything is written: an invalid body or a day
    without a successful fetch fails the run and lands nothing.
    """
    batch = L.population_payloads(fetched, layout, day, strict=True).cache()
    n = batch.agg(F.count("body")).first()[0]
    if n == 0:
        batch.unpersist()
        raise RuntimeError(f"no successful population fetch on {day}")
    S.replace_landed_day(batch, targets.landing_root, layout.population_dataset, day)
    batch.unpersist()
    landed = _landed_day(spark, targets, layout.population_dataset, day)
    _record(spark, targets, landed, clock, env, layout)
    return landed.agg(F.min("key").alias("s3_key")).select(
        F.lit("ok").alias("status"), F.lit(env).alias("env"),
        F.lit(layout.bucket).alias("landing_bucket"), "s3_key")


def ingest_snapshot(spark: SparkSession, pages: DataFrame, fetched: DataFrame,
                    targets: IngestTargets, day: dt.date, clock: dt.datetime, env: str = "dev",
                    layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Both ingests for one day; one receipt row per dataset.

    The series landing stays when the population ingest then fails.
    """
    series = ingest_series_snapshot(spark, pages, fetched, targets, day, clock, env, layout)
    population = ingest_population_snapshot(spark, fetched, targets, day, clock, env, layout)
    return (series.select(F.lit(layout.series_dataset).alias("dataset"), "status", "env",
                          "landing_bucket", F.col("uploaded_keys").alias("keys"))
            .unionByName(population.select(
                F.lit(layout.population_dataset).alias("dataset"), "status", "env",
                "landing_bucket", F.array("s3_key").alias("keys"))))
