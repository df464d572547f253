"""The ingest manifest: one audit row per landed object, keyed by ``source_path``.

Puts are rows ``(source_path, status, notes, env, updated_at)``.  The current
manifest keeps, per path, the put with the greatest ``updated_at`` (last write
wins).  Reducing with ``max`` over a struct led by ``updated_at`` is an ordinary
aggregate with a map-side combine, so a path re-put millions of times costs one
row per task before the shuffle, and ties resolve the same way on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from periodica.functions import paths as P
from periodica.layout import DEFAULT_LAYOUT, Layout

MANIFEST_COLUMNS = ["source_path", "status", "notes", "env", "updated_at"]


def typed_puts(log: DataFrame) -> DataFrame:
    """Manifest puts with ``updated_at`` read as a UTC timestamp."""
    return log.select("source_path", "status", "notes", "env",
                      P.parse_utc("updated_at").alias("updated_at"))


def manifest_upsert(puts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Current manifest: per path, the put with the greatest ``updated_at``.

    ``stored`` is an earlier state to merge into; applying the same puts again
    changes nothing, since equal puts reduce to the same row.
    """
    rows = puts if stored is None else stored.select(*MANIFEST_COLUMNS).unionByName(puts.select(*MANIFEST_COLUMNS))
    best = rows.groupBy("source_path").agg(
        F.max(F.struct("updated_at", "status", "notes", "env")).alias("_w"))
    return best.select("source_path", "_w.status", "_w.notes", "_w.env", "_w.updated_at")


def manifest_records(landed: DataFrame, clock: dt.datetime, env: str = "dev",
                     layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One SUCCESS put per landed object ``(dataset, key, ...)`` at the run clock."""
    notes = F.when(F.col("dataset") == layout.population_dataset, F.lit(layout.population_writer)) \
             .otherwise(F.lit(layout.series_writer))
    return landed.select(
        F.concat(F.lit(layout.root), F.col("key")).alias("source_path"),
        F.lit("SUCCESS").alias("status"), notes.alias("notes"), F.lit(env).alias("env"),
        F.lit(clock).cast("timestamp").alias("updated_at"))


def manifest_state_by_day(puts: DataFrame) -> DataFrame:
    """The manifest as of the end of each UTC day, from the first to the last put day.

    Puts first reduce to the last put per (path, day).  Each of those rows then
    holds for its own day and every later day up to the path's next put day,
    so it is emitted once per day it is current -- exactly one output row per
    (day, path), with no second reduction.  The per-path window sorts one row
    per put day, not one row per put.
    """
    typed = typed_puts(puts).where(F.col("updated_at").isNotNull()).withColumn(
        "put_date", P.utc_date("updated_at"))
    daily = typed.groupBy("source_path", "put_date").agg(
        F.max(F.struct("updated_at", "status", "notes", "env")).alias("_w"))
    last_day = typed.agg(F.max("put_date").alias("d")).first()["d"]
    if last_day is None:
        return daily.select(F.col("put_date").alias("as_of_date"), "source_path", "_w.status",
                            "_w.notes", "_w.env", "_w.updated_at").limit(0)
    nxt = F.lead("put_date").over(Window.partitionBy("source_path").orderBy("put_date"))
    until = F.coalesce(F.date_sub(nxt, 1), F.lit(last_day))
    spread = (daily.withColumn("_until", until)
              .select("source_path", "_w",
                      F.explode(F.sequence("put_date", "_until")).alias("as_of_date")))
    return spread.select("as_of_date", "source_path", "_w.status", "_w.notes", "_w.env",
                         "_w.updated_at")


def manifest_orphans(objects: DataFrame, puts: DataFrame) -> DataFrame:
    """Paths on one side only: objects without puts, and manifest paths without objects."""
    objs = (objects.where(~F.col("object_path").endswith("/"))
            .select(F.col("object_path").alias("path")).distinct())
    man = puts.select(F.col("source_path").alias("path")).distinct()
    no_manifest = objs.join(man, "path", "left_anti").select("path", F.lit("no_manifest").alias("side"))
    no_object = man.join(objs, "path", "left_anti").select("path", F.lit("no_object").alias("side"))
    return no_manifest.unionByName(no_object)


def manifest_history_by_path(puts: DataFrame) -> DataFrame:
    """Per path: puts, distinct puts, first and last put, and whether any put failed.

    Distinct whole rows are counted by grouping on the row first (map-side
    combined), then on the path.
    """
    per_row = puts.groupBy(*MANIFEST_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    ts = P.parse_utc("updated_at")
    return per_row.groupBy("source_path").agg(
        F.sum("n").alias("n_puts"),
        F.count(F.lit(1)).alias("n_distinct_puts"),
        F.min(ts).alias("first_put"),
        F.max(ts).alias("last_put"),
        F.max(F.col("status") == "FAILED").alias("any_failed"))


def manifest_coverage_by_day(objects: DataFrame, puts: DataFrame) -> DataFrame:
    """Per (dataset, snapshot day): landed objects, and how many had a SUCCESS
    manifest row by the end of that day.

    Objects are dated, non-directory landing objects; an object is covered when
    the last put for its path with a time before the day after its snapshot
    date has status ``SUCCESS``.  Puts are reduced to the last put per (path,
    day) before they meet the objects, so a path put many times joins with at
    most one row per day.
    """
    daily = (typed_puts(puts).where(F.col("updated_at").isNotNull())
             .withColumn("put_date", P.utc_date("updated_at"))
             .groupBy("source_path", "put_date")
             .agg(F.max(F.struct("updated_at", "status")).alias("_w")))
    objs = (objects.where(~F.col("object_path").endswith("/"))
            .select(P.dataset_of("object_path").alias("dataset"), "object_path",
                    P.ingest_date("object_path").alias("ingest_date"))
            .where(F.col("dataset").isNotNull() & F.col("ingest_date").isNotNull()))
    seen = (objs.join(daily, (objs.object_path == daily.source_path) & (daily.put_date <= objs.ingest_date))
            .groupBy("object_path").agg(F.max("_w").alias("_last")))
    covered = objs.join(seen, "object_path", "left").select(
        "dataset", "ingest_date", F.coalesce(F.col("_last.status") == "SUCCESS", F.lit(False)).alias("ok"))
    return covered.groupBy("dataset", "ingest_date").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if("ok").alias("n_covered"),
        F.count_if(~F.col("ok")).alias("n_uncovered"))
