"""Snapshot dates of landed objects and the choice of the newest snapshot.

Objects land under ``landing/<dataset>/ingest_dt=YYYY/MM/DD/<file>``.  The
snapshot date is read from the first ``ingest_dt=YYYY[/MM[/DD]]`` in the path,
missing parts defaulting to 1; undated paths are skipped and an impossible date
fails the query.  Each dataset picks its newest snapshot independently.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodica.functions import paths as P
from periodica.layout import DEFAULT_LAYOUT, Layout


def parse_ingest_date(objects: DataFrame) -> DataFrame:
    """``(object_path, ingest_date, snapshot_prefix)`` for every object."""
    d = P.ingest_date("object_path")
    return objects.select(
        "object_path",
        d.alias("ingest_date"),
        P.snapshot_prefix("object_path", d).alias("snapshot_prefix"))


def _known_datasets(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.createDataFrame([(ds, layout.dataset_uri(ds)) for ds in layout.datasets],
                                 "dataset string, dataset_uri string")


def latest_snapshot(objects: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per dataset: newest snapshot date, padded prefix and the objects of that date.

    Two aggregation levels keep the shuffle small: objects collapse to one row
    per (dataset, day) map-side, and only those rows move to the final step.
    A dataset without dated objects fails the query.
    """
    spark = objects.sparkSession
    dated = (objects
             .select(P.dataset_by_prefix("object_path", layout).alias("dataset"),
                     P.ingest_date("object_path").alias("ingest_date"))
             .where(F.col("dataset").isNotNull() & F.col("ingest_date").isNotNull()))
    per_day = dated.groupBy("dataset", "ingest_date").agg(F.count(F.lit(1)).alias("n"))
    newest = per_day.groupBy("dataset").agg(
        F.max("ingest_date").alias("ingest_date"),
        F.max_by("n", "ingest_date").alias("n_objects"))
    known = _known_datasets(spark, layout)
    out = F.broadcast(known).join(newest, "dataset", "left")
    failed = F.raise_error(F.concat(F.lit("no dated object under "), F.col("dataset_uri")))
    return out.select(
        "dataset",
        F.when(F.col("ingest_date").isNull(), failed.cast("date"))
         .otherwise(F.col("ingest_date")).alias("ingest_date"),
        F.concat(F.col("dataset_uri"), F.lit("ingest_dt="), P.day_path(F.col("ingest_date")),
                 F.lit("/")).alias("snapshot_prefix"),
        F.col("n_objects").cast("bigint").alias("n_objects"))


@dataclass(frozen=True)
class Snapshot:
    dataset: str
    ingest_date: dt.date
    prefix: str  # full object-path prefix, ending in '/'

    def file(self, name: str) -> str:
        return self.prefix + name


def newest_snapshot(objects: DataFrame, dataset: str, layout: Layout = DEFAULT_LAYOUT,
                    not_after: dt.date | None = None) -> Snapshot:
    """The newest snapshot of one dataset, brought to the driver (a single row).

    Passing its path as a literal lets the scan of the large line table push
    the path filter down to Parquet instead of joining against it.
    """
    uri = layout.dataset_uri(dataset)
    dated = (objects.where(F.col("object_path").startswith(uri))
             .select(P.ingest_date("object_path").alias("d"))
             .where(F.col("d").isNotNull()))
    if not_after is not None:
        dated = dated.where(F.col("d") <= F.lit(not_after))
    row = dated.agg(F.max("d").alias("d")).first()
    if row is None or row["d"] is None:
        raise RuntimeError(f"no dated object under {uri}")
    d = row["d"]
    return Snapshot(dataset, d, f"{uri}ingest_dt={d:%Y/%m/%d}/")


def latest_snapshot_with_file(objects: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per dataset, the newest snapshot that holds its required file with content."""
    ds = P.dataset_by_prefix("object_path", layout)
    required = F.lit(None).cast("string")
    for name in layout.datasets:
        required = F.when(ds == name, F.lit(layout.required_file(name))).otherwise(required)
    cand = (objects
            .select(ds.alias("dataset"), "object_path", "size_bytes",
                    P.last_segment("object_path").alias("file"), required.alias("required"))
            .where(F.col("dataset").isNotNull() & (F.col("file") == F.col("required"))
                   & (F.col("size_bytes") > 0))
            .select("dataset", "object_path", "size_bytes",
                    P.ingest_date("object_path").alias("ingest_date"))
            .where(F.col("ingest_date").isNotNull()))
    # Greatest date, then the smallest path: order by (-day number, path) ascending.
    order = F.struct((-F.unix_date("ingest_date")).alias("neg_day"), F.col("object_path"))
    best = cand.groupBy("dataset").agg(
        F.min_by(F.struct("ingest_date", "object_path", "size_bytes"), order).alias("b"))
    return best.select("dataset", "b.ingest_date", "b.object_path", "b.size_bytes")


def landing_catalog(objects: DataFrame, prefix: str = "landing/labour/pr/ingest_dt=",
                    layout: Layout = DEFAULT_LAYOUT, fail_when_empty: bool = True) -> DataFrame:
    """Objects whose key starts with ``prefix``: ``(key, object_path, size_bytes)``.

    Every match counts, zero-byte objects, directory markers and temporary files
    included.  With ``fail_when_empty`` a run that matches nothing raises.
    """
    key = P.key_of("object_path", layout)
    out = (objects.select(key.alias("key"), "object_path", "size_bytes")
           .where(F.col("key").startswith(prefix)))
    if fail_when_empty and out.select("key").limit(1).count() == 0:
        raise RuntimeError(f"no objects found under {layout.root}{prefix}")
    return out


def late_landed_objects(objects: DataFrame) -> DataFrame:
    """Objects uploaded on a later UTC day than their snapshot date."""
    d = P.ingest_date("object_path")
    landed = P.utc_date("last_modified")
    return (objects.select("object_path", d.alias("ingest_date"), landed.alias("landed_date"))
            .where(F.col("landed_date") > F.col("ingest_date"))
            .select("object_path", "ingest_date", "landed_date",
                    F.datediff("landed_date", "ingest_date").alias("days_late")))


def landing_volume_by_day(objects: DataFrame) -> DataFrame:
    """Per (dataset, snapshot day): objects, bytes, empty objects, last upload."""
    return (objects
            .select(P.dataset_of("object_path").alias("dataset"),
                    P.ingest_date("object_path").alias("ingest_date"),
                    "size_bytes", "last_modified")
            .where(F.col("ingest_date").isNotNull() & F.col("dataset").isNotNull())
            .groupBy("dataset", "ingest_date")
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.sum("size_bytes").alias("total_bytes"),
                 F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
                 F.max("last_modified").alias("max_last_modified")))


def ingest_receipt(objects: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per landed (dataset, snapshot day): a run summary with the sorted keys written.

    The key list of one day is bounded by the files of one snapshot.
    """
    return (objects
            .select(P.dataset_of("object_path").alias("dataset"),
                    P.ingest_date("object_path").alias("ingest_date"),
                    P.key_of("object_path", layout).alias("key"))
            .where(F.col("ingest_date").isNotNull() & F.col("dataset").isNotNull())
            .groupBy("dataset", "ingest_date")
            .agg(F.lit("ok").alias("status"),
                 F.count(F.lit(1)).alias("n_keys"),
                 F.array_sort(F.collect_set("key")).alias("keys")))
