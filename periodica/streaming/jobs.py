"""Streaming versions of the landing and analytics jobs.

Each ``run_*`` function starts a Structured Streaming query over a folder of
table files, drains what is available (``availableNow``), and returns the
published result.  Calling it again with the same checkpoint picks up only new
files; the final result does not depend on arrival order, batch sizes or
restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from periodica.functions import paths as P
from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators import landing as L
from periodica.operators import reports as R
from periodica.operators import series as SE
from periodica.operators.manifest import MANIFEST_COLUMNS, manifest_records, typed_puts
from periodica.sinks.tables import ManifestStore
from periodica.streaming import common as C

BEST_SCHEMA = "series_id string, best_year int, summed_value_for_best_year double"
LATEST_SCHEMA = "dataset string, ingest_date date, snapshot_prefix string, n_objects bigint"
QUARANTINE_SCHEMA = "source_path string, line string, reason string"
OBS_SCHEMA = "source_path string, series_id string, period string, year int, value double"
CANDIDATE_SCHEMA = ("file_name string, key string, content binary, fetched_at timestamp, fetch_id bigint, "
                    "dataset string, ingest_date date")
PUT_SCHEMA = "source_path string, status string, notes string, env string, updated_at timestamp"


SUMS_SCHEMA = "ingest_date date, series_id string, year int, year_sum double"
PARTIAL_SCHEMA = SUMS_SCHEMA + ", n_rows bigint"
FOLD_EVERY = 16  # batches


def _partial_sums(lines: DataFrame, layout: Layout) -> DataFrame:
    """Sums per (snapshot, series, year) of one batch's lines of dated series data files."""
    return SE.series_history(lines, layout).groupBy("ingest_date", "series_id", "year").agg(
        R.exact_sum("value").alias("year_sum"), F.count(F.lit(1)).alias("n_rows"))


class SumsLog:
    """Running sums kept as each batch's own sums, which readers add up.

    Before every sixteenth batch the sums so far are folded into one table, so
    readers never add up more than that and sixteen batches, and the stream
    itself keeps no state.  A replayed batch writes its folder again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, folded: int | None, logged: int) -> DataFrame:
        """The folded table, if there is one, and the batches logged in the given folder."""
        log = C.read_appended(self.spark, f"{self.root}/log/{logged}", PARTIAL_SCHEMA)
        if folded is not None:
            log = log.unionByName(self.spark.read.schema(PARTIAL_SCHEMA).parquet(f"{self.root}/folded/v={folded}"))
        return log.groupBy("ingest_date", "series_id", "year").agg(
            R.exact_sum("year_sum").alias("year_sum"), F.sum("n_rows").alias("n_rows"))

    def add(self, sums: DataFrame, batch_id: int) -> None:
        group, first = divmod(batch_id, FOLD_EVERY)
        if group and not first:
            C.publish_version(self._read(group - 2 if group > 1 else None, group - 1), f"{self.root}/folded", group - 1)
        C.append_batch(sums, f"{self.root}/log/{group}", batch_id)

    def current(self) -> DataFrame:
        folded = C.latest_version(self.spark, f"{self.root}/folded")
        return self._read(folded, 0 if folded is None else folded + 1)


def run_yearly_sum(spark: SparkSession, source: str, out: str, checkpoint: str,
                   layout: Layout = DEFAULT_LAYOUT, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running sums per snapshot, series and year over all arriving series lines."""
    lines, log = C.stream_table(spark, source, "landed_lines", max_files_per_trigger), SumsLog(spark, out)
    q = (lines.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: log.add(_partial_sums(df, layout), bid))
         .trigger(availableNow=True).start())
    C.run_available(q)
    return log.current()


def run_refresh_best_year(spark: SparkSession, source: str, out: str, checkpoint: str,
                          layout: Layout = DEFAULT_LAYOUT,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the best-year report of the newest snapshot current as lines arrive.

    Each batch adds its sums to those of the batch before.  Only the newest
    snapshot's are kept and lines of older ones are skipped, so the cost of a batch
    follows that snapshot's size, not the history's.  The report made from them is
    published as a new version.
    """
    lines = C.stream_table(spark, source, "landed_lines", max_files_per_trigger)
    root = out.rstrip("/")

    def publish(batch: DataFrame, bid: int) -> None:
        before = C.read_latest(spark, f"{root}/sums", SUMS_SCHEMA, before=bid)
        known = before.select("ingest_date").first()
        if known:
            batch = batch.where(P.ingest_date("source_path") >= F.lit(known.ingest_date))
        both = before.unionByName(_partial_sums(batch, layout).drop("n_rows")).persist(StorageLevel.DISK_ONLY)
        newest = both.agg(F.max("ingest_date").alias("ingest_date"))
        sums = (both.join(F.broadcast(newest), "ingest_date").groupBy("ingest_date", "series_id", "year")
                .agg(R.exact_sum("year_sum").alias("year_sum")))
        C.publish_version(sums, f"{root}/sums", bid)
        both.unpersist()
        C.publish_version(R.best_of_yearly_sums(C.read_latest(spark, f"{root}/sums", SUMS_SCHEMA)), f"{root}/report", bid)

    q = (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
         .trigger(availableNow=True).start())
    C.run_available(q)
    return C.read_latest(spark, f"{root}/report", BEST_SCHEMA)


def run_latest_snapshot(spark: SparkSession, source: str, out: str, checkpoint: str,
                        layout: Layout = DEFAULT_LAYOUT,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Track each dataset's newest snapshot while object listings arrive.

    State is one count per (dataset, day); the newest day per dataset is read
    from it after each batch, so late objects of older days never move it back.
    """
    objects = C.stream_table(spark, source, "landing_objects", max_files_per_trigger)
    per_day = (objects.select(P.dataset_by_prefix("object_path", layout).alias("dataset"),
                              P.ingest_date("object_path").alias("ingest_date"))
               .where(F.col("dataset").isNotNull() & F.col("ingest_date").isNotNull())
               .groupBy("dataset", "ingest_date").agg(F.count(F.lit(1)).alias("n")))
    uri = F.concat(F.lit(layout.root + "landing/"), F.col("dataset"), F.lit("/"))

    def publish(state: DataFrame, bid: int) -> None:
        newest = state.groupBy("dataset").agg(F.max("ingest_date").alias("ingest_date"),
                                              F.max_by("n", "ingest_date").alias("n_objects"))
        C.publish_version(newest.select(
            "dataset", "ingest_date",
            F.concat(uri, F.lit("ingest_dt="), P.day_path(F.col("ingest_date")), F.lit("/"))
             .alias("snapshot_prefix"),
            F.col("n_objects").cast("bigint")), out, bid)

    q = (per_day.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish).trigger(availableNow=True).start())
    C.run_available(q)
    return C.read_latest(spark, out, LATEST_SCHEMA)


def run_manifest_upsert(spark: SparkSession, source: str, manifest_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply manifest puts as they arrive; the store keeps the last write per path.

    The merge is last-write-wins and idempotent, so a replayed batch after a
    restart changes nothing, and an older put arriving late never wins.
    """
    puts = C.stream_table(spark, source, "manifest_log", max_files_per_trigger)
    store = ManifestStore(spark, manifest_root)
    q = (puts.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: store.merge(typed_puts(df)))
         .trigger(availableNow=True).start())
    C.run_available(q)
    return store.read().select(*MANIFEST_COLUMNS)


def run_line_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Route rejected lines to a quarantine table and clean observations onward.

    Both outputs of a batch are written under its batch id, so each line lands
    exactly once in one of them, whatever the restarts.
    """
    lines = C.stream_table(spark, source, "landed_lines", max_files_per_trigger)
    root = out.rstrip("/")

    def route(df: DataFrame, bid: int) -> None:
        tagged = df.select("source_path", "value", SE.quarantine_reason("value").alias("reason")).cache()
        C.append_batch(tagged.where(F.col("reason").isNotNull())
                       .select("source_path", F.col("value").alias("line"), "reason"),
                       f"{root}/quarantine", bid)
        clean = SE.parse_time_series(tagged.where(F.col("reason").isNull()), keep=["source_path"])
        C.append_batch(clean, f"{root}/observations", bid)
        tagged.unpersist()

    q = (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
         .trigger(availableNow=True).start())
    C.run_available(q)
    return C.read_appended(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def run_land_files(spark: SparkSession, source: str, out: str, checkpoint: str,
                   layout: Layout = DEFAULT_LAYOUT, env: str = "dev",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Land fetched payloads as they arrive, latest successful fetch per file.

    Each batch appends its own winners (with their fetch time) and the manifest
    puts for objects it landed or replaced; the landed view keeps, per
    (dataset, day, file), the candidate with the greatest fetch time, so an
    older fetch arriving late never replaces a newer one.
    """
    fetched = C.stream_table(spark, source, "fetched_files", max_files_per_trigger)
    root = out.rstrip("/")

    def land(df: DataFrame, bid: int) -> None:
        ok = (L.classify_fetches(df.drop("content"), layout)
              .where((F.col("http_status") == 200) & F.col("dataset").isNotNull()))
        keys = ["dataset", "ingest_date", "file_name"]
        won = (ok.groupBy(*keys).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_w"))
               .select(*keys, "_w.fetched_at", "_w.fetch_id")
               .join(L.payloads(df, [layout.series_url, layout.population_url]), "fetch_id"))
        batch = won.select(*keys, L.landing_key(*keys).alias("key"), "content", "fetched_at", "fetch_id")
        # Only the (dataset, day) partitions this batch touches are read back.
        days = [(r["dataset"], r["ingest_date"]) for r in batch.select("dataset", "ingest_date").distinct().collect()]
        touched = F.lit(False)
        for ds, day in days:
            touched = touched | ((F.col("dataset") == ds) & (F.col("ingest_date") == F.lit(day)))
        before = landed_view(C.read_appended(spark, f"{root}/candidates", CANDIDATE_SCHEMA, before=bid).where(touched))
        newer = (batch.alias("b").join(before.alias("a"), keys, "left")
                 .where(F.col("a.fetched_at").isNull()
                        | (F.struct("b.fetched_at", "b.fetch_id") > F.struct("a.fetched_at", "a.fetch_id")))
                 .select(*[F.col(f"b.{c}") for c in ["dataset", "key"]]))
        (batch.write.mode("overwrite").partitionBy("dataset", "ingest_date")
         .parquet(f"{root}/candidates/batch={bid}"))
        C.append_batch(manifest_records(newer, _batch_clock(df), env, layout), f"{root}/puts", bid)

    q = (fetched.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
         .trigger(availableNow=True).start())
    C.run_available(q)
    return landed_view(C.read_appended(spark, f"{root}/candidates", CANDIDATE_SCHEMA)).select(
        *L.LANDED_COLUMNS)


def _batch_clock(df: DataFrame):
    """The put time of a batch: the latest fetch time it carries (deterministic on replay)."""
    return df.agg(F.max("fetched_at").alias("t")).first()["t"]


def landed_view(candidates: DataFrame) -> DataFrame:
    """Per (dataset, day, file), the candidate with the greatest (fetched_at, fetch_id)."""
    keys = ["dataset", "ingest_date", "file_name"]
    won = candidates.groupBy(*keys).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_w")) \
                    .select(*keys, F.col("_w.fetch_id").alias("fetch_id"))
    return won.join(candidates.drop(*keys), "fetch_id")


OVERDUE_SCHEMA = "dataset string, ingest_date date, n_objects bigint"
OPEN_DAYS_SCHEMA = "dataset string, ingest_date date, n_objects bigint, arrived boolean"


def run_overdue_snapshots(spark: SparkSession, source: str, out: str, checkpoint: str, first_day: dt.date,
                          layout: Layout = DEFAULT_LAYOUT, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report each dataset-day whose data file had not landed with content when the day closed.

    Objects arrive in order of their days, so a UTC day closes when an object of a
    later one arrives; days without any object close too.  Between batches only the
    counts of days still open are kept, with the date up to which days are closed.
    """
    objects = C.stream_table(spark, source, "landing_objects", max_files_per_trigger)
    root = out.rstrip("/")
    datasets = spark.createDataFrame([(name, f"{layout.dataset_uri(name)}ingest_dt=", layout.required_file(name))
                                      for name in layout.datasets], "dataset string, folder string, file string")

    def close_days(batch: DataFrame, bid: int) -> None:
        closed = C.read_latest(spark, f"{root}/closed", "day date", before=bid).first()
        closed = closed.day if closed else first_day - dt.timedelta(days=1)
        last = batch.agg(F.max(P.utc_date("last_modified")).alias("day")).first().day
        until = max(closed, last - dt.timedelta(days=1)) if last else closed
        below = F.expr("substr(object_path, length(folder) + 1)")
        landed = (batch.join(F.broadcast(datasets), F.expr("startswith(object_path, folder) AND NOT endswith(object_path, '/')"))
                  .where(below.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}/"))
                  .select("dataset", F.try_to_date(F.substring(below, 1, 10), "yyyy/MM/dd").alias("ingest_date"),
                          P.utc_date("last_modified").alias("landed"),
                          ((F.substring(below, 12, 1 << 20) == F.col("file")) & (F.col("size_bytes") > 0)).alias("arrived"))
                  .where((F.col("landed") <= F.col("ingest_date")) & (F.col("ingest_date") > F.lit(closed)))
                  .groupBy("dataset", "ingest_date").agg(F.count(F.lit(1)).alias("n_objects"), F.max("arrived").alias("arrived")))
        days = (landed.unionByName(C.read_latest(spark, f"{root}/open", OPEN_DAYS_SCHEMA, before=bid))
                .groupBy("dataset", "ingest_date").agg(F.sum("n_objects").alias("n_objects"), F.max("arrived").alias("arrived")).cache())
        owed = spark.createDataFrame([(name, closed + dt.timedelta(days=after)) for name in layout.datasets
                                      for after in range(1, (until - closed).days + 1)], "dataset string, ingest_date date")
        overdue = (owed.join(days, ["dataset", "ingest_date"], "left").where(~F.coalesce("arrived", F.lit(False)))
                   .select("dataset", "ingest_date", F.coalesce("n_objects", F.lit(0)).alias("n_objects")))
        C.append_batch(overdue, f"{root}/overdue", bid)
        C.publish_version(days.where(F.col("ingest_date") > F.lit(until)), f"{root}/open", bid)
        C.publish_version(spark.createDataFrame([(until,)], "day date"), f"{root}/closed", bid)
        days.unpersist()

    q = (objects.writeStream.option("checkpointLocation", checkpoint).foreachBatch(close_days)
         .trigger(availableNow=True).start())
    C.run_available(q)
    return C.read_appended(spark, f"{root}/overdue", OVERDUE_SCHEMA)
