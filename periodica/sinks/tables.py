"""Writers for processed tables, reports, landed objects and the manifest.

Each writer states its overwrite scope:

* processed tables -- the whole table is replaced (static overwrite);
* reports -- one ``run_date=YYYY-MM-DD/<name>.csv`` folder is replaced, other
  run dates stay;
* landed objects -- exactly the (dataset, ingest_date) partitions in the batch
  are replaced (dynamic overwrite), or one named day, even by nothing;
* manifest -- each merge writes the buckets it changes as a new version, since
  Spark cannot overwrite a path it is reading.

Spark's commit protocol writes into a staging area and publishes on job
commit, so a run that stops part-way leaves nothing readers see (they skip
``_``-prefixed folders); rerunning the same write replaces it.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodica.functions.numbered import newest
from periodica.operators.manifest import MANIFEST_COLUMNS, manifest_upsert

# Lines end with a line feed only, so a carriage return within a text is no line end.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
# Nulls are written as nothing and empty texts as "".  Both stay apart if null reads as a character no text holds.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\uffff", "emptyValue": ""}
TIME_SERIES_SCHEMA = "series_id string, period string, year int, value double"
POPULATION_SCHEMA = "year int, population bigint"
BEST_YEAR_SCHEMA = "series_id string, best_year int, summed_value_for_best_year double"
LABELLED_SCHEMA = ("series_id string, series_title string, best_year int, summed_value_for_best_year double, "
                   "in_data boolean")
INDUSTRY_SCHEMA = ("measure string, unit string, industry string, year int, is_total boolean, n_series bigint, "
                   "mean_value double")
JOINED_SCHEMA = "series_id string, period string, year int, value double, population bigint"
LANDED_SCHEMA = "file_name string, key string, content binary, dataset string, ingest_date date"


def write_by_year(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` partitioned by ``year``.

    Rebalancing on ``year`` first gives each year folder a few well-sized files
    instead of one file per (task, year); AQE splits a year that is too big.
    Null years land in the default partition and read back as null.
    """
    (df.hint("rebalance", "year").write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy("year").parquet(path))


def read_by_year(spark: SparkSession, path: str, schema: str = TIME_SERIES_SCHEMA) -> DataFrame:
    """Read a year-partitioned table; ``year`` comes from the directory names.

    Declaring the schema pins ``year`` as int (partition discovery would infer
    it) and keeps the declared column order.
    """
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.schema(schema).parquet(path).select(*cols)


def report_dir(reports_root: str, run_date: dt.date, name: str) -> str:
    return f"{reports_root.rstrip('/')}/run_date={run_date:%Y-%m-%d}/{name}.csv"


def write_csv_report(df: DataFrame, reports_root: str, run_date: dt.date, name: str,
                     single_part: bool = False) -> str:
    """Write ``df`` as CSV with a header under ``run_date=YYYY-MM-DD/<name>.csv/``.

    Only that folder is replaced.  Parts are written in parallel unless
    ``single_part`` is asked for (one task then writes the whole report).
    Nulls are written as empty fields; texts come back as they are if they hold no line feed.
    """
    out = report_dir(reports_root, run_date, name)
    data = df.repartition(1) if single_part else df
    data.write.mode("overwrite").options(**CSV_OPTIONS).csv(out)
    return out


def read_csv_report(spark: SparkSession, reports_root: str, run_date: dt.date, name: str,
                    schema: str) -> DataFrame:
    """Every CSV part of one report of one run date; markers are skipped."""
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
            .csv(report_dir(reports_root, run_date, name)))


def read_all_reports(spark: SparkSession, reports_root: str, name: str, schema: str) -> DataFrame:
    """Every run date's report, with ``run_date`` recovered from the folder names."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return (spark.read.schema(f"{schema}, run_date date").options(**CSV_READ_OPTIONS)
            .option("basePath", reports_root.rstrip("/"))
            .csv(f"{reports_root.rstrip('/')}/run_date=*/{name}.csv")
            .select("run_date", *cols))


def write_landed(landed: DataFrame, landing_root: str) -> None:
    """Store landed objects partitioned by dataset and day.

    Dynamic overwrite replaces exactly the (dataset, ingest_date) pairs present
    in the batch; other days and datasets are untouched.
    """
    (landed.select("file_name", "key", "content", "dataset", "ingest_date")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("dataset", "ingest_date").parquet(landing_root))


def replace_landed_day(landed: DataFrame, landing_root: str, dataset: str, day: dt.date) -> None:
    """Make one dataset's day hold exactly the given objects, also when there are none."""
    escape = landed.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    (landed.select("file_name", "key", "content").write.mode("overwrite")
     .parquet(f"{landing_root.rstrip('/')}/dataset={escape(dataset)}/ingest_date={day:%Y-%m-%d}"))


def read_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    return (spark.read.schema(LANDED_SCHEMA).parquet(landing_root)
            .select("dataset", "ingest_date", "file_name", "key", "content"))


class ManifestStore:
    """The current manifest, kept in numbered versions that hold only the buckets they change.

    Rows are bucketed by the folder of their path, so the puts of one snapshot
    day touch a few buckets.  ``merge`` reads those, applies last-write-wins with
    the new puts and writes them whole to ``v=<n>/bucket=<b>``.  The small file
    ``index/<n>`` then names, for every bucket, the version with its current rows,
    and publishes the version: a stop before that changes nothing.  A merge thus
    reads one index and the buckets it touches, however many merges came before.
    Merging the same puts twice yields the same rows.  One job writes at a time.
    """

    SCHEMA = "source_path string, status string, notes string, env string, updated_at timestamp"
    BUCKETS = 1024

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def current_version(self) -> int | None:
        return newest(lambda version: self.fs.exists(self.path(f"{self.root}/index/{version}")))

    def index(self, version: int | None) -> dict[int, int]:
        """Which version holds each bucket's rows, as of the given one."""
        if version is None:
            return {}
        stream = self.fs.open(self.path(f"{self.root}/index/{version}"))
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return {int(bucket): at for bucket, at in json.loads(text).items()}

    def _publish(self, version: int, index: dict[int, int]) -> None:
        draft, final = (self.path(f"{self.root}/index/{name}") for name in (f"_{version}", version))
        stream = self.fs.create(draft, True)
        stream.write(bytearray(json.dumps(index).encode()))
        stream.close()
        if not self.fs.rename(draft, final):
            raise RuntimeError(f"version {version} of the manifest exists already: another job wrote it")

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of these."""
        return self._read(self.index(self.current_version()), buckets)

    def _read(self, index: dict[int, int], buckets: set[int] | None = None) -> DataFrame:
        paths = [f"{self.root}/v={version}/bucket={bucket}" for bucket, version in sorted(index.items())
                 if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(*paths)

    def merge(self, puts: DataFrame) -> int:
        """Apply ``puts`` (typed: ``updated_at`` a timestamp) and publish a new version."""
        folder = F.regexp_replace("source_path", r"[^/]*$", "")
        bucket = F.pmod(F.xxhash64(folder), F.lit(self.BUCKETS)).cast("int")
        touched = {row.bucket for row in puts.select(bucket.alias("bucket")).distinct().collect()}
        before = self.current_version()
        index, version = self.index(before), 0 if before is None else before + 1
        merged = manifest_upsert(puts.select(*MANIFEST_COLUMNS), self._read(index, touched)).withColumn("bucket", bucket)
        merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/v={version}")
        self._publish(version, index | dict.fromkeys(touched, version))
        return version


class ProgressLog:
    """Which steps of a repeated job are done, kept as empty marker files.

    Each run has a folder; a run without its ``finished`` marker was stopped and
    is continued, otherwise a new one begins.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.root, self.run = root, ""

    def _names(self, folder: str) -> set[str]:
        path = self.path(folder)
        return {status.getPath().getName() for status in self.fs.listStatus(path)} if self.fs.exists(path) else set()

    def open_run(self) -> set[str]:
        """Continue the stopped run, or begin one; returns the steps it has done."""
        runs = self._names(self.root)
        self.run = f"{self.root}/run={max(len(runs) - 1, 0):06d}"
        done = self._names(self.run)
        if "finished" in done:
            self.run, done = f"{self.root}/run={len(runs):06d}", set()
        self.fs.mkdirs(self.path(self.run))
        return done

    def add(self, steps: list[str]) -> None:
        """Mark steps of the open run as done."""
        for step in steps:
            self.fs.create(self.path(f"{self.run}/{step}"), True).close()

    def close_run(self) -> None:
        """Mark the open run as finished."""
        self.add(["finished"])
