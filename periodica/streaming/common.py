"""Shared pieces of the streaming jobs: sources, versioned outputs, running to completion.

Sources are file streams over a folder of Parquet files (new files are new
data).  Outputs follow exactly-once patterns keyed by the micro-batch id:

* **batch-keyed append** -- each batch writes ``batch=<batch_id>``; a replay
  overwrites its own folder, so rows are appended exactly once.  Update-mode
  aggregations use it as a change log: readers keep each group's row from
  the latest batch that changed it;
* **versioned result** -- a small result (a report, or a complete-mode
  aggregation with few groups) is published whole per batch to
  ``v=<batch_id>``; a replayed batch rewrites the same folder, and readers
  take the highest version with ``_SUCCESS``.

Progress (source offsets and aggregation state) lives in the checkpoint
location, so a restart neither loses nor double-counts input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from periodica.functions.numbered import newest
from periodica.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of a landing-zone table: ``<folder>/<name>*.parquet`` files."""
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing failures."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest complete version under ``root``, or the one just before a batch; every batch publishes one."""
    fs, jvm = _fs(spark, root)

    def complete(version: int) -> bool:
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/v={version}/_SUCCESS"))

    if before is not None:
        return before - 1 if before and complete(before - 1) else None
    return newest(complete)


def publish_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={batch_id}")


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    v = latest_version(spark, root, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/v={v}")


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_appended(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Every appended batch, or those older than ``before``; an empty result before the first batch.

    A batch that is replayed after a stop must not read what it wrote itself.
    """
    fs, jvm = _fs(spark, root)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(root)):
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(f"{schema}, batch bigint").parquet(root)
    return (batches if before is None else batches.where(F.col("batch") < before)).select(*cols)
