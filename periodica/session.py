"""Session settings the jobs rely on, and where they may write.

Jobs read time in UTC and run with ANSI SQL semantics (the Spark 4 default);
parsing stays lenient through ``try_cast`` and regex guards instead of turning
ANSI off.  Scratch output goes to the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temp folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Parsing lines is CPU-bound: let small inputs spread over all cores
    # rather than packing several files' row groups into one task.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}


def build_session(master: str | None = None, app_name: str = "periodica",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/periodica/{name}-{uuid.uuid4().hex[:12]}"
