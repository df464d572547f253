"""Readers over a real landing folder of raw files, at any location Spark can read.

``landing_folder`` gives the newest snapshots of a folder in the same shape as
the landing-zone tables, so that every job on a landing zone runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators.snapshots import newest_snapshot
from periodica.sources.tables import LandingZone


def list_objects(spark: SparkSession, root: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The object listing of every file under ``root``, empty ones included; the etag is not known here.

    Paths are given as the landing zone names them (``layout.root`` and the key),
    whatever form the location has.  A folder that holds only ``part-`` files,
    as several tasks write a large file, is one object.  One small row per file passes the driver.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = fs.getFileStatus(path).getPath().toUri().getPath().rstrip("/") + "/"
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        file = files.next()
        folder, _, name = file.getPath().toUri().getPath().removeprefix(base).rpartition("/")
        found.append((folder, name, file.getLen(), file.getModificationTime()))
    # Names that start with _ or . are markers of the tasks that wrote the parts.
    mixed = {folder for folder, name, *_ in found if not name.startswith(("part-", "_", "."))} | {""}
    rows = [(layout.root + (folder if name.startswith("part-") and folder not in mixed else f"{folder}/{name}".lstrip("/")), *rest)
            for folder, name, *rest in found]
    listed = (spark.createDataFrame(rows, "object_path string, size_bytes bigint, modified bigint")
              .groupBy("object_path").agg(F.sum("size_bytes").alias("size_bytes"), F.max("modified").alias("modified")))
    return listed.select("object_path", "size_bytes", F.timestamp_millis("modified").alias("last_modified"),
                         F.lit(None).cast("string").alias("etag"))


def landing_folder(spark: SparkSession, root: str, layout: Layout = DEFAULT_LAYOUT) -> LandingZone:
    """The listing of a landing folder with the lines and the document of its newest snapshots.

    Fails when a dataset has no dated file, or its newest snapshot lacks the file that is read.
    """
    objects = list_objects(spark, root, layout)
    found = {}
    for dataset in layout.datasets:
        path = newest_snapshot(objects, dataset, layout).file(layout.required_file(dataset))
        if objects.where(F.col("object_path") == path).isEmpty():
            raise RuntimeError(f"the newest snapshot of {dataset} has no file {path}")
        found[dataset] = path
    def place(path: str) -> str:
        return f"{root.rstrip('/')}/{path.removeprefix(layout.root)}"

    series, population = found[layout.series_dataset], found[layout.population_dataset]
    lines = read_lines(spark, place(series)).withColumn("source_path", F.lit(series))
    documents = read_documents(spark, place(population)).withColumn("source_path", F.lit(population))
    return LandingZone(objects, lines, documents)


def read_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``(source_path, value)``: one row per line of each text file, split at LF only.

    Large files stay splittable: the text reader cuts them into byte ranges."""
    return (spark.read.text(paths, lineSep="\n")
            .select(F.input_file_name().alias("source_path"), F.col("value")))


def read_documents(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``(source_path, body)``: each file whole, as one string."""
    return (spark.read.text(paths, wholetext=True)
            .select(F.input_file_name().alias("source_path"), F.col("value").alias("body")))
