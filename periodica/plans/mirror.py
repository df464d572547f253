"""A mirror of the source: one current copy of every file it lists.

The mirror is a table of file names and where each one's current copy lies.  A
sync writes only the payloads whose lines differ from the copy at hand; unchanged
files stay where they are, and files that the source no longer lists leave the
table.  Publishing the table's next version is the last step, so a stop before it
changes nothing and a rerun writes the same files again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodica.functions import encoding as E
from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators import landing as L
from periodica.operators.listing import listed_names
from periodica.operators.reconcile import dated_files
from periodica.operators.series import tag_files

CHANGES = "file_name string, change string, copy_date date, n_added bigint, n_removed bigint"


def latest_copies(lines: DataFrame, before: dt.date, layout: Layout = DEFAULT_LAYOUT) -> dict[str, tuple[str, dt.date]]:
    """Per file name, the path and date of its newest landed copy before a day; one small entry per name."""
    files = dated_files(lines, "[^/]+", layout)  # by date
    return {name: (path, date) for path, date, name in files if date < before}


def line_differences(payloads: DataFrame, copies: DataFrame) -> DataFrame:
    """``(file_name, n_added, n_removed)``: lines that only the payload or only the copy has, repeats counted.

    Both sides are ``(file_name, value)``, one row per line.  Equal lines are counted before they are
    shuffled, and each file's lines are spread over many tasks.
    """
    both = payloads.select("file_name", "value", F.lit(1).alias("n")).union(copies.select("file_name", "value", F.lit(-1)))
    return (both.groupBy("file_name", "value").agg(F.sum("n").alias("more")).groupBy("file_name")
            .agg(F.sum(F.greatest("more", F.lit(0))).alias("n_added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("n_removed")))


def sync_source_mirror(spark: SparkSession, pages: DataFrame, fetched: DataFrame, lines: DataFrame, root: str, day: dt.date,
                       layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Bring the mirror below ``root`` up to a day's listing and payloads; return what changed (``CHANGES``).

    ``lines`` are the landed lines of all files, which hold the copies at hand.  A listed file without a
    payload keeps its copy.  A day whose listing names no file fails the run.
    """
    listed = {row.name for row in listed_names(pages, layout.listing_pattern, day).select("name").distinct().collect()}
    if not listed:
        raise RuntimeError(f"the listing of {day} names no file")
    batch = L.series_payloads(pages, fetched, day, layout).select("file_name", "content")
    copies = latest_copies(lines, day, layout)
    fetched_names = {row.file_name for row in batch.select("file_name").distinct().collect()}
    compared = [(path, name) for name, (path, _) in copies.items() if name in fetched_names or name not in listed]
    differences = line_differences(batch.select("file_name", F.explode(E.split_lines(E.decode_utf8("content"))).alias("value")),
                                   tag_files(lines, compared, "source_path string, file_name string"))
    names = spark.createDataFrame([(name, name in listed, name in copies, copies[name][1] if name in copies else None)
                                   for name in sorted(fetched_names | {name for _, name in compared})],
                                  "file_name string, listed boolean, copied boolean, copy_date date")
    n_added, n_removed = (F.coalesce(name, F.lit(0)) for name in ("n_added", "n_removed"))
    change = (F.when(~F.col("listed"), "removed").when(~F.col("copied"), "new")
              .when(n_added + n_removed > 0, "changed").otherwise("unchanged"))
    report = names.join(differences, "file_name", "left").select(
        "file_name", change.alias("change"), "copy_date", n_added.alias("n_added"), n_removed.alias("n_removed"))
    run = f"{root.rstrip('/')}/day={day:%Y-%m-%d}"
    report.write.mode("overwrite").parquet(f"{run}/changes")
    report = spark.read.schema(CHANGES).parquet(f"{run}/changes")

    written = report.where(F.col("change").isin("new", "changed")).select("file_name")
    batch.join(F.broadcast(written), "file_name").write.mode("overwrite").parquet(f"{run}/files")
    # One small row per file name.
    changes = {row.file_name: row.change for row in report.collect()}
    current = [(name, f"{run}/files" if changes.get(name) in ("new", "changed") else copies[name][0])
               for name in sorted(set(copies) | set(changes)) if changes.get(name) != "removed"]
    spark.createDataFrame(current, "file_name string, location string").write.mode("overwrite").parquet(f"{run}/current")
    return report
