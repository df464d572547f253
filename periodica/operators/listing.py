"""Directory listing pages: file names, download URLs and what happened to them.

Listing HTML is treated as plain text and scanned with a case-sensitive,
unanchored file-name pattern; tags and entities are not interpreted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from periodica.functions import paths as P
from periodica.layout import DEFAULT_LAYOUT, Layout


def extract_listed_files(pages: DataFrame, pattern: str = DEFAULT_LAYOUT.listing_pattern) -> DataFrame:
    """Every match in each page, left to right, repeats kept, with its 1-based position."""
    matches = F.regexp_extract_all(F.col("html"), F.lit(pattern), 0)
    return (pages.select("page_url", "fetched_at", F.posexplode(matches).alias("pos", "name"))
            .select("page_url", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
                    "name"))


def listed_names(pages: DataFrame, pattern: str = DEFAULT_LAYOUT.listing_pattern,
                 day: dt.date | None = None) -> DataFrame:
    """Distinct ``(fetch_date, name, page_url)`` from successful pages, optionally of one day."""
    ok = pages.where(F.col("http_status") == 200).withColumn("fetch_date", P.utc_date("fetched_at"))
    if day is not None:
        ok = ok.where(F.col("fetch_date") == F.lit(day))
    names = F.explode(F.regexp_extract_all(F.col("html"), F.lit(pattern), 0))
    return ok.select("fetch_date", "page_url", names.alias("name"))


def distinct_listed_files(pages: DataFrame, pattern: str = DEFAULT_LAYOUT.listing_pattern) -> DataFrame:
    """Per listing day, the distinct names in ascending binary order, ranked 1, 2, ...

    Names are dealt out in ranges and ranked inside each; the sizes of a day's
    earlier ranges give the offset, so a day's names need not fit in one task.
    """
    names = (listed_names(pages, pattern).select("fetch_date", "name").distinct()
             .repartitionByRange("fetch_date", "name").withColumn("part", F.spark_partition_id()).checkpoint())
    sizes = names.groupBy("fetch_date", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("fetch_date").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("fetch_date", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("fetch_date", "part").orderBy("name"))
    return (names.withColumn("within", within).join(offsets, ["fetch_date", "part"])
            .select("fetch_date", "name", (F.col("offset") + F.col("within")).cast("int").alias("rank")))


def resolve_file_url(pages: DataFrame, pattern: str = DEFAULT_LAYOUT.listing_pattern) -> DataFrame:
    """Per (fetch_date, name), the listing directory URL followed by the name."""
    names = listed_names(pages, pattern)
    per_name = names.groupBy("fetch_date", "name").agg(F.min("page_url").alias("page_url"))
    return per_name.select("fetch_date", "name", P.resolve_url("page_url", "name").alias("url"))


def fetch_outcomes(pages: DataFrame, fetched: DataFrame, day: dt.date,
                   pattern: str = DEFAULT_LAYOUT.listing_pattern) -> DataFrame:
    """Per listed name of ``day``: fetches of its URL that day and their outcome."""
    listed = resolve_file_url(pages.where(P.utc_date("fetched_at") == F.lit(day)), pattern)
    fetches = (fetched.where(P.utc_date("fetched_at") == F.lit(day))
               .groupBy("url")
               .agg(F.count(F.lit(1)).alias("n_fetches"),
                    F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
                    F.max(F.col("http_status") == 200).alias("any_ok")))
    j = listed.join(fetches, "url", "left")
    n = F.coalesce(F.col("n_fetches"), F.lit(0)).cast("bigint")
    outcome = (F.when(F.coalesce(F.col("any_ok"), F.lit(False)), F.lit("ok"))
               .when(n == 0, F.lit("not_fetched"))
               .when(F.col("last_status").isNull(), F.lit("timeout"))
               .otherwise(F.lit("failed")))
    return j.select("name", "url", n.alias("n_fetches"), F.col("last_status").cast("int"),
                    outcome.alias("outcome"))


def listing_changes(pages: DataFrame, pattern: str = DEFAULT_LAYOUT.listing_pattern) -> DataFrame:
    """Names added or removed between each listing day and the previous day with names."""
    names = listed_names(pages, pattern).select("fetch_date", "name").distinct()
    days = names.select("fetch_date").distinct()
    prev = F.lag("fetch_date").over(Window.orderBy("fetch_date"))
    # One row per listing day: the day list is small (days, not rows).
    pairs = days.select(F.col("fetch_date").alias("d"), prev.alias("p")).where(F.col("p").isNotNull())
    cur = names.join(pairs, names.fetch_date == pairs.d).select("d", "p", "name")
    before = names.join(pairs, names.fetch_date == pairs.p).select("d", "p", "name")
    added = cur.join(before, ["d", "p", "name"], "left_anti").select("d", "name", F.lit("added").alias("change"))
    removed = before.join(cur, ["d", "p", "name"], "left_anti").select("d", "name", F.lit("removed").alias("change"))
    return added.unionByName(removed).withColumnRenamed("d", "fetch_date")


def snapshot_completeness(pages: DataFrame, objects: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per series snapshot day: files the listing named versus files landed with content."""
    listed = (listed_names(pages, layout.listing_pattern)
              .select(F.col("fetch_date").alias("ingest_date"), "name").distinct()
              .withColumn("listed", F.lit(True)))
    uri = layout.dataset_uri(layout.series_dataset)
    exact_day = "^" + uri.replace(".", r"\.") + r"ingest_dt=[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+$"
    landed = (objects.where((F.col("size_bytes") > 0) & F.col("object_path").rlike(exact_day))
              .select(P.ingest_date("object_path").alias("ingest_date"),
                      P.last_segment("object_path").alias("name"))
              .distinct().withColumn("landed", F.lit(True)))
    both = listed.join(landed, ["ingest_date", "name"], "full")
    is_l = F.coalesce(F.col("listed"), F.lit(False))
    is_d = F.coalesce(F.col("landed"), F.lit(False))
    return (both.groupBy("ingest_date")
            .agg(F.count_if(is_l).alias("n_listed"),
                 F.count_if(is_d).alias("n_landed"),
                 F.count_if(is_l & ~is_d).alias("n_missing"),
                 F.count_if(is_d & ~is_l).alias("n_unlisted"),
                 F.array_sort(F.collect_list(F.when(is_l & ~is_d, F.col("name")))).alias("missing"))
            .select("ingest_date", "n_listed", "n_landed", "n_missing", "n_unlisted", "missing"))
