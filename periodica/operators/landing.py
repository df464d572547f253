"""Fetched payloads to landed objects.

A fetch is ``(fetch_id, url, fetched_at, http_status, content)``.  Successful
fetches map to a dataset by URL, to a snapshot day by the UTC fetch date and to
a file name; per (dataset, day, file) the latest fetch wins.  Winners are chosen
on the small columns first and joined back by ``fetch_id``, so payload bytes
cross the network once and a file fetched many times does not make a hot task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from periodica.functions import encoding as E
from periodica.functions import json as J
from periodica.functions import paths as P
from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators.joins import broadcast_if_bounded
from periodica.operators.listing import listed_names

LANDED_COLUMNS = ["dataset", "ingest_date", "file_name", "key", "content"]


def classify_fetches(fetched: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``dataset``, ``ingest_date`` and ``file_name``; unknown URLs get a null dataset."""
    url = F.col("url")
    dataset = (F.when(url.startswith(layout.series_url), F.lit(layout.series_dataset))
               .when(url.startswith(layout.population_url), F.lit(layout.population_dataset)))
    name = (F.when(dataset == layout.population_dataset, F.lit(layout.population_file))
            .otherwise(P.last_segment(F.regexp_replace(url, r"[?#].*$", ""))))
    return fetched.select("*", dataset.alias("dataset"), P.utc_date("fetched_at").alias("ingest_date"),
                          name.alias("file_name"))


def landing_key(dataset: Column | str, ingest_date: Column | str, file_name: Column | str) -> Column:
    """``landing/<dataset>/ingest_dt=YYYY/MM/DD/<file_name>``."""
    c = lambda x: F.col(x) if isinstance(x, str) else x
    return F.concat(F.lit("landing/"), c(dataset), F.lit("/ingest_dt="), P.day_path(c(ingest_date)),
                    F.lit("/"), c(file_name))


def payloads(fetched: DataFrame, url_prefixes: list[str], day: dt.date | None = None) -> DataFrame:
    """``(fetch_id, content)`` of successful fetches from these URLs (on ``day``).

    The conditions are on plain columns, so the scan skips other payloads' row
    groups and no failed or older payload is moved.
    """
    url = F.col("url")
    ok = fetched.where((F.col("http_status") == 200)
                       & reduce(Column.__or__, [url.startswith(prefix) for prefix in url_prefixes]))
    if day is not None:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        ok = ok.where((F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(start + dt.timedelta(days=1))))
    return ok.select("fetch_id", "content")


def latest_per_key(candidates: DataFrame, keys: list[str], contents: DataFrame) -> DataFrame:
    """Per ``keys`` the candidate with the greatest ``(fetched_at, fetch_id)``, with its
    content joined back from ``contents`` by ``fetch_id``."""
    winners = (candidates.groupBy(*keys)
               .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_w"))
               .select(*keys, F.col("_w.fetch_id").alias("fetch_id")))
    return broadcast_if_bounded(winners).join(contents, "fetch_id")


def land_files(fetched: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Landed objects ``(dataset, ingest_date, file_name, key, content)`` of a fetch batch."""
    ok = (classify_fetches(fetched.drop("content"), layout)
          .where((F.col("http_status") == 200) & F.col("dataset").isNotNull()))
    keys = ["dataset", "ingest_date", "file_name"]
    won = latest_per_key(ok, keys, payloads(fetched, [layout.series_url, layout.population_url]))
    return won.select(*keys, landing_key("dataset", "ingest_date", "file_name").alias("key"), "content")


def series_payloads(pages: DataFrame, fetched: DataFrame, day: dt.date,
                    layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Series files to land for ``day``: listed that day, fetched OK that day, latest per URL."""
    names = listed_names(pages, layout.listing_pattern, day).select("name").distinct()
    ok = (classify_fetches(fetched.drop("content"), layout)
          .where((F.col("http_status") == 200) & (F.col("dataset") == layout.series_dataset)
                 & (F.col("ingest_date") == F.lit(day))))
    listed = ok.join(names, ok.file_name == names.name, "left_semi")
    won = latest_per_key(listed, ["url", "dataset", "ingest_date", "file_name"],
                         payloads(fetched, [layout.series_url], day))
    return won.select("dataset", "ingest_date", "file_name",
                      landing_key("dataset", "ingest_date", "file_name").alias("key"), "content")


def population_payloads(fetched: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                        day: dt.date | None = None, strict: bool = True) -> DataFrame:
    """Population bodies to land, latest OK fetch per UTC day, as one-line JSON.

    The body is decoded as UTF-8 (invalid sequences become U+FFFD) and must be
    exactly one JSON value; with ``strict`` any chosen body that is not fails the
    run when the result is computed, before anything is written.
    Columns: ``(dataset, ingest_date, file_name, key, body, content)``.
    """
    ok = (classify_fetches(fetched.drop("content"), layout)
          .where((F.col("http_status") == 200) & (F.col("dataset") == layout.population_dataset)))
    if day is not None:
        ok = ok.where(F.col("ingest_date") == F.lit(day))
    won = latest_per_key(ok, ["dataset", "ingest_date", "file_name"], payloads(fetched, [layout.population_url], day))
    text = E.decode_utf8("content")
    what = F.concat(F.lit("population fetch of "), F.col("ingest_date").cast("string"))
    body = J.strict_one_line_json(text, what) if strict else J.one_line_json(text)
    return won.select("dataset", "ingest_date", "file_name",
                      landing_key("dataset", "ingest_date", "file_name").alias("key"),
                      body.alias("body")).withColumn("content", F.encode("body", "UTF-8"))


def landed_zone_rows(landed: DataFrame, landed_at: dt.datetime, layout: Layout = DEFAULT_LAYOUT):
    """The landing-zone view of landed objects: listing rows, series lines, documents.

    Lines are the UTF-8 text split at line feeds (a final empty piece after a
    trailing line feed is no line).  A payload is cut into lines in one task; the
    lines are then dealt out evenly, so that many tasks parse them.
    """
    path = F.concat(F.lit(layout.root), F.col("key"))
    objects = landed.select(path.alias("object_path"),
                            F.octet_length("content").cast("bigint").alias("size_bytes"),
                            F.lit(landed_at).cast("timestamp").alias("last_modified"),
                            F.md5("content").alias("etag"))
    series = landed.where(F.col("dataset") == layout.series_dataset)
    lines = series.select(path.alias("source_path"),
                          F.explode(E.split_lines(E.decode_utf8("content"))).alias("value")).hint("rebalance")
    docs = (landed.where(F.col("dataset") == layout.population_dataset)
            .select(path.alias("source_path"), E.decode_utf8("content").alias("body")))
    return objects, lines, docs


def format_partition_path(fetched: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per fetch: UTC ingest date, snapshot prefix, object key, report prefix, ISO time."""
    c = classify_fetches(fetched.drop("content"), layout)
    prefix = F.when(F.col("dataset").isNotNull(),
                    F.concat(F.lit("landing/"), F.col("dataset"), F.lit("/ingest_dt="),
                             P.day_path(F.col("ingest_date")), F.lit("/")))
    report = F.concat(F.lit(layout.reports_prefix), F.lit("run_date="),
                      F.date_format("ingest_date", "yyyy-MM-dd"), F.lit("/"))
    return c.select("fetch_id", "ingest_date", prefix.alias("ingest_prefix"),
                    F.concat(prefix, F.col("file_name")).alias("object_key"),
                    report.alias("report_prefix"), P.iso_utc("fetched_at").alias("fetched_iso"))


def decode_payloads(fetched: DataFrame) -> DataFrame:
    """``(fetch_id, text)``: payload bytes decoded as UTF-8 with replacement."""
    return fetched.select("fetch_id", E.decode_utf8("content").alias("text"))
