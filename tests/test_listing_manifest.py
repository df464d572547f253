"""Listing pages and the manifest."""

import datetime as dt

from periodica.operators import listing as LI
from periodica.operators import manifest as M

UTC = dt.timezone.utc


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_url string, fetched_at timestamp, http_status int, html string")


def test_extract_pattern_semantics(spark):
    t = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)
    pages = _pages(spark, [("https://h/pub/pr/?page=1", t, 200, "pr.a pr.a expr.b pr.txt. PR.c")])
    got = [(r.position, r.name) for r in LI.extract_listed_files(pages).orderBy("position").collect()]
    assert got == [(1, "pr.a"), (2, "pr.a"), (3, "pr.b"), (4, "pr.txt.")]
    distinct = [(r.name, r.rank) for r in LI.distinct_listed_files(pages).orderBy("rank").collect()]
    assert distinct == [("pr.a", 1), ("pr.b", 2), ("pr.txt.", 3)]
    urls = {r.name: r.url for r in LI.resolve_file_url(pages).collect()}
    assert urls["pr.a"] == "https://h/pub/pr/pr.a"


def test_failed_pages_are_ignored_for_names(spark):
    t = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)
    pages = _pages(spark, [("u/?page=1", t, 403, "pr.secret"), ("u/?page=1", t, 200, "pr.ok")])
    assert [r.name for r in LI.distinct_listed_files(pages).collect()] == ["pr.ok"]


def test_listing_changes(spark):
    d1 = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)
    d2 = dt.datetime(2026, 3, 4, 6, 0, tzinfo=UTC)
    pages = _pages(spark, [("u/", d1, 200, "pr.a pr.b"), ("u/", d2, 200, "pr.b pr.c")])
    got = sorted((r.fetch_date, r.name, r.change) for r in LI.listing_changes(pages).collect())
    assert got == [(d2.date(), "pr.a", "removed"), (d2.date(), "pr.c", "added")]


PUT = "source_path string, status string, notes string, env string, updated_at string"


def test_upsert_last_write_wins_and_is_idempotent(spark):
    puts = spark.createDataFrame([
        ("a", "SUCCESS", "n1", "dev", "2026-03-02T06:00:00"),
        ("a", "FAILED", "n2", "dev", "2026-03-02T07:00:00.5"),
        ("a", "FAILED", "n2", "dev", "2026-03-02T07:00:00.5"),
        ("b", "SUCCESS", "n1", "dev", "2026-03-01T06:00:00")], PUT)
    typed = M.typed_puts(puts)
    once = M.manifest_upsert(typed)
    twice = M.manifest_upsert(typed, once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    rows = {r.source_path: r for r in once.collect()}
    assert rows["a"].status == "FAILED" and rows["a"].notes == "n2"


def test_state_by_day_replays_puts(spark):
    puts = spark.createDataFrame([
        ("a", "SUCCESS", "x", "dev", "2026-03-01T06:00:00"),
        ("a", "SUCCESS", "y", "dev", "2026-03-03T06:00:00"),
        ("b", "SUCCESS", "z", "dev", "2026-03-02T06:00:00")], PUT)
    got = sorted((r.as_of_date.day, r.source_path, r.notes) for r in M.manifest_state_by_day(puts).collect())
    assert got == [(1, "a", "x"), (2, "a", "x"), (2, "b", "z"), (3, "a", "y"), (3, "b", "z")]


def test_history_and_orphans(spark):
    puts = spark.createDataFrame([
        ("a", "SUCCESS", "x", "dev", "2026-03-01T06:00:00"),
        ("a", "SUCCESS", "x", "dev", "2026-03-01T06:00:00"),
        ("a", "FAILED", "x", "dev", "2026-03-02T06:00:00"),
        ("gone", "SUCCESS", "x", "dev", "2026-03-02T06:00:00")], PUT)
    h = {r.source_path: r for r in M.manifest_history_by_path(puts).collect()}
    assert (h["a"].n_puts, h["a"].n_distinct_puts, h["a"].any_failed) == (3, 2, True)
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    objs = spark.createDataFrame([("a", 1, t, "e"), ("new", 1, t, "e"), ("dir/", 0, t, "e")],
                                 "object_path string, size_bytes bigint, last_modified timestamp, etag string")
    got = sorted((r.path, r.side) for r in M.manifest_orphans(objs, puts).collect())
    assert got == [("gone", "no_object"), ("new", "no_manifest")]


def test_manifest_coverage_by_day(spark):
    t = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)
    root = "s3://b/landing/labour/pr/ingest_dt=2026/03/02/"
    objs = spark.createDataFrame([(root + "a", 1, t, "e"), (root + "b", 1, t, "e"), (root + "c", 1, t, "e"),
                                  (root, 0, t, "e")],
                                 "object_path string, size_bytes bigint, last_modified timestamp, etag string")
    puts = spark.createDataFrame([
        (root + "a", "SUCCESS", "x", "dev", "2026-03-02T06:00:00"),
        (root + "b", "SUCCESS", "x", "dev", "2026-03-03T06:00:00"),
        (root + "c", "SUCCESS", "x", "dev", "2026-03-02T06:00:00"),
        (root + "c", "FAILED", "x", "dev", "2026-03-02T07:00:00")], PUT)
    got = [tuple(r) for r in M.manifest_coverage_by_day(objs, puts).collect()]
    assert got == [("labour/pr", dt.date(2026, 3, 2), 3, 1, 2)]
