"""Paths of fetches around midnight, receipts and the preview, on rows made up for these tests."""

import datetime as dt

from periodica.layout import DEFAULT_LAYOUT as LAYOUT
from periodica.operators.landing import format_partition_path
from periodica.operators.reports import preview
from periodica.operators.snapshots import ingest_receipt


def test_paths_of_fetches_around_midnight(spark):
    def at(*time):
        return dt.datetime(2026, *time, tzinfo=dt.timezone.utc)

    zone = dt.timezone(dt.timedelta(hours=-5))
    rows = [(1, LAYOUT.series_url + "pr.txt", at(2, 28, 23, 59, 59, 999999), 200, b""), (2, LAYOUT.series_url + "pr.txt?x=/y", at(3, 1), 404, None),
            (3, LAYOUT.population_url + "?drilldowns=Nation", dt.datetime(2026, 12, 31, 19, 0, 0, 500000, tzinfo=zone), None, None),
            (4, "https://elsewhere.example.org/pr.txt", at(3, 1, 0, 0, 1), 200, b"x")]
    fetched = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, http_status int, content binary")
    assert [tuple(row) for row in format_partition_path(fetched).orderBy("fetch_id").collect()] == [
        (1, dt.date(2026, 2, 28), "landing/labour/pr/ingest_dt=2026/02/28/", "landing/labour/pr/ingest_dt=2026/02/28/pr.txt",
         "analytics/reports/run_date=2026-02-28/", "2026-02-28T23:59:59.999999"),
        (2, dt.date(2026, 3, 1), "landing/labour/pr/ingest_dt=2026/03/01/", "landing/labour/pr/ingest_dt=2026/03/01/pr.txt",
         "analytics/reports/run_date=2026-03-01/", "2026-03-01T00:00:00"),
        (3, dt.date(2027, 1, 1), "landing/population/ingest_dt=2027/01/01/", "landing/population/ingest_dt=2027/01/01/population.json",
         "analytics/reports/run_date=2027-01-01/", "2027-01-01T00:00:00.500000"),
        (4, dt.date(2026, 3, 1), None, None, "analytics/reports/run_date=2026-03-01/", "2026-03-01T00:00:01")]


def test_receipts_list_each_days_keys_once(spark):
    keys = ["labour/pr/ingest_dt=2026/03/02/b", "labour/pr/ingest_dt=2026/03/02/a", "labour/pr/ingest_dt=2026/03/02/a",
            "population/ingest_dt=2026/03/02/population.json", "labour/pr/ingest_dt=2026/03/04/a", "labour/pr/ingest_dt=latest/a", "labour/pr/a"]
    time = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    objects = spark.createDataFrame([(f"{LAYOUT.root}landing/{key}", 1, time, "e") for key in keys],
                                    "object_path string, size_bytes bigint, last_modified timestamp, etag string")
    assert sorted((row.dataset, row.ingest_date.day, row.status, row.n_keys, row["keys"]) for row in ingest_receipt(objects).collect()) == [
        ("labour/pr", 2, "ok", 3, ["landing/" + keys[1], "landing/" + keys[0]]), ("labour/pr", 4, "ok", 1, ["landing/" + keys[4]]),
        ("population", 2, "ok", 1, ["landing/" + keys[3]])]


def test_preview_orders_nulls_first(spark):
    rows = [("B", "Q01", 1, 1.0), ("A", "Q01", 2000, 2.0), ("A", None, 2000, 9.0), ("A", "Q01", None, 5.0), (None, "Q09", 3000, 7.0),
            ("A", "Q01", 2000, None), ("A", "Q01", 1999, 3.0)]
    shown = preview(spark.createDataFrame(rows, "series_id string, period string, year int, value double"))
    assert [tuple(row) for row in shown.collect()] == [rows[4], rows[3], rows[6], rows[2], rows[5]]
