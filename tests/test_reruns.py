"""Reruns and restarts: what is on disk afterwards, not only the returned rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from periodica.layout import DEFAULT_LAYOUT as LAYOUT
from periodica.operators import landing as L
from periodica.plans import daily as D
from periodica.plans import ingest as I
from periodica.sinks import tables as S
from periodica.sources.tables import LandingZone, read_table
from periodica.streaming import jobs as ST

DAY = dt.date(2026, 3, 12)
FIRST, SECOND = (dt.datetime(2026, 3, 12, hour, tzinfo=dt.timezone.utc) for hour in (6, 13))


def test_replayed_landing_batch_changes_nothing(spark, sf001, scratch):
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    before = sorted(ST.run_land_files(spark, sf001, out, checkpoint, LAYOUT).select("key", F.md5("content")).collect())
    puts = sorted(map(str, spark.read.parquet(f"{out}/puts").collect()))
    commits = sorted(name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (commits[-1], f".{commits[-1]}.crc"):  # as after a stop between the batch and its commit
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    after = sorted(ST.run_land_files(spark, sf001, out, checkpoint, LAYOUT).select("key", F.md5("content")).collect())
    assert before and after == before
    assert sorted(map(str, spark.read.parquet(f"{out}/puts").collect())) == puts


def test_series_rerun_without_payloads_empties_the_day(spark, sf001, scratch):
    targets = I.IngestTargets(f"{scratch}/landing", f"{scratch}/manifest")
    pages, fetched = read_table(spark, sf001, "listing_pages"), read_table(spark, sf001, "fetched_files")
    first = I.ingest_series_snapshot(spark, pages, fetched, targets, DAY, FIRST).first()
    population = I.ingest_population_snapshot(spark, fetched, targets, DAY, FIRST).first()
    second = I.ingest_series_snapshot(spark, pages, fetched.where("false"), targets, DAY, SECOND).first()
    assert first.uploaded_keys and second.uploaded_keys == []
    assert [row.key for row in S.read_landed(spark, targets.landing_root).collect()] == [population.s3_key]
    manifest = S.ManifestStore(spark, targets.manifest_root).read()
    assert {row.updated_at.replace(tzinfo=None) for row in manifest.collect()} == {FIRST.replace(tzinfo=None)}


def zone(spark, lines):
    """Made-up landing zone: two full snapshots, and lines under a partial date."""
    uri = LAYOUT.dataset_uri(LAYOUT.series_dataset)
    paths = {day: f"{uri}ingest_dt={day}/{LAYOUT.series_file}" for day in ("2026/03/02", "2026/03/03", "2026/03")}
    objects = spark.createDataFrame([(path,) for path in paths.values()], "object_path string")
    rows = [(paths["2026/03"], "STRAY\t2020\tQ01\t1.0")] + [(paths[day], line) for day, line in lines]
    return LandingZone(objects, spark.createDataFrame(rows, "source_path string, value string"), None)


def test_backfill_resumes_a_stopped_run_and_replaces_a_finished_one(spark, scratch):
    old = zone(spark, [("2026/03/02", "A\t2019\tQ01\t1.0"), ("2026/03/03", "A\t2020\tQ01\t2.0")])
    new = zone(spark, [("2026/03/02", "B\t2021\tQ01\t3.0")])

    def write(landed, **options):
        found = D.write_backfill(spark, landed, f"{scratch}/reports", days_per_batch=2, **options)
        return found and sorted((f"{row.run_date}", row.series_id, row.best_year) for row in found.collect())

    assert write(old, stop_after=1) is None
    # The first two days were written from the old lines and are not written again; the last has none left.
    assert write(new) == [("2026-03-02", "A", 2019)]
    assert write(new) == [("2026-03-02", "B", 2021)]
    assert write(old) == [("2026-03-02", "A", 2019), ("2026-03-03", "A", 2020)]


def test_content_scan_skips_failed_and_other_days(spark, sf001):
    plan = L.payloads(read_table(spark, sf001, "fetched_files"), [LAYOUT.series_url], DAY)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(http_status,200)" in plan[plan.index("PushedFilters"):]
    assert "StartsWith(url" in plan and "IsNotNull(fetched_at)" in plan


@pytest.mark.parametrize("text", ["2019 ", "2019\n", "2019\u0085"])
def test_a_number_ends_where_its_token_ends(spark, text):
    from periodica.functions.text import lenient_double, truncated_int
    row = spark.createDataFrame([(text,)], "t string").select(truncated_int(F.col("t")), lenient_double(F.col("t"))).first()
    assert tuple(row) == (None, None)


def test_repeated_keys_are_json(spark):
    from periodica.operators.population import parse_population, scan_json, validate_json
    body = '{"data":[{"Year":"2013","Population":1,"Population":2}],"source":[{"a":1,"a":2}]}'
    docs = spark.createDataFrame([("p", body), ("q", body + "]")], "source_path string, body string")
    assert [(row.source_path, row.is_valid) for row in validate_json(docs).collect()] == [("p", True), ("q", False)]
    assert [tuple(row) for row in parse_population(docs).collect()] == [("p", 2013, 2)]
    assert [row.data[0].Population for row in scan_json(docs).collect()] == ["2"]


def test_near_ties_do_not_depend_on_rounding(spark):
    from periodica.operators.reports import report_best_year
    rows = [("S", "Q01", 2019, 0.1), ("S", "Q02", 2019, 0.2), ("S", "Q01", 2020, 0.3), ("T", "Q01", 2020, 1e300)]
    best = report_best_year(spark.createDataFrame(rows, "series_id string, period string, year int, value double"))
    assert {row.series_id: row.best_year for row in best.collect()} == {"S": 2020, "T": 2020}


def test_utc_time_in_a_repeated_hour(spark):
    from periodica.functions.paths import iso_utc
    zone_before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp'2026-11-01 06:30:00.25 UTC' AS t").select(iso_utc("t").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone_before)
    assert row.t == "2026-11-01T06:30:00.250000"
