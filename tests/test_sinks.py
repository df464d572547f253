"""Round trips and overwrite scopes of the writers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from periodica.functions.numbered import newest
from periodica.operators.manifest import typed_puts
from periodica.sinks import tables as S

OBS = "series_id string, period string, year int, value double"


def test_by_year_round_trip_replaces_whole_table(spark, scratch):
    first = spark.createDataFrame([("A", "Q01", 1999, 1.0), ("A", "Q01", 2000, 2.0)], OBS)
    second = spark.createDataFrame([("B", "Q01", 2000, 3.0), ("B", "Q02", None, None)], OBS)
    path = f"{scratch}/ts"
    S.write_by_year(first, path)
    S.write_by_year(second, path)
    back = S.read_by_year(spark, path)
    assert back.columns == ["series_id", "period", "year", "value"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)


def test_csv_report_replaces_only_its_run_date(spark, scratch):
    schema = "series_id string, best_year int, summed_value_for_best_year double"
    a = spark.createDataFrame([("A", 2000, 1.5), ("N", None, None)], schema)
    b = spark.createDataFrame([("B", 2001, 2.5)], schema)
    S.write_csv_report(a, scratch, dt.date(2026, 3, 11), "r")
    S.write_csv_report(a, scratch, dt.date(2026, 3, 12), "r")
    S.write_csv_report(b, scratch, dt.date(2026, 3, 12), "r", single_part=True)
    run12 = S.read_csv_report(spark, scratch, dt.date(2026, 3, 12), "r", schema)
    assert [tuple(r) for r in run12.collect()] == [("B", 2001, 2.5)]
    every = sorted(map(tuple, S.read_all_reports(spark, scratch, "r", schema).collect()), key=repr)
    assert every == sorted([(dt.date(2026, 3, 11), "A", 2000, 1.5), (dt.date(2026, 3, 11), "N", None, None),
                            (dt.date(2026, 3, 12), "B", 2001, 2.5)], key=repr)


def test_landed_dynamic_overwrite_keeps_other_days(spark, scratch):
    schema = "dataset string, ingest_date date, file_name string, key string, content binary"
    d1, d2 = dt.date(2026, 3, 11), dt.date(2026, 3, 12)
    S.write_landed(spark.createDataFrame([("labour/pr", d1, "f", "k1", b"x"), ("labour/pr", d2, "f", "k2", b"y"),
                                          ("labour/pr", d2, "g", "k3", b"z")], schema), scratch)
    S.write_landed(spark.createDataFrame([("labour/pr", d2, "f", "k2", b"w")], schema), scratch)
    got = sorted((r.ingest_date, r.file_name, bytes(r.content)) for r in S.read_landed(spark, scratch).collect())
    assert got == [(d1, "f", b"x"), (d2, "f", b"w")]


def test_manifest_store_versions_and_idempotent_merge(spark, scratch):
    puts = typed_puts(spark.createDataFrame(
        [("a", "SUCCESS", "n", "dev", "2026-03-02T06:00:00"), ("a", "SUCCESS", "m", "dev", "2026-03-01T06:00:00")],
        "source_path string, status string, notes string, env string, updated_at string"))
    store = S.ManifestStore(spark, f"{scratch}/manifest")
    assert store.current_version() is None and store.read().count() == 0
    store.merge(puts)
    once = sorted(map(tuple, store.read().collect()))
    store.merge(puts)
    assert store.current_version() == 1
    assert sorted(map(tuple, store.read().collect())) == once
    assert once[0][2] == "n"
    # An unfinished version (no _SUCCESS marker) is not current.
    store.read().where(F.lit(False)).write.mode("overwrite").parquet(f"{scratch}/manifest/v=7/_temporary")
    assert store.current_version() == 1


def test_manifest_merge_writes_only_the_days_it_changes(spark, scratch):
    store = S.ManifestStore(spark, f"{scratch}/manifest")
    put = "SELECT concat('s3://b/landing/ingest_dt=', day, '/f') AS source_path, 'SUCCESS' AS status, 'n' AS notes, 'dev' AS env, now() AS updated_at"
    store.merge(spark.sql(f"{put} FROM (SELECT explode(sequence(1, 40)) AS day)"))
    version = store.merge(spark.sql(f"{put} FROM (SELECT 7 AS day)"))
    assert spark.read.parquet(f"{scratch}/manifest/v={version}").select("bucket").distinct().count() == 1
    assert store.read().count() == 40


def test_texts_survive_a_csv_report(spark, scratch):
    """Made-up titles with line ends, quotes and nothing in them."""
    schema = "series_id string, series_title string, best_year int, summed_value_for_best_year double, in_data boolean"
    rows = [("A", "a\rb", 2020, 1.5, True), ("B", "", None, None, False), ("C", None, 1, 0.1, True), ("D", ' "x", \\ y\t', 2, None, True),
            ("E", "\r", 3, 1e300, True), ("", "a,b\r\r", 4, -0.0, False), ("G", '"', 5, 1.0, True), ("H", "back\\", 5, 1.0, True)]
    S.write_csv_report(spark.createDataFrame(rows, schema), scratch, dt.date(2026, 3, 12), "labelled")
    found = S.read_csv_report(spark, scratch, dt.date(2026, 3, 12), "labelled", schema).collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)
    assert S.read_all_reports(spark, scratch, "labelled", schema).where("series_title = ''").count() == 1


def test_a_merge_costs_the_same_however_many_came_before(spark, scratch):
    store = S.ManifestStore(spark, f"{scratch}/manifest")
    schema = "source_path string, status string, notes string, env string, updated_at timestamp"
    assert store.current_version() is None and store.read().count() == 0

    def put(day, hour):
        time = dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)
        return spark.createDataFrame([(f"s3://b/ingest_dt={day}/a", "SUCCESS", str(hour), "dev", time)], schema)

    for hour in range(9):
        assert store.merge(put(hour % 2, hour)) == hour
    rows = {row.source_path: row.notes for row in store.read().collect()}
    assert rows == {"s3://b/ingest_dt=0/a": "8", "s3://b/ingest_dt=1/a": "7"}
    read = {path.split("/v=")[1].split("/")[0] for path in store.read().inputFiles()}
    assert read == {"7", "8"} and len(store.index(8)) == 2
    # A stopped merge leaves a folder but no index.
    put(0, 12).withColumn("bucket", F.lit(5)).write.partitionBy("bucket").parquet(f"{scratch}/manifest/v=9")
    assert store.current_version() == 8 and store.merge(put(1, 10)) == 9 and store.read().count() == 2


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 8, 9, 1000])
def test_newest_number_without_listing(n):
    asked = []
    assert newest(lambda at: asked.append(at) or at < n) == (n - 1 if n else None)
    assert len(asked) <= 22
