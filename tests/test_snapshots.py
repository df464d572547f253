"""Snapshot dates, the newest snapshot per dataset and landing listings."""

import datetime as dt

import pytest

from periodica.layout import DEFAULT_LAYOUT as LAYOUT
from periodica.operators import snapshots as SN

ROOT = LAYOUT.root


def _objects(spark, paths, sizes=None):
    sizes = sizes or [1] * len(paths)
    ts = dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, s, ts, "0" * 32) for p, s in zip(paths, sizes)],
                                 "object_path string, size_bytes bigint, last_modified timestamp, etag string")


def test_parse_ingest_date_partial_and_odd_keys(spark):
    paths = [ROOT + "landing/labour/pr/ingest_dt=2025/11/20/f",
             ROOT + "landing/labour/pr/ingest_dt=2025/11/f",
             ROOT + "landing/labour/pr/ingest_dt=2025/f",
             ROOT + "landing/labour/pr/ingest_dt=2025-11-20/f",
             ROOT + "landing/labour/pr/ingest_dt=latest/f",
             ROOT + "landing/labour/pr/README.md"]
    got = {r.object_path: (r.ingest_date, r.snapshot_prefix)
           for r in SN.parse_ingest_date(_objects(spark, paths)).collect()}
    assert got[paths[0]] == (dt.date(2025, 11, 20), ROOT + "landing/labour/pr/ingest_dt=2025/11/20/")
    assert got[paths[1]][0] == dt.date(2025, 11, 1)
    assert got[paths[2]] == (dt.date(2025, 1, 1), ROOT + "landing/labour/pr/ingest_dt=2025/01/01/")
    assert got[paths[3]][0] == dt.date(2025, 1, 1)
    assert got[paths[4]] == (None, None) and got[paths[5]] == (None, None)


def test_impossible_date_fails(spark):
    df = _objects(spark, [ROOT + "landing/labour/pr/ingest_dt=2025/13/01/f"])
    with pytest.raises(Exception):
        SN.parse_ingest_date(df).collect()


def test_latest_snapshot_per_dataset(spark):
    paths = [ROOT + "landing/labour/pr/ingest_dt=2025/11/20/a", ROOT + "landing/labour/pr/ingest_dt=2025/11/20/b",
             ROOT + "landing/labour/pr/ingest_dt=2025/09/30/a", ROOT + "landing/labour/pr/ingest_dt=latest/a",
             ROOT + "landing/population/ingest_dt=2025/population.json"]
    rows = {r.dataset: r for r in SN.latest_snapshot(_objects(spark, paths), LAYOUT).collect()}
    assert rows["labour/pr"].ingest_date == dt.date(2025, 11, 20) and rows["labour/pr"].n_objects == 2
    assert rows["population"].snapshot_prefix == ROOT + "landing/population/ingest_dt=2025/01/01/"


def test_latest_snapshot_fails_without_dated_objects(spark):
    df = _objects(spark, [ROOT + "landing/labour/pr/ingest_dt=2025/11/20/a",
                          ROOT + "landing/population/ingest_dt=latest/population.json"])
    with pytest.raises(Exception):
        SN.latest_snapshot(df, LAYOUT).collect()
    with pytest.raises(RuntimeError):
        SN.newest_snapshot(df, LAYOUT.population_dataset, LAYOUT)


def test_latest_snapshot_with_file_skips_empty(spark):
    paths = [ROOT + "landing/labour/pr/ingest_dt=2026/03/05/pr.data.1.AllData",
             ROOT + "landing/labour/pr/ingest_dt=2026/03/04/pr.data.1.AllData",
             ROOT + "landing/labour/pr/ingest_dt=2026/03/06/pr.txt"]
    rows = SN.latest_snapshot_with_file(_objects(spark, paths, [0, 10, 5]), LAYOUT).collect()
    assert [(r.dataset, r.ingest_date, r.size_bytes) for r in rows] == [("labour/pr", dt.date(2026, 3, 4), 10)]


def test_landing_catalog_fails_when_nothing_matches(spark):
    df = _objects(spark, [ROOT + "landing/population/ingest_dt=2025/population.json"])
    with pytest.raises(RuntimeError):
        SN.landing_catalog(df, layout=LAYOUT)


def test_impossible_date_fails_without_ansi(spark):
    df = _objects(spark, [ROOT + "landing/labour/pr/ingest_dt=2025/02/30/f"])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            SN.parse_ingest_date(df).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
