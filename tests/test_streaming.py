"""Streaming jobs end where the batch jobs end, whatever the batching and restarts.

The source table is cut into shuffled slices that arrive in two waves; the
second wave is read by a restarted query on the same checkpoint.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from periodica.layout import DEFAULT_LAYOUT as LAYOUT
from periodica.operators import manifest as M
from periodica.operators import reports as R
from periodica.operators import series as SE
from periodica.operators import snapshots as SN
from periodica.plans import refresh as RF
from periodica.sources.tables import landing_zone, read_table
from periodica.streaming import jobs as ST


def _slices(src_dir, name, n):
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    table = table.take(order)
    step = -(-table.num_rows // n)
    return [table.slice(i * step, step) for i in range(n)]


def _arrive(folder, name, slices):
    os.makedirs(folder, exist_ok=True)
    for i, part in slices:
        pq.write_table(part, os.path.join(folder, f"{name}-{i:03d}.parquet"))


def _two_waves(run, spark, src_dir, name, scratch, n=6):
    parts = list(enumerate(_slices(src_dir, name, n)))
    src = os.path.join(scratch, "src")
    _arrive(src, name, parts[: n // 2])
    run(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    _arrive(src, name, parts[n // 2:])
    return run(spark, src, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_yearly_sum_stream(spark, sf0001, scratch):
    run = lambda s, src, out, ck: ST.run_yearly_sum(s, src, out, ck, LAYOUT, max_files_per_trigger=1)
    got = _two_waves(run, spark, sf0001, "landed_lines", scratch)
    hist = SE.series_history(read_table(spark, sf0001, "landed_lines"), LAYOUT)
    from pyspark.sql import functions as F
    expected = hist.groupBy("ingest_date", "series_id", "year").agg(
        F.sum("value").alias("year_sum"), F.count(F.lit(1)).alias("n_rows"))
    got_r = sorted((r[:3] + (round(r[3], 6) if r[3] is not None else None, r[4]) for r in map(tuple, got.collect())), key=repr)
    exp_r = sorted((r[:3] + (round(r[3], 6) if r[3] is not None else None, r[4]) for r in map(tuple, expected.collect())), key=repr)
    assert got_r == exp_r


def test_best_year_stream(spark, sf0001, scratch):
    run = lambda s, src, out, ck: ST.run_refresh_best_year(s, src, out, ck, LAYOUT, max_files_per_trigger=2)
    got = _two_waves(run, spark, sf0001, "landed_lines", scratch)
    expected = R.report_best_year(RF.newest_observations(landing_zone(spark, sf0001), LAYOUT))
    g = {r.series_id: (r.best_year, round(r.summed_value_for_best_year or 0, 6)) for r in got.collect()}
    e = {r.series_id: (r.best_year, round(r.summed_value_for_best_year or 0, 6)) for r in expected.collect()}
    assert g == e


def test_manifest_stream(spark, sf0001, scratch):
    run = lambda s, src, out, ck: ST.run_manifest_upsert(s, src, out, ck, max_files_per_trigger=1)
    got = _two_waves(run, spark, sf0001, "manifest_log", scratch)
    expected = M.manifest_upsert(M.typed_puts(read_table(spark, sf0001, "manifest_log")))
    _same(got.select("source_path", "updated_at"), expected.select("source_path", "updated_at"))


def test_latest_snapshot_stream(spark, sf0001, scratch):
    run = lambda s, src, out, ck: ST.run_latest_snapshot(s, src, out, ck, LAYOUT, max_files_per_trigger=1)
    got = _two_waves(run, spark, sf0001, "landing_objects", scratch)
    _same(got, SN.latest_snapshot(read_table(spark, sf0001, "landing_objects"), LAYOUT))


def test_quarantine_stream_exactly_once(spark, sf0001, scratch):
    run = lambda s, src, out, ck: ST.run_line_quarantine(s, src, out, ck, max_files_per_trigger=2)
    got = _two_waves(run, spark, sf0001, "landed_lines", scratch)
    _same(got, SE.line_quarantine(read_table(spark, sf0001, "landed_lines")))


def test_land_files_stream(spark, sf0001, scratch):
    from periodica.operators import landing as L
    run = lambda s, src, out, ck: ST.run_land_files(s, src, out, ck, LAYOUT, max_files_per_trigger=1)
    got = _two_waves(run, spark, sf0001, "fetched_files", scratch, n=4)
    _same(got, L.land_files(read_table(spark, sf0001, "fetched_files"), LAYOUT))


def test_sums_stay_right_when_batches_are_folded_and_replayed(spark, scratch):
    log = ST.SumsLog(spark, scratch)
    day = dt.date(2026, 3, 2)

    def sums(batch):
        return spark.createDataFrame([(day, "A", 2020, 0.1, 1), (day, "B", batch % 3, None, 2)], ST.PARTIAL_SCHEMA)

    for batch in range(35):
        log.add(sums(batch), batch)
        if batch in (0, 15, 16, 32):
            log.add(sums(batch), batch)
    rows = {(row.series_id, row.year): (row.year_sum, row.n_rows) for row in log.current().collect()}
    assert rows == {("A", 2020): (3.5, 35), ("B", 0): (None, 24), ("B", 1): (None, 24), ("B", 2): (None, 22)}
    read = {path.split(scratch)[1].split("/part-")[0] for path in log.current().inputFiles()}
    assert read == {"/folded/v=1", "/log/2/batch=32", "/log/2/batch=33", "/log/2/batch=34"}


@pytest.mark.parametrize("objects_a_batch", [1, 3, 100])
def test_overdue_snapshots_close_day_by_day(spark, scratch, objects_a_batch):
    """Made-up landing: a file in time, one a day late, an empty one, days without any object, and a restart."""
    root = LAYOUT.root + "landing/"
    rows = [("labour/pr/ingest_dt=2026/03/02/pr.data.1.AllData", 5, 2), ("labour/pr/ingest_dt=2026/03/02/pr.txt", 5, 2),
            ("population/ingest_dt=2026/03/02/", 0, 2), ("population/ingest_dt=2026/03/02/x/population.json", 5, 2),
            ("population/ingest_dt=2026/03/02/population.json", 5, 3), ("labour/pr/ingest_dt=2026/03/03/pr.data.1.AllData", 0, 3),
            ("labour/pr/ingest_dt=2026/03/06/pr.data.1.AllData", 9, 3), ("labour/pr/ingest_dt=2026/13/06/pr.txt", 9, 3),
            ("population/ingest_dt=2026/03/06/population.json", 9, 6), ("other/ingest_dt=2026/03/07/x", 9, 7)]
    os.makedirs(f"{scratch}/in")
    for half in (rows[:6], rows[6:]):
        for at in range(0, len(half), objects_a_batch):
            some = [(root + path, size, dt.datetime(2026, 3, day, 23, 59, tzinfo=dt.timezone.utc), "e") for path, size, day in half[at:at + objects_a_batch]]
            table = pa.table(list(zip(*some)), names=["object_path", "size_bytes", "last_modified", "etag"])
            pq.write_table(table, f"{scratch}/in/landing_objects-{half[0][2]}-{at}.parquet")
        found = ST.run_overdue_snapshots(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", dt.date(2026, 3, 1), LAYOUT, 1)
    assert sorted((row.ingest_date.day, row.dataset, row.n_objects) for row in found.collect()) == [
        (1, "labour/pr", 0), (1, "population", 0), (2, "population", 1), (3, "labour/pr", 1), (3, "population", 0),
        (4, "labour/pr", 0), (4, "population", 0), (5, "labour/pr", 0), (5, "population", 0)]
