import datetime as dt

import pytest

from periodica.layout import DEFAULT_LAYOUT as LAYOUT
from periodica.plans.mirror import sync_source_mirror

DAY = dt.date(2026, 3, 12)
PAGES = "page_url string, fetched_at timestamp, http_status int, html string"
FETCHES = "fetch_id long, url string, fetched_at timestamp, http_status int, content binary"


def test_only_changes_are_written(spark, scratch):
    """Made-up files: changed, unchanged in another order, new, gone, empty now, and one whose fetch failed."""
    time = dt.datetime(2026, 3, 12, 6, tzinfo=dt.timezone.utc)
    pages = [(LAYOUT.series_url, time, 200, "pr.changed pr.same pr.new pr.empty pr.failed")]
    bodies = {"pr.changed": b"a\na\nb \n\xff", "pr.same": b"y\nx\r\n", "pr.new": b"1\n\n2", "pr.empty": b"", "pr.unlisted": b"z"}
    fetches = [(at, LAYOUT.series_url + name, time, 200, body) for at, (name, body) in enumerate(bodies.items())]
    fetches += [(10, LAYOUT.series_url + "pr.failed", time, 503, b"no"), (11, LAYOUT.series_url + "pr.same", time - dt.timedelta(hours=1), 200, b"old")]
    copies = {"03/11/pr.changed": ["a", "b", "c"], "03/10/pr.changed": ["old"], "03/12/pr.changed": ["today"], "03/09/pr.same": ["x\r", "y"],
              "03/11/pr.gone": ["g", "g"], "03/11/pr.empty": ["e"], "03/11/pr.failed": ["f"], "03/11/sub/pr.gone": ["s"], "13/01/pr.new": ["n"]}
    lines = [(f"{LAYOUT.dataset_uri(LAYOUT.series_dataset)}ingest_dt=2026/{path}", line) for path, some in copies.items() for line in some]
    tables = (spark.createDataFrame(pages, PAGES), spark.createDataFrame(fetches, FETCHES), spark.createDataFrame(lines, "source_path string, value string"))
    for _ in range(2):  # a rerun writes the same
        report = sync_source_mirror(spark, *tables, scratch, DAY)
        assert sorted((*row[:2], row.copy_date and row.copy_date.day, *row[3:]) for row in report.collect()) == [
            ("pr.changed", "changed", 11, 3, 2), ("pr.empty", "changed", 11, 0, 1), ("pr.gone", "removed", 11, 0, 2),
            ("pr.new", "new", None, 3, 0), ("pr.same", "unchanged", 9, 0, 0)]
        written = {row.file_name: bytes(row.content) for row in spark.read.parquet(f"{scratch}/day=2026-03-12/files").collect()}
        assert written == {name: bodies[name] for name in ("pr.changed", "pr.new", "pr.empty")}
        current = {row.file_name: row.location.split("ingest_dt=")[-1] for row in spark.read.parquet(f"{scratch}/day=2026-03-12/current").collect()}
        assert current == dict.fromkeys(written, f"{scratch}/day=2026-03-12/files") | {"pr.same": "2026/03/09/pr.same", "pr.failed": "2026/03/11/pr.failed"}
    with pytest.raises(RuntimeError, match="names no file"):
        sync_source_mirror(spark, tables[0].limit(0), *tables[1:], scratch, DAY)
