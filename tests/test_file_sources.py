"""Readers over a real landing folder."""

import datetime as dt
import os

from periodica.layout import DEFAULT_LAYOUT as LAYOUT
from periodica.plans.refresh import RefreshTargets, refresh_reports
from periodica.sinks.tables import JOINED_SCHEMA, read_csv_report
from periodica.sources import files


def test_listing_lines_and_documents(spark, scratch):
    day = os.path.join(scratch, "landing", "labour", "pr", "ingest_dt=2026", "03", "11")
    os.makedirs(day)
    # Made-up series file with CRLF endings and a tab-indented line.
    content = b"series_id\tyear\r\nA\t2019\tQ01\t1.0\r\n\tB\t2020\n"
    with open(os.path.join(day, "pr.data.1.AllData"), "wb") as f:
        f.write(content)
    with open(os.path.join(day, "empty"), "wb"):
        pass
    objs = {os.path.basename(r.object_path): r.size_bytes
            for r in files.list_objects(spark, os.path.join(scratch, "landing")).collect()}
    assert objs["pr.data.1.AllData"] == len(content)
    lines = [r.value for r in files.read_lines(spark, os.path.join(day, "pr.data.1.AllData")).collect()]
    assert lines == ["series_id\tyear\r", "A\t2019\tQ01\t1.0\r", "\tB\t2020"]
    docs = files.read_documents(spark, os.path.join(day, "pr.data.1.AllData")).collect()
    assert len(docs) == 1 and docs[0].body.count("\n") == 3


def test_any_form_of_location_gives_the_same_zone(spark, scratch):
    """Made-up folder: an older and a newest snapshot of each dataset."""
    for day, year in (("2026/03/10", 2018), ("2026/03/11", 2019)):
        for folder, name, text in (("labour/pr", "pr.data.1.AllData", f"A\t{year}\tQ01\t1.0\n"),
                                   ("population", "population.json", f'{{"data":[{{"Year":"{year}","Population":7}}]}}')):
            os.makedirs(f"{scratch}/landing/{folder}/ingest_dt={day}")
            with open(f"{scratch}/landing/{folder}/ingest_dt={day}/{name}", "w") as f:
                f.write(text)
    for n, root in enumerate((scratch, f"file:{scratch}", f"file://{scratch}/")):
        targets = RefreshTargets(f"{scratch}/out{n}/processed", f"{scratch}/out{n}/reports")
        refresh_reports(spark, files.landing_folder(spark, root), targets, dt.date(2026, 3, 12))
        joined = read_csv_report(spark, targets.reports_root, dt.date(2026, 3, 12), "report_joined", JOINED_SCHEMA)
        assert [tuple(row) for row in joined.collect()] == [("A", "Q01", 2019, 1.0, 7)]


def test_only_folders_of_parts_are_one_object(spark, scratch):
    """Made-up folders: one written by two tasks, and one where a landed file happens to be named like a part."""
    for name in ("a/large/part-00000", "a/large/part-00001", "a/large/_SUCCESS", "b/part-time.txt", "b/other.txt", "part-top"):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as f:
            f.write("x")
    found = {row.object_path.removeprefix(LAYOUT.root): row.size_bytes for row in files.list_objects(spark, scratch).collect()}
    assert found == {"a/large": 2, "a/large/_SUCCESS": 1, "b/part-time.txt": 1, "b/other.txt": 1, "part-top": 1}
