"""Each job against its DuckDB reference SQL over the sf0.01 tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from periodica import runs
from periodica import runs_sql as SQL

TABLES = ["landed_lines", "landing_objects", "listing_pages", "fetched_files", "manifest_log", "population_docs",
          "landed_other_lines", "archived_catalogs"]

PAIRS = [
    ("series_history", SQL.SERIES_HISTORY_ROWS),
    ("observation_revisions", SQL.OBSERVATION_REVISIONS),
    ("snapshot_diff", SQL.SNAPSHOT_DIFF),
    ("best_year_changes", SQL.BEST_YEAR_CHANGES),
    ("series_first_seen", SQL.SERIES_FIRST_SEEN),
    ("backfill_reports_by_day", SQL.BACKFILL_BEST_YEAR),
    ("manifest_state_by_day", SQL.MANIFEST_STATE_BY_DAY),
    ("refresh_reports", SQL.BEST_YEAR_PER_SERIES),
    ("notebook_reports", SQL.NOTEBOOK_TOP_SERIES),
    ("extract_listed_files", SQL.EXTRACT_LISTED_FILES),
    ("distinct_listed_files", SQL.DISTINCT_LISTED_FILES),
    ("resolve_file_url", SQL.RESOLVE_FILE_URL),
    ("fetch_outcomes", SQL.FETCH_OUTCOMES),
    ("listing_changes", SQL.LISTING_CHANGES),
    ("filter_data_lines", SQL.FILTER_DATA_LINES),
    ("tokenize_line", SQL.TOKENIZE_LINE),
    ("lenient_cast", SQL.LENIENT_CAST),
    ("parse_time_series", SQL.PARSE_TIME_SERIES),
    ("line_quarantine", SQL.LINE_QUARANTINE),
    ("yearly_sum", SQL.YEARLY_SUM),
    ("report_best_year", SQL.BEST_YEAR_PER_SERIES),
    ("series_summary", SQL.SERIES_SUMMARY),
    ("top_series", SQL.TOP_SERIES),
    ("preview", SQL.PREVIEW),
    ("duplicate_observations", SQL.DUPLICATE_OBSERVATIONS),
    ("period_profile", SQL.PERIOD_PROFILE),
    ("parse_ingest_date", SQL.PARSE_INGEST_DATE),
    ("latest_snapshot", SQL.LATEST_SNAPSHOT),
    ("format_partition_path", SQL.FORMAT_PARTITION_PATH),
    ("ingest_receipt", SQL.INGEST_RECEIPT),
    ("latest_snapshot_with_file", SQL.LATEST_SNAPSHOT_WITH_FILE),
    ("snapshot_completeness", SQL.SNAPSHOT_COMPLETENESS),
    ("late_landed_objects", SQL.LATE_LANDED_OBJECTS),
    ("landing_volume_by_day", SQL.LANDING_VOLUME_BY_DAY),
    ("manifest_orphans", SQL.MANIFEST_ORPHANS),
    ("manifest_history_by_path", SQL.MANIFEST_HISTORY_BY_PATH),
    ("landing_catalog", SQL.LANDING_CATALOG),
    ("scan_text", SQL.SCAN_TEXT),
    ("scan_parquet", SQL.PARSE_TIME_SERIES),
    ("land_files", SQL.LAND_FILES),
    ("sink_parquet_by_year", SQL.PARSE_TIME_SERIES),
    ("manifest_records", SQL.MANIFEST_RECORDS),
    ("manifest_upsert", SQL.MANIFEST_UPSERT),
    ("stream_refresh_best_year", SQL.BEST_YEAR_PER_SERIES),
    ("stream_manifest_upsert", SQL.MANIFEST_UPSERT),
    ("stream_latest_snapshot", SQL.LATEST_SNAPSHOT),
    ("stream_land_files", SQL.LAND_FILES),
    ("stream_line_quarantine", SQL.LINE_QUARANTINE_ALL),
    ("stream_yearly_sum", SQL.YEARLY_SUM_BY_SNAPSHOT),
    ("parse_population_envelope", SQL.PARSE_POPULATION_ENVELOPE),
    ("parse_population_flat", SQL.PARSE_POPULATION_FLAT),
    ("population_history", SQL.POPULATION_HISTORY),
    ("processed_population", SQL.PROCESSED_POPULATION),
    ("report_joined", SQL.REPORT_JOINED),
    ("population_coverage", SQL.POPULATION_COVERAGE),
    ("population_rejects", SQL.POPULATION_REJECTS),
    ("latest_vs_alldata", SQL.LATEST_VS_ALLDATA),
    ("ingest_series_snapshot", SQL.INGEST_SERIES_RECEIPT),
    ("ingest_population_snapshot", SQL.INGEST_POPULATION_RECEIPT),
    ("ingest_snapshot", SQL.INGEST_SNAPSHOT_RECEIPTS),
    ("series_gaps", SQL.SERIES_GAPS),
    ("manifest_coverage_by_day", SQL.MANIFEST_COVERAGE_BY_DAY),
    ("sink_csv_report", SQL.CSV_REPORTS_BY_RUN_DATE),
    ("footnote_flags", SQL.FOOTNOTE_FLAGS),
    ("year_over_year_growth", SQL.YEAR_OVER_YEAR_GROWTH),
    ("publish_labelled_report", SQL.PUBLISH_LABELLED_REPORT),
    ("series_versions", SQL.SERIES_VERSIONS),
    ("reconcile_sector_files", SQL.RECONCILE_SECTOR_FILES),
    ("catalogue_changes", SQL.CATALOGUE_CHANGES),
    ("industry_report", SQL.INDUSTRY_REPORT),
    ("rebase_index_series", SQL.REBASE_INDEX_SERIES),
    ("value_outliers", SQL.VALUE_OUTLIERS),
    ("overdue_snapshots", SQL.OVERDUE_SNAPSHOTS),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, sf001, duck, name, sql):
    got = _rows(getattr(runs, name)(spark, sf001).collect())
    expected = _rows(duck.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected


def test_revision_sizes_match_reference_sql(spark, sf001, duck):
    """Interpolated quartiles may differ in the last bits, so they are compared as numbers."""
    got = sorted(map(tuple, runs.revision_size_by_age(spark, sf001).collect()))
    expected = sorted(duck.execute(SQL.REVISION_SIZE_BY_AGE).fetchall())
    assert len(got) == len(expected) > 0
    assert all(row == pytest.approx(want, abs=1e-9) for row, want in zip(got, expected))


ODD_SUBSET = ["catalogue_changes", "industry_report", "rebase_index_series", "value_outliers", "overdue_snapshots", "series_versions", "reconcile_sector_files", "footnote_flags", "year_over_year_growth", "publish_labelled_report",
              "parse_time_series", "line_quarantine", "report_best_year", "report_joined", "series_summary",
              "duplicate_observations", "parse_ingest_date", "latest_snapshot", "parse_population_envelope",
              "parse_population_flat", "population_rejects", "manifest_upsert", "manifest_state_by_day",
              "snapshot_completeness", "land_files"]


@pytest.fixture(scope="module")
def duck_odd(data_root):
    import os
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, 'odd')}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, duck_odd, name):
    import os
    sql = dict(PAIRS)[name]
    odd = os.path.join(data_root, "odd")
    got = _rows(getattr(runs, name)(spark, odd).collect())
    assert got == _rows(duck_odd.execute(sql).fetchall())
