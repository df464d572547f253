"""Runnable jobs over a folder of landing-zone tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  Jobs that write put
their output in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``).  Parameters that a scheduler would pass (run day,
clock, environment) default to the values of the daily run these tables describe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodica.functions import paths as P
from periodica.layout import DEFAULT_LAYOUT as LAYOUT
from periodica.operators import approx as A
from periodica.operators import history as H
from periodica.operators import landing as L
from periodica.operators import listing as LI
from periodica.operators import manifest as M
from periodica.operators import population as POP
from periodica.operators import reconcile as RC
from periodica.operators import reports as R
from periodica.operators import series as SE
from periodica.operators import snapshots as SN
from periodica.operators import titles as TI
from periodica.plans import daily as D
from periodica.plans import ingest as I
from periodica.plans import mirror as MI
from periodica.plans import notebook as NB
from periodica.plans import refresh as RF
from periodica.session import new_work_dir
from periodica.sinks import tables as S
from periodica.sinks.versions import SeriesVersions
from periodica.sources.tables import landing_zone, read_table
from periodica.streaming import jobs as ST

# The day the fetched tables describe, and the run clock of that day's ingest.
RUN_DAY = dt.date(2026, 3, 12)
RUN_CLOCK = dt.datetime(2026, 3, 12, 7, 0, 0, tzinfo=dt.timezone.utc)
# An earlier snapshot used as the "before" side of comparisons.
EARLIER_SNAPSHOT = dt.date(2026, 3, 4)


def _t(spark, d, name):
    return read_table(spark, d, name)


def _refresh_targets(spark: SparkSession, name: str) -> RF.RefreshTargets:
    root = new_work_dir(spark, name)
    return RF.RefreshTargets(f"{root}/processed", f"{root}/{LAYOUT.reports_prefix}")


def _ingest_targets(spark: SparkSession, name: str) -> I.IngestTargets:
    root = new_work_dir(spark, name)
    return I.IngestTargets(f"{root}/landing", f"{root}/manifest")


# --- raw lines -----------------------------------------------------------------

def filter_data_lines(spark: SparkSession, d: str) -> DataFrame:
    """Landed lines that start with an ASCII letter or digit, from every file."""
    return SE.filter_data_lines(_t(spark, d, "landed_lines"))


def tokenize_line(spark: SparkSession, d: str) -> DataFrame:
    """Every landed line with its first four whitespace tokens and token count."""
    return SE.tokenize_line(_t(spark, d, "landed_lines"))


def lenient_cast(spark: SparkSession, d: str) -> DataFrame:
    """Year and value tokens of every landed line as numbers; bad text is null."""
    return SE.lenient_cast(_t(spark, d, "landed_lines"))


def scan_text(spark: SparkSession, d: str) -> DataFrame:
    """Raw lines of the newest series snapshot's data file."""
    _, lines = RF.newest_series_lines(landing_zone(spark, d), LAYOUT)
    return lines.select("value")


def parse_time_series(spark: SparkSession, d: str) -> DataFrame:
    """Typed observations (series_id, period, year, value) of the newest series snapshot."""
    return RF.newest_observations(landing_zone(spark, d), LAYOUT)


def line_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Lines of the newest series snapshot that are not clean observations, routed to a side table with a reason."""
    return RF.route_lines(spark, landing_zone(spark, d), _refresh_targets(spark, "line_quarantine"), LAYOUT)


def series_history(spark: SparkSession, d: str) -> DataFrame:
    """Typed observations of every dated series snapshot, tagged with its date."""
    return _history(spark, d, files=_files(spark, d))


# --- reports over the newest snapshot -------------------------------------------

def _obs(spark, d):
    return RF.newest_observations(landing_zone(spark, d), LAYOUT)


def yearly_sum(spark: SparkSession, d: str) -> DataFrame:
    """Sum of values per series and year in the newest series snapshot."""
    return R.yearly_sum(_obs(spark, d))


def report_best_year(spark: SparkSession, d: str) -> DataFrame:
    """Per series, the year with the largest summed value (ties to the later year)."""
    return R.report_best_year(_obs(spark, d))


def report_joined(spark: SparkSession, d: str) -> DataFrame:
    """Every observation of the newest snapshot with the population of its year."""
    zone = landing_zone(spark, d)
    return R.report_joined(RF.newest_observations(zone, LAYOUT), RF.newest_population(zone, LAYOUT))


def series_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per series: first and last year, observations with a year, mean value."""
    return R.series_summary(_obs(spark, d))


def top_series(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """The series with the most observations, ranked, ties by series id."""
    return R.top_series(R.series_summary(_obs(spark, d)), k)


def preview(spark: SparkSession, d: str) -> DataFrame:
    """First five observations of the newest snapshot in key order."""
    return R.preview(_obs(spark, d))


def population_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per observation year: observations and how many population rows cover it."""
    zone = landing_zone(spark, d)
    return R.population_coverage(RF.newest_observations(zone, LAYOUT), RF.newest_population(zone, LAYOUT))


def duplicate_observations(spark: SparkSession, d: str) -> DataFrame:
    """Observation keys held by more than one row, with their value spread."""
    return R.duplicate_observations(_obs(spark, d))


def period_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per series and period label: rows and year coverage."""
    return R.period_profile(_obs(spark, d))


def series_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Quarters missing inside each series' span of quarterly observations."""
    return R.series_gaps(_obs(spark, d))


def approx_value_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quartiles of each series' values in the newest snapshot."""
    return A.approx_value_quantiles(_obs(spark, d))


def series_trend_fit(spark: SparkSession, d: str) -> DataFrame:
    """Least-squares trend of each series' annual values."""
    return A.series_trend_fit(_obs(spark, d))


# --- across snapshots ------------------------------------------------------------

def _history(spark, d, full_dates_only=False, files=None):
    return SE.series_history(_t(spark, d, "landed_lines"), LAYOUT, full_dates_only, files=files)


def _files(spark, d, full_dates_only=False):
    return SE.collect_snapshot_files(_t(spark, d, "landed_lines"), LAYOUT, full_dates_only)


def observation_revisions(spark: SparkSession, d: str) -> DataFrame:
    """Keys whose value changed between consecutive series snapshots."""
    files = _files(spark, d)
    return H.observation_revisions(_history(spark, d, files=files), H.snapshot_dates(files))


def snapshot_diff(spark: SparkSession, d: str) -> DataFrame:
    """Keys added or removed between the two newest series snapshots."""
    files = _files(spark, d)
    a, b = H.snapshot_dates(files)[-2:]
    return H.snapshot_diff(_history(spark, d, files=[f for f in files if f[1] in (a, b)]), a, b)


def best_year_changes(spark: SparkSession, d: str) -> DataFrame:
    """Series whose best year moved between an earlier snapshot and the newest."""
    files = _files(spark, d)
    b = H.snapshot_dates(files)[-1]
    pair = [f for f in files if f[1] in (EARLIER_SNAPSHOT, b)]
    return H.best_year_changes(_history(spark, d, files=pair), EARLIER_SNAPSHOT, b)


def latest_vs_alldata(spark: SparkSession, d: str) -> DataFrame:
    """Recent-data file keys that disagree with the full-history file of the same day."""
    return H.latest_vs_alldata(_t(spark, d, "landed_lines"), LAYOUT)


def series_first_seen(spark: SparkSession, d: str) -> DataFrame:
    """Keys that first appear after the earliest series snapshot."""
    files = _files(spark, d, full_dates_only=True)
    return H.series_first_seen(_history(spark, d, True, files=files), files)


def approx_distinct_series(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct series per dated snapshot."""
    return A.approx_distinct_series(_history(spark, d, files=_files(spark, d)))


def approx_top_series(spark: SparkSession, d: str) -> DataFrame:
    """Series ids holding more than 1% of all landed lines, with their counts."""
    return A.approx_top_series(_t(spark, d, "landed_lines"))


def backfill_reports_by_day(spark: SparkSession, d: str) -> DataFrame:
    """The best-year report each past snapshot day would have produced, written per day."""
    root = new_work_dir(spark, "backfill_reports_by_day")
    return D.write_backfill(spark, landing_zone(spark, d), f"{root}/{LAYOUT.reports_prefix}backfill",
                            LAYOUT)


# --- population --------------------------------------------------------------------

def parse_population_envelope(spark: SparkSession, d: str) -> DataFrame:
    """Population rows from records with a data array."""
    return POP.parse_population_envelope(_t(spark, d, "population_docs"))


def parse_population_flat(spark: SparkSession, d: str) -> DataFrame:
    """Population rows from flat records without a data array."""
    return POP.parse_population_flat(_t(spark, d, "population_docs"))


def population_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Per population document, counts of invalid lines, empty data and null fields."""
    return POP.population_rejects(_t(spark, d, "population_docs"))


def validate_json(spark: SparkSession, d: str) -> DataFrame:
    """Whether each population document is one JSON value, re-serialised to one line."""
    return POP.validate_json(_t(spark, d, "population_docs"))


def scan_json(spark: SparkSession, d: str) -> DataFrame:
    """Records of the newest population document with every leaf read as text."""
    return POP.scan_json(RF.newest_population_docs(landing_zone(spark, d), LAYOUT))


def population_history(spark: SparkSession, d: str) -> DataFrame:
    """Population by year as published in each dated population snapshot."""
    docs = _t(spark, d, "population_docs")
    dated = (docs.where(F.col("source_path").endswith("/" + LAYOUT.population_file))
             .withColumn("ingest_date", P.ingest_date("source_path"))
             .where(F.col("ingest_date").isNotNull()))
    return POP.population_rows(POP.records_keep(dated, ["ingest_date"]), keep=["ingest_date"])


def processed_population(spark: SparkSession, d: str) -> DataFrame:
    """The processed population table, written by year and read back."""
    targets = _refresh_targets(spark, "processed_population")
    S.write_by_year(RF.newest_population(landing_zone(spark, d), LAYOUT), targets.population)
    return S.read_by_year(spark, targets.population, S.POPULATION_SCHEMA).select("year", "population")


# --- snapshots and the landing listing -----------------------------------------------

def parse_ingest_date(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot date and padded snapshot prefix of every landed object."""
    return SN.parse_ingest_date(_t(spark, d, "landing_objects"))


def latest_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Per dataset, the newest snapshot date, its prefix and its object count."""
    return SN.latest_snapshot(_t(spark, d, "landing_objects"), LAYOUT)


def latest_snapshot_with_file(spark: SparkSession, d: str) -> DataFrame:
    """Per dataset, the newest snapshot that holds its data file with content."""
    return SN.latest_snapshot_with_file(_t(spark, d, "landing_objects"), LAYOUT)


def landing_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Landed objects under the series snapshot prefix; fails when there are none."""
    return SN.landing_catalog(_t(spark, d, "landing_objects"), layout=LAYOUT)


def late_landed_objects(spark: SparkSession, d: str) -> DataFrame:
    """Objects uploaded on a later UTC day than their snapshot date."""
    return SN.late_landed_objects(_t(spark, d, "landing_objects"))


def landing_volume_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Per dataset and snapshot day: objects, bytes, empty objects, last upload."""
    return SN.landing_volume_by_day(_t(spark, d, "landing_objects"))


def ingest_receipt(spark: SparkSession, d: str) -> DataFrame:
    """Per dataset and snapshot day, a receipt listing the keys landed."""
    return SN.ingest_receipt(_t(spark, d, "landing_objects"), LAYOUT)


def snapshot_completeness(spark: SparkSession, d: str) -> DataFrame:
    """Per series snapshot day, files listed versus files landed with content."""
    return LI.snapshot_completeness(_t(spark, d, "listing_pages"), _t(spark, d, "landing_objects"), LAYOUT)


# --- listing and fetches ----------------------------------------------------------------

def extract_listed_files(spark: SparkSession, d: str) -> DataFrame:
    """Every file-name match in every fetched listing page, in page order."""
    return LI.extract_listed_files(_t(spark, d, "listing_pages"), LAYOUT.listing_pattern)


def distinct_listed_files(spark: SparkSession, d: str) -> DataFrame:
    """Per listing day, the distinct file names of successful pages, ranked."""
    return LI.distinct_listed_files(_t(spark, d, "listing_pages"), LAYOUT.listing_pattern)


def resolve_file_url(spark: SparkSession, d: str) -> DataFrame:
    """Download URL of each listed file name."""
    return LI.resolve_file_url(_t(spark, d, "listing_pages"), LAYOUT.listing_pattern)


def fetch_outcomes(spark: SparkSession, d: str) -> DataFrame:
    """Per file listed on the run day, how its fetches went."""
    return LI.fetch_outcomes(_t(spark, d, "listing_pages"), _t(spark, d, "fetched_files"), RUN_DAY,
                             LAYOUT.listing_pattern)


def listing_changes(spark: SparkSession, d: str) -> DataFrame:
    """File names added to or removed from the listing between listing days."""
    return LI.listing_changes(_t(spark, d, "listing_pages"), LAYOUT.listing_pattern)


def format_partition_path(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot prefixes, object keys, report prefixes and ISO times per fetch."""
    return L.format_partition_path(_t(spark, d, "fetched_files"), LAYOUT)


def decode_utf8(spark: SparkSession, d: str) -> DataFrame:
    """Fetched payloads decoded as UTF-8 with replacement characters."""
    return L.decode_payloads(_t(spark, d, "fetched_files"))


# --- manifest ----------------------------------------------------------------------------

def manifest_upsert(spark: SparkSession, d: str) -> DataFrame:
    """The stored manifest after the last day's puts are merged into the earlier ones: last write per source_path."""
    puts = M.typed_puts(_t(spark, d, "manifest_log"))
    last = puts.agg(F.date_trunc("day", F.max("updated_at")).alias("day")).first()["day"]
    store = S.ManifestStore(spark, _ingest_targets(spark, "manifest_upsert").manifest_root)
    is_new = F.coalesce(F.col("updated_at") >= F.lit(last), F.lit(False))
    store.merge(puts.where(~is_new))
    store.merge(puts.where(is_new))
    return store.read()


def manifest_state_by_day(spark: SparkSession, d: str) -> DataFrame:
    """The manifest as it stood at the end of each day."""
    return M.manifest_state_by_day(_t(spark, d, "manifest_log"))


def manifest_orphans(spark: SparkSession, d: str) -> DataFrame:
    """Landed objects without manifest rows, and manifest rows without objects."""
    return M.manifest_orphans(_t(spark, d, "landing_objects"), _t(spark, d, "manifest_log"))


def manifest_history_by_path(spark: SparkSession, d: str) -> DataFrame:
    """Per manifest path: puts, distinct puts, first and last put, failures."""
    return M.manifest_history_by_path(_t(spark, d, "manifest_log"))


def manifest_coverage_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Per snapshot day, landed objects with a SUCCESS manifest row by that day's end."""
    return M.manifest_coverage_by_day(_t(spark, d, "landing_objects"), _t(spark, d, "manifest_log"))


def manifest_records(spark: SparkSession, d: str) -> DataFrame:
    """The manifest puts for the objects landed from the fetched payloads."""
    return M.manifest_records(L.land_files(_t(spark, d, "fetched_files"), LAYOUT), RUN_CLOCK, "dev", LAYOUT)


# --- landing and ingest ---------------------------------------------------------------------

def land_files(spark: SparkSession, d: str) -> DataFrame:
    """Successfully fetched payloads landed by dataset and day, read back."""
    targets = _ingest_targets(spark, "land_files")
    S.write_landed(L.land_files(_t(spark, d, "fetched_files"), LAYOUT), targets.landing_root)
    return S.read_landed(spark, targets.landing_root)


def land_json(spark: SparkSession, d: str) -> DataFrame:
    """Population bodies validated, landed as one-line JSON and read back."""
    targets = _ingest_targets(spark, "land_json")
    S.write_landed(L.population_payloads(_t(spark, d, "fetched_files"), LAYOUT), targets.landing_root)
    return S.read_landed(spark, targets.landing_root).select("ingest_date", "key", F.decode("content", "UTF-8").alias("body"))


def _seeded_ingest(spark, d, name):
    targets = _ingest_targets(spark, name)
    I.seed_manifest(spark, targets, _t(spark, d, "manifest_log"))
    return targets


def ingest_series_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Series ingest of the run day: land listed files, record puts, return the receipt."""
    targets = _seeded_ingest(spark, d, "ingest_series_snapshot")
    return I.ingest_series_snapshot(spark, _t(spark, d, "listing_pages"), _t(spark, d, "fetched_files"),
                                    targets, RUN_DAY, RUN_CLOCK, "dev", LAYOUT)


def ingest_population_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Population ingest of the run day: validate, land, record the put, return the receipt."""
    targets = _seeded_ingest(spark, d, "ingest_population_snapshot")
    return I.ingest_population_snapshot(spark, _t(spark, d, "fetched_files"), targets, RUN_DAY,
                                        RUN_CLOCK, "dev", LAYOUT)


def ingest_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Both ingests of the run day, one receipt per dataset."""
    targets = _seeded_ingest(spark, d, "ingest_snapshot")
    return I.ingest_snapshot(spark, _t(spark, d, "listing_pages"), _t(spark, d, "fetched_files"),
                             targets, RUN_DAY, RUN_CLOCK, "dev", LAYOUT)


# --- the analytics job and what follows it ------------------------------------------------------

def refresh_reports(spark: SparkSession, d: str) -> DataFrame:
    """The analytics job: processed tables and both reports; returns the best-year report."""
    return RF.refresh_reports(spark, landing_zone(spark, d), _refresh_targets(spark, "refresh_reports"),
                              RUN_DAY, LAYOUT)


def daily_run(spark: SparkSession, d: str) -> DataFrame:
    """Both ingests, then the analytics job over the updated landing zone."""
    ingest = _seeded_ingest(spark, d, "daily_run")
    refresh = _refresh_targets(spark, "daily_run")
    return D.daily_run(spark, landing_zone(spark, d), _t(spark, d, "listing_pages"),
                       _t(spark, d, "fetched_files"), ingest, refresh, RUN_DAY, RUN_CLOCK, "dev", LAYOUT)


def scan_parquet(spark: SparkSession, d: str) -> DataFrame:
    """The processed series table written by year and read back."""
    targets = _refresh_targets(spark, "scan_parquet")
    S.write_by_year(_obs(spark, d), targets.time_series)
    return S.read_by_year(spark, targets.time_series, S.TIME_SERIES_SCHEMA)


def sink_parquet_by_year(spark: SparkSession, d: str) -> DataFrame:
    """Two whole-table writes of the processed series table; the second replaces the first."""
    zone = landing_zone(spark, d)
    targets = _refresh_targets(spark, "sink_parquet_by_year")
    S.write_by_year(RF.observations_of(zone, EARLIER_SNAPSHOT, LAYOUT), targets.time_series)
    S.write_by_year(RF.newest_observations(zone, LAYOUT), targets.time_series)
    return S.read_by_year(spark, targets.time_series, S.TIME_SERIES_SCHEMA)


def sink_csv_report(spark: SparkSession, d: str) -> DataFrame:
    """Best-year reports written under two run dates, one rewritten; all read back."""
    zone = landing_zone(spark, d)
    targets = _refresh_targets(spark, "sink_csv_report")
    best = lambda day: R.report_best_year(RF.observations_of(zone, day, LAYOUT))
    newest = R.report_best_year(RF.newest_observations(zone, LAYOUT))
    S.write_csv_report(best(dt.date(2026, 3, 10)), targets.reports_root, dt.date(2026, 3, 11),
                       RF.BEST_YEAR_REPORT)
    S.write_csv_report(best(EARLIER_SNAPSHOT), targets.reports_root, RUN_DAY, RF.BEST_YEAR_REPORT)
    S.write_csv_report(newest, targets.reports_root, RUN_DAY, RF.BEST_YEAR_REPORT)
    return S.read_all_reports(spark, targets.reports_root, RF.BEST_YEAR_REPORT, S.BEST_YEAR_SCHEMA)


def notebook_reports(spark: SparkSession, d: str) -> DataFrame:
    """The review step: checks the run's reports against the processed table, then lists the top series."""
    targets = _refresh_targets(spark, "notebook_reports")
    RF.refresh_reports(spark, landing_zone(spark, d), targets, RUN_DAY, LAYOUT)
    found = NB.review(spark, targets, RUN_DAY)
    NB.check_reports(found)
    return found.top


# --- streaming -------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_yearly_sum(spark: SparkSession, d: str) -> DataFrame:
    """Streaming sums per snapshot, series and year."""
    out, ck = _stream_dirs(spark, "stream_yearly_sum")
    return ST.run_yearly_sum(spark, d, out, ck, LAYOUT)


def stream_refresh_best_year(spark: SparkSession, d: str) -> DataFrame:
    """Streaming best-year report of the newest snapshot."""
    out, ck = _stream_dirs(spark, "stream_refresh_best_year")
    return ST.run_refresh_best_year(spark, d, out, ck, LAYOUT)


def stream_latest_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Streaming newest snapshot per dataset."""
    out, ck = _stream_dirs(spark, "stream_latest_snapshot")
    return ST.run_latest_snapshot(spark, d, out, ck, LAYOUT)


def stream_manifest_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Streaming manifest merge, last write per path."""
    out, ck = _stream_dirs(spark, "stream_manifest_upsert")
    return ST.run_manifest_upsert(spark, d, out, ck)


def stream_line_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Streaming quarantine of rejected lines."""
    out, ck = _stream_dirs(spark, "stream_line_quarantine")
    return ST.run_line_quarantine(spark, d, out, ck)


def stream_land_files(spark: SparkSession, d: str) -> DataFrame:
    """Streaming landing of fetched payloads, latest fetch per file."""
    out, ck = _stream_dirs(spark, "stream_land_files")
    return ST.run_land_files(spark, d, out, ck, LAYOUT)


# --- comparisons and reports for readers ---------------------------------------------------------------

def footnote_flags(spark: SparkSession, d: str) -> DataFrame:
    """Per series of the newest snapshot, observations carrying each footnote code and the years they cover."""
    _, lines = RF.newest_series_lines(landing_zone(spark, d), LAYOUT)
    return SE.footnote_flags(lines)


def year_over_year_growth(spark: SparkSession, d: str) -> DataFrame:
    """Growth of every series against the same period a year earlier, in the newest snapshot."""
    return H.year_over_year_growth(_obs(spark, d))


def revision_size_by_age(spark: SparkSession, d: str) -> DataFrame:
    """How large revisions between consecutive snapshots are, by how many quarters old the observation is."""
    lines = _t(spark, d, "landed_lines")
    files = [file[:2] for file in RC.dated_files(lines, LAYOUT.series_file.replace(".", r"\."), LAYOUT)]
    return H.revision_size_by_age(SE.series_history(lines, LAYOUT, files=files), H.snapshot_dates(files))


def _titles(spark, d, snapshot):
    return R.catalogue_titles(SE.snapshot_lines(_t(spark, d, "landed_other_lines"), snapshot, LAYOUT.catalogue_file))


def publish_labelled_report(spark: SparkSession, d: str) -> DataFrame:
    """The best-year report with catalogue titles, written as CSV beside the run's other reports."""
    zone = landing_zone(spark, d)
    snapshot, lines = RF.newest_series_lines(zone, LAYOUT)
    report = R.labelled_report(R.report_best_year(SE.parse_time_series(lines)), _titles(spark, d, snapshot))
    targets = _refresh_targets(spark, "publish_labelled_report")
    S.write_csv_report(report, targets.reports_root, RUN_DAY, "report_labelled")
    return S.read_csv_report(spark, targets.reports_root, RUN_DAY, "report_labelled", S.LABELLED_SCHEMA)


def series_versions(spark: SparkSession, d: str) -> DataFrame:
    """Every observation's values with the dates they held, kept up by adding one snapshot after the other."""
    lines = _t(spark, d, "landed_lines")
    versions = SeriesVersions(spark, new_work_dir(spark, "series_versions"))
    for path, day, _ in RC.dated_files(lines, LAYOUT.series_file.replace(".", r"\."), LAYOUT):
        versions.add(SE.parse_time_series(lines.where(F.col("source_path") == path)), day)
    return versions.read()


def reconcile_sector_files(spark: SparkSession, d: str) -> DataFrame:
    """Sector files against the all-data file of their day; what disagrees is kept in a side table for review."""
    return RC.reconcile_sector_files(_t(spark, d, "landed_other_lines"), _t(spark, d, "landed_lines"),
                                     new_work_dir(spark, "sector_review"), LAYOUT)


def industry_report(spark: SparkSession, d: str) -> DataFrame:
    """Yearly averages by measure and industry, with totals, written as CSV beside the run's other reports."""
    snapshot, lines = RF.newest_series_lines(landing_zone(spark, d), LAYOUT)
    report = TI.industry_report(SE.parse_time_series(lines), _titles(spark, d, snapshot))
    targets = _refresh_targets(spark, "industry_report")
    S.write_csv_report(report, targets.reports_root, RUN_DAY, "report_industries")
    return S.read_csv_report(spark, targets.reports_root, RUN_DAY, "report_industries", S.INDUSTRY_SCHEMA)


def rebase_index_series(spark: SparkSession, d: str, base_year: int = 2017) -> DataFrame:
    """Every index series of the newest snapshot with one year as 100, so that they can be compared."""
    snapshot, lines = RF.newest_series_lines(landing_zone(spark, d), LAYOUT)
    return TI.rebase_index_series(SE.parse_time_series(lines), _titles(spark, d, snapshot), base_year)


def catalogue_changes(spark: SparkSession, d: str) -> DataFrame:
    """Series whose title appears, vanishes or changes between consecutive catalogues, archived ones included."""
    return TI.catalogue_changes(_t(spark, d, "archived_catalogs").union(_t(spark, d, "landed_other_lines")), LAYOUT)


def value_outliers(spark: SparkSession, d: str, limit: float = 5) -> DataFrame:
    """Values of the newest snapshot far from those of the surrounding years, for review before publication."""
    return H.value_outliers(_obs(spark, d), limit)


def population_structure_changes(spark: SparkSession, d: str) -> DataFrame:
    """Fields of the population document that appear, vanish or change type between consecutive snapshots."""
    return POP.structure_changes(_t(spark, d, "population_docs"), LAYOUT)


def overdue_snapshots(spark: SparkSession, d: str, first_day: dt.date = dt.date(2026, 3, 2)) -> DataFrame:
    """Streaming alert: dataset-days whose data file had not landed with content when the day closed."""
    out, ck = _stream_dirs(spark, "overdue_snapshots")
    return ST.run_overdue_snapshots(spark, d, out, ck, first_day, LAYOUT)


def sync_source_mirror(spark: SparkSession, d: str) -> DataFrame:
    """Keeps one current copy of every source file and reports what the run day's fetches changed."""
    lines = _t(spark, d, "landed_lines").union(_t(spark, d, "landed_other_lines"))
    return MI.sync_source_mirror(spark, _t(spark, d, "listing_pages"), _t(spark, d, "fetched_files"), lines,
                                 new_work_dir(spark, "source_mirror"), RUN_DAY, LAYOUT)
