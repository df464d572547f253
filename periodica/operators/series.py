"""Series text lines: filtering, tokenising, lenient casts and typed observations.

A series data file is whitespace-separated text with a header,
``series_id year period value footnote_codes``.  One ``select`` turns a line into
``(series_id, period, year, value)``: tokens 0-3 are named, year is a decimal
truncated to int, value a double, and bad text becomes null without failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from periodica.functions import paths as P
from periodica.functions import text as T
from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators.snapshots import Snapshot

OBSERVATION_COLUMNS = ["series_id", "period", "year", "value"]


def filter_data_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Keep lines whose first character is an ASCII letter or digit (headers pass)."""
    return lines.where(T.is_data_line(column))


def tokenize_line(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every line with its first four tokens and its token count."""
    toks = T.tokens(column)
    return lines.select(
        "source_path", F.col(column).alias("value"),
        *[T.token(toks, i).alias(f"tok{i}") for i in range(4)],
        F.size(toks).alias("n_tokens"))


def lenient_cast(lines: DataFrame, column: str = "value") -> DataFrame:
    """Year and value tokens of every line as numbers; unparsable text is null."""
    toks = T.tokens(column)
    year_tok, value_tok = T.token(toks, 1), T.token(toks, 3)
    return lines.select(
        "source_path", F.col(column).alias("line"),
        year_tok.alias("year_token"), value_tok.alias("value_token"),
        T.truncated_int(year_tok).alias("year"),
        T.lenient_double(value_tok).alias("value"))


def _observation_columns(toks: Column, line: Column) -> list[Column]:
    # series_id reads the raw line, so a job that needs only ids skips the split.
    return [T.first_token(line).alias("series_id"),
            T.token(toks, 2).alias("period"),
            T.truncated_int(T.token(toks, 1)).alias("year"),
            T.lenient_double(T.token(toks, 3)).alias("value")]


def parse_time_series(lines: DataFrame, keep_header: bool = False, column: str = "value",
                      keep: list[str] | None = None) -> DataFrame:
    """Typed observations ``(series_id, period, year, value)`` of data lines.

    Headers (first token ``series_id``) are dropped unless ``keep_header``; they
    then come out as ``(series_id, period, null, null)``.  Footnotes and later
    tokens are dropped; repeated lines repeat.  ``keep`` carries extra input
    columns (for example a snapshot date) in front of the observation.
    """
    data = lines.where(T.is_data_line(column))
    if not keep_header:
        data = data.where(~T.is_header_line(column))
    toks = T.tokens(column)
    return data.select(*(keep or []), F.col(column).alias("_line"), toks.alias("_t")).select(
        *(keep or []), *_observation_columns(F.col("_t"), F.col("_line")))


def snapshot_lines(lines: DataFrame, snapshot: Snapshot, file_name: str) -> DataFrame:
    """The lines of one file of a snapshot.

    The literal path equality reaches the Parquet scan as a pushed filter, so
    row groups of other files are skipped by their statistics.
    """
    return lines.where(F.col("source_path") == F.lit(snapshot.file(file_name)))


def series_snapshot_paths(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                          full_dates_only: bool = False) -> DataFrame:
    """``(source_path, ingest_date)`` of every dated series data file in ``lines``.

    One row per file: the scan reads only the path column and combines
    map-side, so the snapshot-date regex runs once per file, not once per line.
    """
    uri = layout.dataset_uri(layout.series_dataset)
    paths = (lines.select("source_path")
             .where(F.col("source_path").startswith(uri)
                    & F.col("source_path").endswith("/" + layout.series_file))
             .distinct())
    if full_dates_only:
        paths = paths.where(F.col("source_path").rlike(r"ingest_dt=[0-9]{4}/[0-9]{2}/[0-9]{2}/"))
    return (paths.withColumn("ingest_date", P.ingest_date("source_path"))
            .where(F.col("ingest_date").isNotNull()))


def collect_snapshot_files(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                           full_dates_only: bool = False) -> list[tuple]:
    """``(source_path, ingest_date)`` per dated series data file, on the driver.

    One row per file (bounded by the number of landed files, not lines); the
    history jobs derive snapshot dates and the files to read from it.
    """
    rows = series_snapshot_paths(lines, layout, full_dates_only).collect()
    return sorted((r["source_path"], r["ingest_date"]) for r in rows)


def dated_series_lines(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                       full_dates_only: bool = False, dates: list | None = None,
                       files: list[tuple] | None = None) -> DataFrame:
    """Lines of every dated series data file, tagged with ``ingest_date``.

    The date is read from each line's path with a single regex match in the
    projection (a narrow per-row step, no join or shuffle; it also works on
    streams); the row filter only checks that a date is there, so the regex is
    not evaluated twice.  With ``dates``, the files of those snapshots are
    looked up first (one row per file): their paths filter the scan, so Parquet
    skips other files' row groups, and map to their dates without a regex.
    """
    uri = layout.dataset_uri(layout.series_dataset)
    cand = lines.where(F.col("source_path").startswith(uri)
                       & F.col("source_path").endswith("/" + layout.series_file))
    if full_dates_only:
        cand = cand.where(F.col("source_path").rlike(r"ingest_dt=[0-9]{4}/[0-9]{2}/[0-9]{2}/"))
    if dates is not None and files is None:
        files = collect_snapshot_files(lines, layout, full_dates_only)
    if files is not None:
        chosen = [f for f in files if dates is None or f[1] in set(dates)]
        return tag_files(cand, chosen, "source_path string, ingest_date date")
    return (cand.where(F.col("source_path").rlike(r"ingest_dt=[0-9]{4}"))
            .withColumn("ingest_date", P.ingest_date("source_path")))


def tag_files(lines: DataFrame, files: list[tuple], schema: str) -> DataFrame:
    """Lines of the listed files only, with the files' own columns attached.

    ``files`` is one tuple per file (path first), already on the driver and of
    known size, so it is broadcast; the path list also filters the scan, where
    Parquet skips the row groups of other files.
    """
    table = lines.sparkSession.createDataFrame(files, schema)
    return (lines.where(F.col("source_path").isin([f[0] for f in files]))
            .join(F.broadcast(table), "source_path"))


def series_history(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT,
                   full_dates_only: bool = False, dates: list | None = None,
                   files: list[tuple] | None = None) -> DataFrame:
    """Typed observations of every dated series snapshot (or of ``dates`` only),
    tagged with the snapshot date.  ``files`` passes an already collected
    per-file table (see :func:`collect_snapshot_files`)."""
    return parse_time_series(dated_series_lines(lines, layout, full_dates_only, dates, files),
                             keep=["ingest_date"])


MAX_YEARS = 10_000  # of all snapshots together


def in_years_of(history: DataFrame, others: DataFrame) -> DataFrame:
    """The observations whose snapshot has their year in ``others`` too; null counts as a year.

    Files of recent years are compared with the full history: rows of other years
    match none of theirs, and are left out here before anything is grouped.  With
    more than ``MAX_YEARS`` years, which only bad data has, all rows stay.
    """
    def year() -> Column:
        return F.coalesce(F.col("year").cast("bigint"), F.lit(1 << 40))

    years = others.select("ingest_date", year()).distinct().limit(MAX_YEARS + 1).collect()
    if len(years) > MAX_YEARS:
        return history
    table = history.sparkSession.createDataFrame(years, "_day date, _year bigint")
    return history.join(F.broadcast(table), (F.col("ingest_date") == F.col("_day")) & (year() == F.col("_year")), "left_semi")


FOOTNOTE_CODES = ("P", "R")  # preliminary, revised


def footnote_flags(lines: DataFrame, codes: tuple[str, ...] = FOOTNOTE_CODES) -> DataFrame:
    """Per series and footnote code: observations carrying it and the years they cover.

    Rows are first reduced to one per series, code and year, map-side.
    """
    toks = lines.where(T.is_data_line("value") & ~T.is_header_line("value")).select(T.tokens("value").alias("_t"))
    rows = toks.select(T.token(F.col("_t"), 0).alias("series_id"), T.token(F.col("_t"), 4).alias("footnote_code"),
                       T.truncated_int(T.token(F.col("_t"), 1)).alias("year"))
    per_year = (rows.where(F.col("footnote_code").isin(list(codes)))
                .groupBy("series_id", "footnote_code", "year").agg(F.count(F.lit(1)).alias("n")))
    return per_year.groupBy("series_id", "footnote_code").agg(
        F.sum("n").alias("n_obs"), F.array_sort(F.collect_list("year")).alias("years"))


# Reasons a line does not become a clean observation, in the order they are tested.
QUARANTINE_REASONS = ("dropped", "header", "short", "bad_year", "bad_value")


def quarantine_reason(column: str = "value") -> Column:
    """The first reason a line is not a clean observation, or null when it is clean."""
    toks = T.tokens(column)
    return (F.when(~T.is_data_line(column), F.lit("dropped"))
            .when(T.is_header_line(column), F.lit("header"))
            .when(F.size(toks) < 4, F.lit("short"))
            .when(T.truncated_int(T.token(toks, 1)).isNull(), F.lit("bad_year"))
            .when(T.lenient_double(T.token(toks, 3)).isNull(), F.lit("bad_value")))


def line_quarantine(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(source_path, line, reason)`` for each line that is not a clean observation."""
    return (lines.select("source_path", F.col(column).alias("line"),
                         quarantine_reason(column).alias("reason"))
            .where(F.col("reason").isNotNull()))
