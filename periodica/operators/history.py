"""Comparisons across series snapshots: revisions, added/removed keys, best-year moves.

Every snapshot repeats the full history, so comparisons first reduce each
snapshot to one row per observation key; joins and groupings then work on
those reduced rows, never on all line pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from periodica.functions import paths as P
from periodica.layout import DEFAULT_LAYOUT
from periodica.operators import reports as R
from periodica.operators.series import in_years_of, parse_time_series, tag_files

KEY = ["series_id", "year", "period"]


def snapshot_dates(files: list[tuple]) -> list[dt.date]:
    """The distinct snapshot dates of collected ``(source_path, ingest_date)`` files, ascending."""
    return sorted({f[1] for f in files})


def _has_key() -> "F.Column":
    # Grouping keys share their null-ness within a group; testing it on the
    # aggregate output keeps the test from being pushed below the parse.
    return F.max(F.col("year").isNotNull() & F.col("period").isNotNull()).alias("_k")


def key_values(history: DataFrame, decimals: int = 3) -> DataFrame:
    """Per (snapshot, key) with non-null year and period: the sum of non-null values, rounded."""
    return (history.groupBy("ingest_date", *KEY)
            .agg(F.round(F.sum("value"), decimals).alias("v"), _has_key())
            .where("_k").drop("_k"))


def observation_revisions(history: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Keys whose value differs between each snapshot and the previous snapshot date.

    After reducing to one row per (snapshot, key), a window over each key's
    rows (one per snapshot, so no key is hot) finds the key's previous row; it
    counts only when that row is from the previous snapshot date overall.
    """
    per_key = key_values(history)
    if dates is None:
        dates = sorted(r["ingest_date"] for r in per_key.select("ingest_date").distinct().collect())
    spark = history.sparkSession
    # One row per snapshot date: each date with its predecessor.
    pairs = spark.createDataFrame([(d, p) for p, d in zip(dates, dates[1:])], "d date, p date")
    w = Window.partitionBy(*KEY).orderBy("ingest_date")
    seq = per_key.select(*KEY, "ingest_date", "v",
                         F.lag("ingest_date").over(w).alias("lag_date"),
                         F.lag("v").over(w).alias("prev_v"))
    both = seq.join(F.broadcast(pairs), seq.ingest_date == pairs.d).where(F.col("lag_date") == F.col("p"))
    return (both.where(~F.col("v").eqNullSafe(F.col("prev_v")))
            .select(*KEY, F.col("p").alias("prev_date"), "ingest_date",
                    F.col("prev_v").alias("prev_value"), F.col("v").alias("value"),
                    (F.col("v") - F.col("prev_v")).alias("delta")))


def snapshot_diff(history: DataFrame, a: dt.date | None = None, b: dt.date | None = None,
                  files: list[tuple] | None = None) -> DataFrame:
    """Keys present in exactly one of snapshots ``a < b`` (default: the two newest
    dates of the collected per-file table ``files``)."""
    if a is None or b is None:
        dates = snapshot_dates(files)
        if len(dates) < 2:
            raise RuntimeError("snapshot_diff needs two snapshot dates")
        a, b = dates[-2], dates[-1]
    keys = (history.where(F.col("ingest_date").isin(a, b))
            .groupBy(*KEY)
            .agg(F.max(F.col("ingest_date") == F.lit(a)).alias("in_a"),
                 F.max(F.col("ingest_date") == F.lit(b)).alias("in_b"), _has_key()))
    return (keys.where(F.col("_k") & (F.col("in_a") != F.col("in_b")))
            .select(*KEY, F.when(F.col("in_b"), F.lit("added")).otherwise(F.lit("removed"))
                    .alias("change")))


def best_year_by_snapshot(history: DataFrame) -> DataFrame:
    sums = history.groupBy("ingest_date", "series_id", "year").agg(R.exact_sum("value").alias("year_sum"))
    return R.best_of_yearly_sums(sums, "ingest_date")


def best_year_changes(history: DataFrame, a: dt.date, b: dt.date | None = None,
                      files: list[tuple] | None = None) -> DataFrame:
    """Series in both snapshots whose best year differs (nulls compared as values);
    ``b`` defaults to the newest date of the collected per-file table ``files``."""
    if b is None:
        b = snapshot_dates(files)[-1]
    best = best_year_by_snapshot(history.where(F.col("ingest_date").isin(a, b)))
    ra = best.where(F.col("ingest_date") == F.lit(a)).select(
        "series_id", F.col("best_year").alias("best_year_a"),
        F.col("summed_value_for_best_year").alias("sum_a"))
    rb = best.where(F.col("ingest_date") == F.lit(b)).select(
        "series_id", F.col("best_year").alias("best_year_b"),
        F.col("summed_value_for_best_year").alias("sum_b"))
    return (ra.join(rb, "series_id")
            .where(~F.col("best_year_a").eqNullSafe(F.col("best_year_b")))
            .select("series_id", "best_year_a", "best_year_b", "sum_a", "sum_b"))


def series_first_seen(history: DataFrame, files: list[tuple]) -> DataFrame:
    """Keys whose first snapshot is later than the earliest snapshot overall."""
    first = (history.groupBy(*KEY).agg(F.min("ingest_date").alias("first_seen"), _has_key())
             .where("_k").drop("_k"))
    dates = snapshot_dates(files)
    earliest = dates[0] if dates else None
    if earliest is None:
        return first.limit(0)
    return first.where(F.col("first_seen") > F.lit(earliest))


def latest_vs_alldata(lines: DataFrame, layout=None, latest_file: str = "pr.data.0.Latest") -> DataFrame:
    """Keys of the recent-data file that disagree with the all-data file of the same snapshot.

    Only snapshot days holding both files count.  Both files are parsed like
    the daily job parses its data file and reduced to one value per
    (day, key) and file (non-null year and period, values rounded to three
    decimals), in one aggregation.  A row per key of the recent file whose
    all-data value differs (``differs``) or is absent (``missing``).  Of the
    all-data file only years that the recent file has are grouped.
    """
    layout = layout or DEFAULT_LAYOUT
    uri = layout.dataset_uri(layout.series_dataset)
    names = [latest_file, layout.series_file]
    # One row per file, gathered on the driver: which snapshot days hold both files.
    files = (lines.select("source_path")
             .where(F.col("source_path").startswith(uri) & F.col("source_path").rlike(r"ingest_dt=[0-9]{4}"))
             .distinct()
             .select("source_path", P.ingest_date("source_path").alias("d"),
                     P.last_segment("source_path").alias("f"))
             .where(F.col("f").isin(names)).collect())
    kinds: dict = {}
    for r in files:
        kinds.setdefault(r["d"], set()).add(r["f"])
    chosen = [(r["source_path"], r["d"], r["f"] == latest_file) for r in files if len(kinds[r["d"]]) == 2]

    def parsed(is_latest: bool) -> DataFrame:
        picked = tag_files(lines.select("source_path", "value"), [file[:2] for file in chosen if file[2] == is_latest],
                           "source_path string, ingest_date date")
        return parse_time_series(picked, keep=["ingest_date"])

    latest = parsed(True)
    obs = latest.withColumn("is_latest", F.lit(True)).union(
        in_years_of(parsed(False), latest).withColumn("is_latest", F.lit(False)))
    per = (obs.groupBy("ingest_date", *KEY)
           .agg(F.round(F.sum(F.when(F.col("is_latest"), F.col("value"))), 3).alias("latest_value"),
                F.round(F.sum(F.when(~F.col("is_latest"), F.col("value"))), 3).alias("alldata_value"),
                F.max("is_latest").alias("in_latest"), F.max(~F.col("is_latest")).alias("in_alldata"),
                _has_key()))
    keep = F.col("_k") & F.col("in_latest") & (
        ~F.col("in_alldata") | ~F.col("latest_value").eqNullSafe(F.col("alldata_value")))
    return per.where(keep).select(
        "ingest_date", *KEY, "latest_value", "alldata_value",
        F.when(F.col("in_alldata"), F.lit("differs")).otherwise(F.lit("missing")).alias("status"))


def distinct_value_means(obs: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` the mean of its distinct values, so that repeated lines change nothing."""
    return (obs.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.lit(1).alias("_"))
            .groupBy(*keys).agg(F.avg("value").alias("value")))


def year_over_year_growth(obs: DataFrame) -> DataFrame:
    """Every (series, period, year) with the same period of the year before; gaps are not bridged."""
    key = ["series_id", "period"]
    values = distinct_value_means(obs.where(F.col("year").isNotNull() & F.col("period").isNotNull()), *key, "year")
    by_year = Window.partitionBy(*key).orderBy("year")
    with_previous = values.select("*", F.lag("year").over(by_year).alias("_before"), F.lag("value").over(by_year).alias("prev_value"))
    return with_previous.where(F.col("_before") == F.col("year").cast("bigint") - 1).select(
        *key, "year", "value", "prev_value", F.try_divide("value", "prev_value").alias("ratio"))


def revision_size_by_age(history: DataFrame, dates: list[dt.date], least: float = 1e-9) -> DataFrame:
    """Sizes of quarterly value revisions between consecutive snapshots, by the observation's age in quarters.

    ``dates`` are all snapshot dates in order.  Quartiles are exact: Spark counts
    equal sizes before it ranks them.  Rows move once, by key: each later step
    groups by that key and more.
    """
    counts = F.col("year").isNotNull() & F.col("period").isin(list(R.QUARTERS)) & F.col("value").isNotNull()
    # An array of one or no observation: a plain filter would be tested below the parse and split each line again.
    quarterly = (history.select("ingest_date", F.explode(F.array_compact(F.array(F.when(counts, F.struct(*KEY, "value"))))).alias("_o"))
                 .select("ingest_date", "_o.*"))
    values = distinct_value_means(quarterly.repartition(*KEY), *KEY, "ingest_date")
    by_date = Window.partitionBy(*KEY).orderBy("ingest_date")
    pairs = history.sparkSession.createDataFrame(list(zip(dates, dates[1:])), "_before date, ingest_date date")
    changes = (values.select("*", F.lag("ingest_date").over(by_date).alias("_before"),
                             (F.col("value") - F.lag("value").over(by_date)).alias("change"))
               .join(F.broadcast(pairs), ["_before", "ingest_date"]).where(F.abs("change") > least))
    age = ((F.year("ingest_date") - F.col("year").cast("bigint")) * 4 + F.quarter("ingest_date")
           - F.substring("period", 3, 1).cast("int"))
    size = F.abs("change")
    return changes.groupBy(age.alias("age_quarters")).agg(
        F.count(F.lit(1)).alias("n_revisions"), F.count_if(F.col("change") > 0).alias("n_up"), F.avg(size).alias("mean_size"),
        *(F.percentile(size, share).alias(name) for share, name in ((0.25, "p25_size"), (0.5, "median_size"), (0.75, "p75_size"))),
        F.max(size).alias("max_size"))


def snapshot_changes(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """What differs between each snapshot and the one before: ``(*keys, prev_date, ingest_date, prev_<value>, <value>)``.

    ``rows`` has one row per ``ingest_date`` and keys; a missing row counts as a null
    value.  Each row is grouped once with its own date and once with the next, so
    snapshots are compared in one shuffle, however many there are.
    """
    dates = sorted(row.ingest_date for row in rows.select("ingest_date").distinct().collect())
    pairs = F.broadcast(rows.sparkSession.createDataFrame(list(zip(dates, dates[1:])), "prev_date date, next_date date"))
    after = rows.join(pairs, rows.ingest_date == pairs.next_date).select(
        *keys, "prev_date", "ingest_date", F.lit(None).cast(rows.schema[value].dataType).alias("_before"), F.col(value).alias("_after"))
    before = rows.join(pairs, rows.ingest_date == pairs.prev_date).select(
        *keys, "prev_date", F.col("next_date").alias("ingest_date"), F.col(value).alias("_before"), F.lit(None).alias("_after"))
    return (after.union(before).groupBy(*keys, "prev_date", "ingest_date")
            .agg(F.max("_before").alias(f"prev_{value}"), F.max("_after").alias(value))
            .where(~F.col(f"prev_{value}").eqNullSafe(F.col(value))))


def _let(value: "F.Column", use) -> "F.Column":
    """``use(value)``, with the value computed once per row however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _median(values: "F.Column") -> "F.Column":
    """The exact median of an array without nulls; of an even number, the mean of the middle two."""
    return _let(F.sort_array(values), lambda ordered: (
        F.get(ordered, F.floor((F.size(ordered) - 1) / 2).cast("int")) + F.get(ordered, F.floor(F.size(ordered) / 2).cast("int"))) / 2)


def value_outliers(obs: DataFrame, limit: float = 5, years: int = 5, least: int = 4) -> DataFrame:
    """Values far from those of the same series and period up to ``years`` years away.

    Far is more than ``limit`` times the median distance of these neighbours from their own median; values with
    fewer than ``least`` neighbours are not judged.  The window holds at most one value for each of its years.
    """
    key = ["series_id", "period", "year"]
    values = distinct_value_means(obs.where(F.col("year").isNotNull() & F.col("period").isNotNull()), *key)
    around = Window.partitionBy("series_id", "period").orderBy(F.col("year").cast("bigint")).rangeBetween(-years, years)

    def judge(near: "F.Column") -> "F.Column":
        return _let(_median(near), lambda median: _let(
            _median(F.transform(near, lambda other: F.abs(other - median))), lambda spread: F.when(
                (F.size(near) >= least) & (F.round(F.abs(F.col("value") - median), 6) > F.round(F.lit(float(limit)) * spread, 6)),
                F.struct(F.size(near).cast("bigint").alias("n_neighbours"), median.alias("local_median"), spread.alias("local_spread")))))

    with_others = values.withColumn("_around", F.collect_list(F.struct("year", "value")).over(around))
    near = F.transform(F.filter("_around", lambda other: other["year"] != F.col("year")), lambda other: other["value"])
    # An array of one or no finding: exploding it keeps the outliers without judging twice.
    return (with_others.select(*key, "value", F.explode(F.array_compact(F.array(_let(near, judge)))).alias("found"))
            .select(*key, "value", "found.*"))
