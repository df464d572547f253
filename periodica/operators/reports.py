"""Reports over typed observations ``(series_id, period, year, value)``.

Aggregations are written so that Spark combines map-side before shuffling: a
series that holds a large share of the rows is reduced to one row per
(series, year) in every task before anything moves, so hot series do not
create hot tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from periodica.operators.joins import broadcast_if_bounded

BEST_YEAR_COLUMNS = ["series_id", "best_year", "summed_value_for_best_year"]
JOINED_COLUMNS = ["series_id", "period", "year", "value", "population"]


def yearly_sum(obs: DataFrame) -> DataFrame:
    """Sum of non-null values per (series_id, year) over all periods and repeats."""
    return obs.groupBy("series_id", "year").agg(exact_sum("value").alias("year_sum"))


def exact_sum(value: str) -> Column:
    """The sum of a double column's decimal values, the same whatever order the rows come in.

    Doubles that no decimal with nine places holds make the sum a plain one.
    """
    exact = F.col(value).try_cast("decimal(28,9)")
    held = F.count(value) == F.count(F.when(exact.cast("double") == F.col(value), exact))
    return F.when(held, F.try_sum(exact).cast("double")).otherwise(F.sum(value))


def best_of_yearly_sums(sums: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys + (series_id,)`` the year with the largest sum.

    Null sums rank last, ties go to the later year and a null year ranks lowest;
    an all-null series yields its latest year with a null sum.  ``max`` over the
    struct ``(sum, year)`` encodes exactly that order (null fields compare lowest).
    It runs as a sort-based aggregate with a map-side partial step, over rows
    already reduced to one per (series, year) -- never over raw lines.
    """
    best = sums.groupBy(*keys, "series_id").agg(
        F.max(F.struct(F.col("year_sum"), F.col("year"))).alias("_b"))
    return best.select(*keys, "series_id",
                       F.col("_b.year").alias("best_year"),
                       F.col("_b.year_sum").alias("summed_value_for_best_year"))


def report_best_year(obs: DataFrame) -> DataFrame:
    """``(series_id, best_year, summed_value_for_best_year)``, one row per series."""
    return best_of_yearly_sums(yearly_sum(obs))


def report_joined(obs: DataFrame, population: DataFrame) -> DataFrame:
    """Every observation with the population of its year (left join on year).

    Unmatched and null years keep a null population; a year with two
    population rows doubles its observations.  The population side is a
    yearly dimension, broadcast after a row-count check.
    """
    pop = broadcast_if_bounded(population.select("year", "population"))
    return obs.join(pop, "year", "left").select(*JOINED_COLUMNS)


def series_summary(obs: DataFrame) -> DataFrame:
    """Per series: first and last year, rows with a year, and mean of non-null values."""
    return obs.groupBy("series_id").agg(
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count("year").alias("n_obs"),
        F.avg("value").alias("mean_value"))


def top_series(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with the most observations, ties broken by series id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    ``k`` rows per partition; only those rows reach the final ranking step.
    """
    top = summary.orderBy(F.desc("n_obs"), F.asc("series_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_obs"), F.asc("series_id")))
    return top.select(rank.alias("rank"), "series_id", "n_obs", "min_year", "max_year",
                      "mean_value")


def preview(obs: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows in key order (ascending, nulls first), for inspection."""
    return (obs.orderBy(F.asc_nulls_first("series_id"), F.asc_nulls_first("year"),
                        F.asc_nulls_first("period"), F.asc_nulls_first("value"))
            .limit(n).select("series_id", "period", "year", "value"))


def population_coverage(obs: DataFrame, population: DataFrame) -> DataFrame:
    """Per observation year: observations and how many population rows cover it."""
    per_year = obs.groupBy("year").agg(F.count(F.lit(1)).alias("n_obs"))
    pop_year = (population.where(F.col("year").isNotNull())
                .groupBy("year").agg(F.count(F.lit(1)).alias("n_population_rows")))
    joined = per_year.join(pop_year, "year", "left")
    n_pop = F.coalesce(F.col("n_population_rows"), F.lit(0)).cast("bigint")
    return joined.select("year", "n_obs", n_pop.alias("n_population_rows"),
                         (n_pop > 0).alias("has_population"))


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Keys ``(series_id, year, period)`` held by two or more rows, with value spread.

    Distinct values are counted in two aggregation levels (key+value, then key)
    instead of a distinct aggregate, which would expand and reshuffle the rows.
    """
    per_value = obs.groupBy("series_id", "year", "period", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("series_id", "year", "period")
            .agg(F.sum("n").alias("n_rows"),
                 F.count("value").alias("n_distinct_values"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .where(F.col("n_rows") >= 2))


def period_profile(obs: DataFrame) -> DataFrame:
    """Per (series_id, period): rows, distinct years, first and last year."""
    per_year = obs.groupBy("series_id", "period", "year").agg(F.count(F.lit(1)).alias("n"))
    return per_year.groupBy("series_id", "period").agg(
        F.sum("n").alias("n_rows"),
        F.count("year").alias("n_years"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"))


def union_report_parts(parts: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Concatenate parts by column name, keeping duplicates; missing columns are null."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return out.select(*columns) if columns else out


ASCII_SPACE = " \t\n\x0b\f\r"


def catalogue_titles(lines: DataFrame, column: str = "value", keys: list[str] | None = None) -> DataFrame:
    """``(series_id, series_title)`` of catalogue lines: id, first tab, title; of several titles the least.

    ``keys`` are further columns, such as the date of the catalogue, that each have their own titles.
    """
    keys = keys or []
    at = F.instr(column, "\t")
    clean = lambda text: F.btrim(text, F.lit(ASCII_SPACE))
    series = clean(F.substring_index(column, "\t", 1))
    title = F.when(at > 0, F.nullif(clean(F.substr(column, at + 1)), F.lit("")))
    return (lines.select(*keys, series.alias("series_id"), title.alias("series_title"))
            .where(~F.col("series_id").isin("", "series_id"))
            .groupBy(*keys, "series_id").agg(F.min("series_title").alias("series_title")))


def labelled_report(best: DataFrame, titles: DataFrame) -> DataFrame:
    """The best-year report with titles, and the catalogue's series without data."""
    found = best.withColumn("in_data", F.lit(True)).join(titles, "series_id", "full")
    return found.select("series_id", "series_title", *BEST_YEAR_COLUMNS[1:], F.coalesce("in_data", F.lit(False)).alias("in_data"))


QUARTERS = ("Q01", "Q02", "Q03", "Q04")


def series_gaps(obs: DataFrame, periods: tuple[str, ...] = QUARTERS) -> DataFrame:
    """Runs of years that lack a quarter inside each series' span of quarterly observations.

    ``(series_id, period, first_year, last_year)``: the series has that quarter
    in none of these years, though its span, from the first to the last year with
    any quarter, covers them.  Only years that are present are compared with
    their successors, so one stray year makes one long run, not a row per year.
    """
    q = obs.where(F.col("year").isNotNull() & F.col("period").isin(list(periods)))
    present = q.select("series_id", "period", F.col("year").cast("bigint").alias("year")).distinct()
    span = present.groupBy("series_id").agg(F.min("year").alias("low"), F.max("year").alias("high"))
    # The years just outside the span close the first and the last run.
    edges = (span.select("*", F.explode(F.array(*map(F.lit, periods))).alias("period"))
             .select("series_id", "period", F.explode(F.array(F.col("low") - 1, F.col("high") + 1)).alias("year")))
    before = F.lag("year").over(Window.partitionBy("series_id", "period").orderBy("year"))
    return (present.union(edges).withColumn("before", before).where(F.col("year") - F.col("before") > 1)
            .select("series_id", "period", (F.col("before") + 1).cast("int").alias("first_year"),
                    (F.col("year") - 1).cast("int").alias("last_year")))
