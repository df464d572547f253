"""What catalogue titles tell: changes from day to day, yearly averages by industry, index series on one base year.

A catalogue line holds a series id, a tab and a title such as
``Index (2012=100), Manufacturing, Percent``: measure, industry and unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from periodica.functions import paths as P
from periodica.layout import DEFAULT_LAYOUT, Layout
from periodica.operators.history import distinct_value_means, snapshot_changes
from periodica.operators.reports import ASCII_SPACE, catalogue_titles

ANNUAL = "Q05"
SPACES = r"[ \t\n\x0B\f\r]*"


def dated_titles(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``(ingest_date, series_id, series_title)`` of all catalogues in a snapshot with a full, real date.

    Landed and archived catalogues count alike; of several titles on a day the least counts.
    """
    folder = f"{layout.dataset_prefix(layout.series_dataset)}ingest_dt="
    path = rf"\A(?:s3://(?:{layout.bucket}|{layout.archive_bucket})/)\Q{folder}\E([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/\Q{layout.catalogue_file}\E\z"
    dated = (lines.withColumn("ingest_date", F.try_to_date(F.regexp_extract("source_path", path, 1), "yyyy/MM/dd"))
             .where("year(ingest_date) > 0"))
    return catalogue_titles(dated, keys=["ingest_date"]).where(F.col("series_title").isNotNull())


def catalogue_changes(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Series whose title appears, vanishes or changes between consecutive catalogues."""
    changes = snapshot_changes(dated_titles(lines, layout), ["series_id"], "series_title")
    kind = (F.when(F.col("prev_series_title").isNull(), "added").when(F.col("series_title").isNull(), "removed").otherwise("changed"))
    return changes.select("series_id", "prev_date", "ingest_date", kind.alias("change"),
                          F.col("prev_series_title").alias("prev_title"), "series_title")


def title_piece(number: int) -> "F.Column":
    """A title's piece between commas, counted from 0; null if it is missing or blank."""
    return F.nullif(F.btrim(F.get(F.split("series_title", ","), F.lit(number)), F.lit(ASCII_SPACE)), F.lit(""))


def industry_report(obs: DataFrame, titles: DataFrame) -> DataFrame:
    """Mean annual values by measure, unit, industry and year, and over all industries (``is_total``).

    A series counts once a year, with the mean of its distinct values; series whose title lacks a piece are left out.
    """
    values = distinct_value_means(obs.where((F.col("period") == ANNUAL) & F.col("year").isNotNull()), "series_id", "year")
    named = titles.select("series_id", *(title_piece(at).alias(name) for at, name in enumerate(("measure", "industry", "unit"))))
    keys = ["measure", "unit", "industry", "year"]
    total = [F.col(name) for name in keys if name != "industry"]
    return (values.join(named.where("measure IS NOT NULL AND industry IS NOT NULL AND unit IS NOT NULL"), "series_id")
            .groupingSets([[F.col(name) for name in keys], total], *keys)
            .agg((F.grouping("industry") == 1).alias("is_total"), F.count(F.lit(1)).alias("n_series"), F.avg("value").alias("mean_value"))
            .select(*keys, "is_total", "n_series", "mean_value"))


def rebase_index_series(obs: DataFrame, titles: DataFrame, base_year: int) -> DataFrame:
    """Every value of the index series, also with the annual value of ``base_year`` as 100."""
    key = ["series_id", "period", "year"]
    values = distinct_value_means(obs.where(F.col("year").isNotNull() & F.col("period").isNotNull()), *key)
    index = titles.where(F.col("series_title").rlike(rf"(?i)(\A|,){SPACES}index")).select("series_id")
    base = values.where((F.col("period") == ANNUAL) & (F.col("year") == base_year)).select("series_id", F.col("value").alias("base_value"))
    return (values.join(index, "series_id").join(base, "series_id", "left")
            .select(*key, "value", "base_value", (100 * F.try_divide("value", "base_value")).alias("rebased_value")))
