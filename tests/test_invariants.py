"""Invariants on the sf0.01 tables, and partition pruning on the processed table."""

from pyspark.sql import functions as F

from periodica.layout import DEFAULT_LAYOUT as LAYOUT
from periodica.operators import manifest as M
from periodica.operators import reports as R
from periodica.plans import refresh as RF
from periodica.sinks import tables as S
from periodica.sources.tables import landing_zone, read_table


def test_one_best_year_row_per_series(spark, sf001):
    obs = RF.newest_observations(landing_zone(spark, sf001), LAYOUT)
    best = R.report_best_year(obs)
    assert best.count() == best.select("series_id").distinct().count() == obs.select("series_id").distinct().count()


def test_join_keeps_rows_when_years_are_unique(spark, sf001):
    zone = landing_zone(spark, sf001)
    obs = RF.newest_observations(zone, LAYOUT)
    pop = RF.newest_population(zone, LAYOUT).dropDuplicates(["year"])
    assert R.report_joined(obs, pop).count() == obs.count()


def test_upsert_idempotent_on_real_puts(spark, sf001):
    puts = M.typed_puts(read_table(spark, sf001, "manifest_log"))
    once = M.manifest_upsert(puts)
    again = M.manifest_upsert(puts, once)
    assert once.count() == puts.select("source_path").distinct().count()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_year_filter_prunes_partitions(spark, sf001, scratch):
    obs = RF.newest_observations(landing_zone(spark, sf001), LAYOUT)
    S.write_by_year(obs, f"{scratch}/ts")
    read = S.read_by_year(spark, f"{scratch}/ts").where(F.col("year") == 2000)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert read.count() == obs.where(F.col("year") == 2000).count()
