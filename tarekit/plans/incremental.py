"""Incremental refreshes of stored gold tables.

A refresh folds the staged readings above a table's high-water mark into the
stored table and moves the mark. The jobs here show each refresh the staged
readings as successive scheduled runs would have seen them, by ``silver_ts``,
and return the stored table. Running a job again over its own warehouse finds
nothing above the marks and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarekit import config
from tarekit.functions.times import ntz_literal
from tarekit.operators import dimensions, incremental, rollups
from tarekit.operators.facts import fact_weighments
from tarekit.plans import layers
from tarekit.plans.jobs import open_warehouse, refresh_dimensions
from tarekit.session import stored
from tarekit.sources.warehouse import Warehouse

SPLIT_AT = "2024-03-18 00:00:00"
REPLAY_FIRST_CUTOFF = "2024-03-05 00:00:00"


def _split(staged: DataFrame, split_at: str) -> DataFrame:
    return staged.where(F.col("silver_ts") <= ntz_literal(split_at))


def _fold(wh: Warehouse, staged: DataFrame, table: str, write: Callable) -> DataFrame:
    """Let ``write(since)`` bring the staged readings above the table's mark
    into it, unless there are none. The mark moves last, so a stopped refresh
    is repeated."""
    marks = f"{table}_loaded_until"
    since = wh.read("gold", marks).first()[0] if wh.has_table("gold", marks) else None
    newest = incremental.high_water_mark(incremental.rows_since(staged, since))
    if newest is not None or not wh.has_table("gold", table):
        write(since)
    if newest is not None:
        wh.write_version(wh.spark.range(1).select(ntz_literal(newest).alias("silver_ts")), "gold", marks)
    return wh.read("gold", table)


def fold_into_fact(wh: Warehouse, staged: DataFrame, now) -> DataFrame:
    """Merge new staged readings into the stored fact by event id; everything
    is new if the fact is empty."""
    def write(since) -> None:
        sites, materials, devices = refresh_dimensions(wh, staged, ntz_literal(now))
        fresh = fact_weighments(incremental.rows_since(staged, since), devices, materials, sites, ntz_literal(now))
        wh.upsert_version(fresh, "gold", "fact_weighments", ["event_id"])

    return _fold(wh, staged, "fact_weighments", write)


def _fold_into_rollup(wh: Warehouse, staged: DataFrame, now, table: str, compute, refresh) -> DataFrame:
    def write(since) -> None:
        clock = ntz_literal(now)
        rollup = compute(staged, clock) if since is None else refresh(wh.read("gold", table), staged, since, clock)
        wh.write_version(rollup.hint("rebalance"), "gold", table)

    return _fold(wh, staged, table, write)


def fold_into_throughput_5m(wh: Warehouse, staged: DataFrame, now) -> DataFrame:
    """Recompute the five-minute windows that new readings touch."""
    return _fold_into_rollup(wh, staged, now, "agg_throughput_5m", rollups.agg_throughput_5m, incremental.refresh_throughput_5m)


def fold_into_site_daily(wh: Warehouse, staged: DataFrame, now) -> DataFrame:
    """Recompute the site-days that new readings touch."""
    return _fold_into_rollup(wh, staged, now, "agg_site_daily", rollups.agg_site_daily, incremental.refresh_site_daily)


def stable_dimension_keys(staged: DataFrame, split_at: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(site keys, material keys) after run 1 and after run 2."""
    first = _split(staged, split_at)
    site1 = stored(dimensions.dense_keys(first, "site_id", "site_sk"))
    mat1 = stored(dimensions.dense_keys(first, "material_code", "material_sk"))
    site2 = stored(dimensions.dense_keys(staged, "site_id", "site_sk", site1))
    mat2 = stored(dimensions.dense_keys(staged, "material_code", "material_sk", mat1))
    return site1, mat1, site2, mat2


def refresh_dim_keys_stable(spark: SparkSession, source_dir: str, split_at: str = SPLIT_AT) -> DataFrame:
    """Final surrogate keys when codes first seen later are numbered above
    the existing ones: one row per dimension and code."""
    staged = stored(layers.staged(spark, source_dir))
    _, _, site2, mat2 = stable_dimension_keys(staged, split_at)
    return site2.select(F.lit("site").alias("dimension"), F.col("site_id").alias("code"), F.col("site_sk").alias("sk")).unionByName(
        mat2.select(F.lit("material").alias("dimension"), F.col("material_code").alias("code"), F.col("material_sk").alias("sk"))
    )


def _in_two_runs(spark, source_dir, split_at, now, warehouse_root, fold) -> DataFrame:
    """One run at the split over what had arrived, one at ``now`` over all."""
    wh = open_warehouse(spark, warehouse_root)
    staged = stored(layers.staged(spark, source_dir), "staged")
    fold(wh, _split(staged, split_at), split_at)
    return fold(wh, staged, now)


def refresh_fact_incremental(spark: SparkSession, source_dir: str, split_at: str = SPLIT_AT,
                             now=config.DEFAULT_RUN_CLOCK, warehouse_root: str | None = None) -> DataFrame:
    """The stored fact after a first load at the split and a keyed merge of
    the readings above its high-water mark."""
    return _in_two_runs(spark, source_dir, split_at, now, warehouse_root, fold_into_fact)


def refresh_throughput_5m_incremental(spark: SparkSession, source_dir: str, split_at: str = SPLIT_AT,
                                      now=config.DEFAULT_RUN_CLOCK, warehouse_root: str | None = None) -> DataFrame:
    """The stored five-minute rollup, of which the second run recomputed only
    the windows that received new or late readings."""
    return _in_two_runs(spark, source_dir, split_at, now, warehouse_root, fold_into_throughput_5m)


def refresh_site_daily_incremental(spark: SparkSession, source_dir: str, split_at: str = SPLIT_AT,
                                   now=config.DEFAULT_RUN_CLOCK, warehouse_root: str | None = None) -> DataFrame:
    """The stored daily rollup, of which the second run recomputed only the
    site-days that received new or late readings."""
    return _in_two_runs(spark, source_dir, split_at, now, warehouse_root, fold_into_site_daily)


def backfill_daily_runs(wh: Warehouse, staged: DataFrame, first_cutoff: str, last_cutoff: str) -> DataFrame:
    """Write the fact and both rollups as one refresh a day would have left
    them, and return the daily rollup.

    A refresh recomputes a touched group from all readings so far, so what it
    wrote depends only on the readings, and its stamp only on the last run
    that touched the group. One pass over the readings therefore replaces any
    number of runs: a reading was loaded by the first run after its
    ``silver_ts``, and a group was last touched by the latest such run.
    """
    run = F.greatest(F.date_trunc("DAY", "silver_ts").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"), ntz_literal(first_cutoff))
    staged = staged.where(run <= ntz_literal(last_cutoff))
    sites, materials, devices = refresh_dimensions(wh, staged, ntz_literal(last_cutoff))
    wh.write_version(fact_weighments(staged, devices, materials, sites, run), "gold", "fact_weighments")

    def rollup(table: str, keyed: DataFrame, measures: Callable, keys: list[str], columns) -> DataFrame:
        last = keyed.groupBy(*keys).agg(F.max(run).alias("refreshed_at")).toDF("_a", "_b", "refreshed_at")
        rows = measures(keyed).join(last, F.col(keys[0]).eqNullSafe(F.col("_a")) & F.col(keys[1]).eqNullSafe(F.col("_b")))
        return wh.write_version(rows.select(*columns), "gold", table)

    rollup("agg_throughput_5m", rollups.throughput_group_keys(staged), rollups.throughput_measures,
           ["site_id", "window_start"], rollups.THROUGHPUT_COLUMNS)
    return rollup("agg_site_daily", rollups.daily_group_keys(staged), rollups.daily_measures,
                  ["site_id", "event_date"], rollups.DAILY_COLUMNS)


def replay_gold_by_day(spark: SparkSession, source_dir: str, first_cutoff: str = REPLAY_FIRST_CUTOFF,
                       last_cutoff=config.DEFAULT_RUN_CLOCK, warehouse_root: str | None = None) -> DataFrame:
    """The daily rollup left behind by one scheduled refresh a day, written
    together with the fact and the five-minute rollup."""
    wh = open_warehouse(spark, warehouse_root)
    return backfill_daily_runs(wh, stored(layers.staged(spark, source_dir), "staged"), first_cutoff, last_cutoff)
