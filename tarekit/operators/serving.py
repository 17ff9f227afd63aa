"""Dashboard queries over the gold tables.

Site choices are literals in the plan, so the filters reach the scans; top-k
queries compile to a single ordered-take; the pivot names one column per
chosen site, so its shape never depends on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarekit import config
from tarekit.operators.facts import fact_with_materials, fact_with_sites


def chosen_sites(sites: Sequence[str] | None) -> list[str]:
    """An empty choice means the default site alone."""
    sites = list(sites or [])
    return sites or [config.DEFAULT_SITE_WHEN_EMPTY]


def filter_sites(rows: DataFrame, sites: Sequence[str] | None, column: str = "site_id") -> DataFrame:
    return rows.where(F.col(column).isin(*chosen_sites(sites)))


def _whole_seconds_between(start: Column, end: Column) -> Column:
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def kpi_summary(fact: DataFrame, dim_site: DataFrame, sites: Sequence[str] | None, now: Column) -> DataFrame:
    """Headline figures over the chosen sites' fact rows (one row)."""
    rows = filter_sites(fact_with_sites(fact, dim_site), sites)
    totals = rows.agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.sum("net_weight_kg").alias("_total"),
        F.count_if(F.col("device_status") == "FAULT").alias("fault_count"),
        F.count_if(F.col("is_late")).alias("late_count"),
        F.max("ingest_ts").alias("_newest"),
    )
    return totals.select(
        "total_readings",
        F.col("_total").cast("decimal(38,3)").alias("total_net_kg"),
        F.round(F.col("_total") / F.col("total_readings"), 3).cast("decimal(12,3)").alias("avg_net_kg"),
        "fault_count",
        "late_count",
        _whole_seconds_between(F.col("_newest"), now).alias("freshness_lag_s"),
    )


def recent_throughput(agg5m: DataFrame, sites: Sequence[str] | None,
                      n: int = config.RECENT_THROUGHPUT_ROWS) -> DataFrame:
    """The ``n`` newest rollup rows across the chosen sites (rows, not windows);
    ties broken by site id."""
    return (
        filter_sites(agg5m, sites)
        .select("window_start", "site_id", "reading_count")
        .orderBy(F.col("window_start").desc_nulls_last(), F.col("site_id").asc_nulls_last())
        .limit(n)
    )


def throughput_pivot(recent: DataFrame, sites: Sequence[str] | None) -> DataFrame:
    """One row per window, one column per chosen site, 0 where absent."""
    names = chosen_sites(sites)
    pivoted = recent.groupBy("window_start").pivot("site_id", names).agg(F.sum("reading_count"))
    return pivoted.select(
        "window_start", *[F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("long").alias(s) for s in names]
    )


def site_totals_for_day(daily: DataFrame, sites: Sequence[str] | None, day: Column) -> DataFrame:
    """Net tonnage per chosen site on one day, heaviest first."""
    rows = filter_sites(daily, sites).where(F.col("event_date") == day.cast("date"))
    return (
        rows.groupBy("site_id")
        .agg(F.sum("total_net_weight_kg").cast("decimal(38,3)").alias("total_kg"))
        .orderBy(F.col("total_kg").desc_nulls_last(), F.col("site_id").asc())
    )


def latest_weights(fact: DataFrame, dim_site: DataFrame, dim_material: DataFrame,
                   sites: Sequence[str] | None, n: int = config.LATEST_WEIGHTS_ROWS) -> DataFrame:
    """The ``n`` newest weighments by device time at the chosen sites."""
    rows = filter_sites(fact_with_materials(fact_with_sites(fact, dim_site), dim_material), sites)
    return (
        rows.select("event_id", "net_weight_kg", "material_code", "event_ts")
        .orderBy(F.col("event_ts").desc_nulls_last(), F.col("event_id").asc())
        .limit(n)
        .select("event_id", "net_weight_kg", "material_code")
    )


def device_board(dim_device: DataFrame, sites: Sequence[str] | None) -> DataFrame:
    """Current devices of the chosen sites, by site then id."""
    return (
        filter_sites(dim_device.where(F.col("is_current")), sites)
        .select("device_id", "site_id", "device_status", "calibration_state", "max_capacity_kg", "updated_at")
        .orderBy("site_id", "device_id")
    )


def device_ids(dim_device: DataFrame) -> DataFrame:
    """Sorted distinct device ids, for the history picker."""
    return dim_device.select("device_id").distinct().orderBy("device_id")


def version_records(history: DataFrame) -> DataFrame:
    """Device versions for display; an open one is CURRENT."""
    return history.select(
        "device_id", "device_status", "calibration_state", "valid_from", "valid_to",
        F.when(F.col("valid_to").isNull(), F.lit("CURRENT")).otherwise(F.lit("HISTORICAL")).alias("record_type"),
    )


def device_history(history: DataFrame, device_id: str) -> DataFrame:
    """One device's versions, newest first."""
    return version_records(history.where(F.col("device_id") == F.lit(device_id))).orderBy(F.col("valid_from").desc())


def reject_summary(routed: DataFrame) -> DataFrame:
    """Accepted and rejected deliveries and the reject percentage (one row),
    from routed deliveries in a single pass."""
    counts = routed.agg(
        F.count_if(F.col("reject_reason").isNull()).alias("bronze_ok"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("bronze_reject"),
    )
    pct = F.coalesce(
        F.try_divide(F.col("bronze_reject") * F.lit(100.0), (F.col("bronze_ok") + F.col("bronze_reject")).cast("double")),
        F.lit(0.0),
    )
    return counts.select("bronze_ok", "bronze_reject", pct.alias("reject_pct"))
