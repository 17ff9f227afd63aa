"""Dimensions of the star schema, built from staged readings.

Site and material dimensions number their codes densely (1, 2, ... by code
point order, NULL last). Numbering runs on the distinct codes only, so the
single ordered partition it needs holds one row per code, never the readings.
Rebuilds keep the keys of codes already numbered and number new codes above
the current maximum, so fact rows never get repointed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarekit.functions.lookups import (
    calibration_state,
    device_capacity,
    hash_key,
    material_category,
    site_name,
    site_region,
)

DIM_SITE_COLUMNS = ("site_sk", "site_id", "site_name", "region", "loaded_at")
DIM_MATERIAL_COLUMNS = ("material_sk", "material_code", "material_category", "loaded_at")
DIM_DEVICE_COLUMNS = (
    "device_sk", "device_id", "site_id", "device_status", "max_capacity_kg",
    "calibration_state", "updated_at", "is_current",
)
DEVICE_ATTRIBUTES = (
    "device_id", "site_id", "device_status", "max_capacity_kg", "calibration_state", "updated_at",
)


def distinct_members(rows: DataFrame, code: str) -> DataFrame:
    """The distinct values of ``code``; NULL counts as a member."""
    return rows.select(code).distinct()


def dense_keys(codes: DataFrame, code: str, key: str, existing: DataFrame | None = None) -> DataFrame:
    """Number the distinct values of ``code`` (NULL included) as ``key``.

    Without ``existing`` the numbering is 1, 2, ... in ascending code order,
    NULL last. With ``existing`` (columns ``code`` and ``key``), known codes
    keep their key and new codes follow the current maximum in the same order.
    NULL codes are matched null-safely.
    """
    distinct = distinct_members(codes, code)
    order = Window.orderBy(F.col(code).asc_nulls_last())
    if existing is None:
        return distinct.withColumn(key, F.row_number().over(order).cast("long"))
    known = existing.select(code, key)
    fresh = distinct.join(known, distinct[code].eqNullSafe(known[code]), "left_anti")
    both = known.withColumn("_new", F.lit(False)).unionByName(
        fresh.withColumn(key, F.lit(None).cast("long")).withColumn("_new", F.lit(True))
    )
    # Both windows run over distinct codes only (one row per code).
    top = F.coalesce(F.max(key).over(Window.partitionBy()), F.lit(0))
    rank_new = F.row_number().over(Window.partitionBy("_new").orderBy(F.col(code).asc_nulls_last()))
    return both.select(
        code, F.coalesce(F.col(key), top + rank_new).cast("long").alias(key)
    )


def site_rows(keys: DataFrame, loaded_at: Column) -> DataFrame:
    """Site dimension rows from numbered site codes."""
    return keys.select(
        "site_sk",
        "site_id",
        site_name(F.col("site_id")).alias("site_name"),
        site_region(F.col("site_id")).alias("region"),
        loaded_at.alias("loaded_at"),
    )


def material_rows(keys: DataFrame, loaded_at: Column) -> DataFrame:
    """Material dimension rows from numbered material codes."""
    return keys.select(
        "material_sk",
        "material_code",
        material_category(F.col("material_code")).alias("material_category"),
        loaded_at.alias("loaded_at"),
    )


def dim_site(staged: DataFrame, loaded_at: Column, existing: DataFrame | None = None) -> DataFrame:
    """Dense key per site code (NULL included), with name and region."""
    return site_rows(dense_keys(staged, "site_id", "site_sk", existing), loaded_at)


def dim_material(staged: DataFrame, loaded_at: Column, existing: DataFrame | None = None) -> DataFrame:
    """Dense key per material code (NULL included), with its category."""
    return material_rows(dense_keys(staged, "material_code", "material_sk", existing), loaded_at)


def latest_device_rows(staged: DataFrame) -> DataFrame:
    """Per device id, the staged reading with the greatest silver_ts, then
    event_ts (NULL lowest), then event_id. A grouped ``max`` over a struct is
    combined map-side, so a device sending a large share of all readings
    still ships one partial row per task."""
    latest = staged.groupBy("device_id").agg(
        F.max(
            F.struct(
                F.col("silver_ts"), F.col("event_ts"), F.col("event_id"),
                F.col("site_id"), F.col("device_status"),
            )
        ).alias("_latest")
    )
    return latest.select(
        "device_id",
        F.col("_latest.site_id").alias("site_id"),
        F.col("_latest.device_status").alias("device_status"),
        F.col("_latest.silver_ts").alias("updated_at"),
    )


def current_devices(staged: DataFrame) -> DataFrame:
    """Device attributes as the history snapshot consumes them."""
    return latest_device_rows(staged).select(
        "device_id",
        "site_id",
        "device_status",
        device_capacity(F.col("device_id")).alias("max_capacity_kg"),
        calibration_state(F.col("device_status")).alias("calibration_state"),
        "updated_at",
    )


def dim_device(staged: DataFrame) -> DataFrame:
    """One current row per device, keyed by the MD5 of its id."""
    return current_devices(staged).select(
        hash_key(F.col("device_id")).alias("device_sk"),
        *DEVICE_ATTRIBUTES[:-1],
        "updated_at",
        F.lit(True).alias("is_current"),
    ).select(*DIM_DEVICE_COLUMNS)


def device_status_summary(staged: DataFrame) -> DataFrame:
    """When each device was last seen in each status at each site."""
    return staged.groupBy("device_id", "site_id", "device_status").agg(
        F.max("silver_ts").alias("updated_at")
    ).select(
        "device_id",
        "site_id",
        "device_status",
        device_capacity(F.col("device_id")).alias("max_capacity_kg"),
        calibration_state(F.col("device_status")).alias("calibration_state"),
        "updated_at",
    )
