"""The weighment fact and reporting joins over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = (
    "event_id", "device_sk", "material_sk", "site_sk",
    "gross_weight_kg", "tare_weight_kg", "net_weight_kg",
    "unit_of_measure", "device_status", "operator_id", "shift", "is_late",
    "event_ts", "ingest_ts", "silver_ts", "gold_loaded_at",
)


def fact_weighments(
    staged: DataFrame,
    dim_device: DataFrame,
    dim_material: DataFrame,
    dim_site: DataFrame,
    loaded_at: Column,
) -> DataFrame:
    """Every staged reading once, natural codes swapped for surrogate keys.

    Left joins keep readings without a match (NULL key); each dimension holds
    one row per code, so no reading is repeated. Dimensions read from
    Parquet have a known size, by which Spark chooses the join.
    """
    devices = dim_device.where(F.col("is_current")).select(
        F.col("device_id").alias("_d_device_id"), "device_sk"
    )
    materials = dim_material.select(F.col("material_code").alias("_m_code"), "material_sk")
    sites = dim_site.select(F.col("site_id").alias("_s_code"), "site_sk")
    joined = (
        staged.join(devices, staged["device_id"] == devices["_d_device_id"], "left")
        .join(materials, staged["material_code"] == materials["_m_code"], "left")
        .join(sites, staged["site_id"] == sites["_s_code"], "left")
    )
    return joined.select(
        *[c for c in FACT_COLUMNS if c != "gold_loaded_at"],
        loaded_at.alias("gold_loaded_at"),
    )


def fact_with_sites(fact: DataFrame, dim_site: DataFrame) -> DataFrame:
    """Fact rows whose site key matches a site (inner join)."""
    sites = dim_site.select("site_sk", "site_id", "site_name", "region")
    return fact.join(sites, "site_sk", "inner")


def fact_with_materials(fact: DataFrame, dim_material: DataFrame) -> DataFrame:
    """Fact rows whose material key matches a material (inner join)."""
    materials = dim_material.select("material_sk", "material_code", "material_category")
    return fact.join(materials, "material_sk", "inner")


def fact_enriched(fact: DataFrame, dim_site: DataFrame, dim_material: DataFrame) -> DataFrame:
    """Reporting view: each weighment with site name, region and category."""
    rows = fact_with_materials(fact_with_sites(fact, dim_site), dim_material)
    return rows.select(
        "event_id", "site_id", "site_name", "region", "material_code", "material_category",
        "net_weight_kg", "device_status", "is_late", "event_ts",
    )
