"""Gold tables and reports computed from the landed topic.

Staging and the dimensions feed several models, so they are written once as
Parquet under the shared checkpoint folder. Later readers prune columns, and
Spark chooses each join by the size of the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarekit import config
from tarekit.functions.times import ntz_literal
from tarekit.operators import dimensions, facts, reports, rollups
from tarekit.operators.checks import run_tests
from tarekit.plans import layers
from tarekit.session import stored


@dataclass
class StarSchema:
    staged: DataFrame
    dim_site: DataFrame
    dim_material: DataFrame
    dim_device: DataFrame
    fact: DataFrame


def star_from_staged(staged: DataFrame, now=config.DEFAULT_RUN_CLOCK) -> StarSchema:
    clock = ntz_literal(now)
    site = stored(dimensions.dim_site(staged, clock))
    material = stored(dimensions.dim_material(staged, clock))
    device = stored(dimensions.dim_device(staged))
    fact = facts.fact_weighments(
        staged, device, material, site, clock
    )
    return StarSchema(staged, site, material, device, fact)


def star(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK) -> StarSchema:
    return star_from_staged(stored(layers.staged(spark, source_dir)), now)


def dim_site(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Site dimension: dense key per staged site code, name and region."""
    return dimensions.dim_site(layers.staged(spark, source_dir), ntz_literal(now))


def dim_material(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Material dimension: dense key per staged material code, category."""
    return dimensions.dim_material(layers.staged(spark, source_dir), ntz_literal(now))


def dim_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current device dimension: latest attributes of every staged device."""
    return dimensions.dim_device(layers.staged(spark, source_dir))


def device_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last time each device was seen in each status at each site."""
    return dimensions.device_status_summary(layers.staged(spark, source_dir))


def fact_weighments(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Weighment fact with surrogate keys."""
    return star(spark, source_dir, now).fact


def fact_enriched(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Fact rows with site name, region and material category."""
    s = star(spark, source_dir, now)
    return facts.fact_enriched(s.fact, s.dim_site, s.dim_material)


def agg_throughput_5m(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Five-minute throughput rollup per site."""
    return rollups.agg_throughput_5m(layers.staged(spark, source_dir), ntz_literal(now))


def agg_site_daily(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Daily site rollup."""
    return rollups.agg_site_daily(layers.staged(spark, source_dir), ntz_literal(now))


def material_mix_by_site_day(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Tonnage and readings per site, day and material category."""
    s = star(spark, source_dir, now)
    enriched = facts.fact_with_materials(
        facts.fact_with_sites(s.fact, s.dim_site), s.dim_material
    )
    return reports.material_mix_by_site_day(enriched)


def throughput_by_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings, tonnage and faults per site, day and reported shift."""
    return reports.throughput_by_shift(layers.staged(spark, source_dir))


def gold_tables(s: StarSchema, now=config.DEFAULT_RUN_CLOCK) -> dict[str, DataFrame]:
    clock = ntz_literal(now)
    return {
        "stg_weigh_readings": s.staged,
        "fact_weighments": s.fact,
        "dim_device": s.dim_device,
        "dim_material": s.dim_material,
        "dim_site": s.dim_site,
        "agg_throughput_5m": rollups.agg_throughput_5m(s.staged, clock),
        "agg_site_daily": rollups.agg_site_daily(s.staged, clock),
    }


def gold_test_suite(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Failure count of each of the 30 declared data tests."""
    return run_tests(gold_tables(star(spark, source_dir, now), now))
