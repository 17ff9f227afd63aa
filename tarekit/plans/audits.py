"""Threshold audits and layer counts, over the stored warehouse if one is given,
else over the same tables computed from the landed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarekit import config
from tarekit.functions.times import ntz_literal
from tarekit.operators import checks, clean, ingest
from tarekit.plans import gold, layers
from tarekit.plans.jobs import BRONZE, REJECTS, open_warehouse
from tarekit.plans.silver_table import read_silver
from tarekit.schemas import BRONZE_SCHEMA, REJECT_SCHEMA
from tarekit.session import stored


def _layers(spark, source_dir, warehouse_root) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted deliveries, rejects and silver."""
    if warehouse_root:
        wh = open_warehouse(spark, warehouse_root)
        return wh.read_append(*BRONZE, BRONZE_SCHEMA), wh.read_append(*REJECTS, REJECT_SCHEMA), read_silver(wh)
    routed = stored(layers.routed(spark, source_dir))
    return ingest.accepted(routed), ingest.rejected(routed), stored(layers.silver(spark, source_dir))


def _silver(spark, source_dir, warehouse_root) -> DataFrame:
    return read_silver(open_warehouse(spark, warehouse_root)) if warehouse_root else layers.silver(spark, source_dir)


def _staged_and_fact(spark, silver, warehouse_root, now) -> tuple[DataFrame, DataFrame]:
    if warehouse_root:
        wh = open_warehouse(spark, warehouse_root)
        return wh.read("gold", "stg_weigh_readings"), wh.read("gold", "fact_weighments")
    staged = stored(clean.stage_readings(silver))
    return staged, gold.star_from_staged(staged, now).fact


def audit_reject_rate(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Share of deliveries routed to the reject table (limit 10%)."""
    if not warehouse_root:
        return checks.audit_reject_rate_of_routed(layers.routed(spark, source_dir))
    accepted, rejected, _ = _layers(spark, source_dir, warehouse_root)
    return checks.audit_reject_rate(accepted, rejected)


def audit_null_rate(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Share of silver rows without an event id (limit 1%)."""
    return checks.audit_null_rate(_silver(spark, source_dir, warehouse_root))


def audit_freshness(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK,
                    warehouse_root: str | None = None) -> DataFrame:
    """Age of the newest silver arrival at ``now`` (limit 600 s)."""
    return checks.audit_freshness(_silver(spark, source_dir, warehouse_root), ntz_literal(now))


def audit_gold_gap(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK,
                   warehouse_root: str | None = None) -> DataFrame:
    """Share of silver readings missing from the fact (limit 5%)."""
    silver = _silver(spark, source_dir, warehouse_root)
    silver = silver if warehouse_root else stored(silver)
    return checks.audit_gold_gap(silver, _staged_and_fact(spark, silver, warehouse_root, now)[1])


def hourly_quality_audit(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK,
                         raise_on_failure: bool = False, warehouse_root: str | None = None) -> DataFrame:
    """The four audits, each computed on its own. With ``raise_on_failure``
    the job raises :class:`tarekit.operators.checks.AuditFailed` after
    computing every check."""
    accepted, rejected, silver = _layers(spark, source_dir, warehouse_root)
    fact = _staged_and_fact(spark, silver, warehouse_root, now)[1]
    report = checks.audit_report(accepted, rejected, silver, fact, ntz_literal(now))
    if raise_on_failure:
        checks.raise_on_failed_audits(stored(report))
    return report


def layer_row_counts(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK,
                     warehouse_root: str | None = None) -> DataFrame:
    """Row counts of every layer side by side (one row)."""
    accepted, rejected, silver = _layers(spark, source_dir, warehouse_root)
    staged, fact = _staged_and_fact(spark, silver, warehouse_root, now)
    keys = ["kafka_partition", "kafka_offset"]
    return checks.table_counts(
        deliveries=accepted.select(*keys).unionByName(rejected.select(*keys)),
        bronze_ok=accepted,
        bronze_reject=rejected,
        silver=silver,
        staged=staged,
        fact=fact,
    )
