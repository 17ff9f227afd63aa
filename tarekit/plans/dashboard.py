"""Dashboard queries and the job that publishes them as tables.

A query reads the stored warehouse if it is given one; without it, the same
tables are computed from the landed topic. Defaults are the dashboard's: all
four sites, the last day of the span and the busiest scale for the history view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarekit import config
from tarekit.functions.times import ntz_literal
from tarekit.operators import dimensions, rollups, serving
from tarekit.plans import gold, layers
from tarekit.plans.jobs import BRONZE, REJECTS, open_warehouse, update_layers
from tarekit.schemas import BRONZE_SCHEMA, REJECT_SCHEMA
from tarekit.sources.landing import read_device_history, read_messages
from tarekit.sources.warehouse import Warehouse

DEFAULT_DAY = "2024-03-31"
DEFAULT_DEVICE = "SCL-SITE_A-01"
PANELS = "dashboard"


def _star(spark, source_dir, warehouse_root, now) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fact, site and material dimension."""
    if warehouse_root:
        wh = open_warehouse(spark, warehouse_root)
        return tuple(wh.read("gold", name) for name in ("fact_weighments", "dim_site", "dim_material"))
    s = gold.star(spark, source_dir, now)
    return s.fact, s.dim_site, s.dim_material


def _gold_table(spark, source_dir, warehouse_root, name, compute) -> DataFrame:
    if warehouse_root:
        return open_warehouse(spark, warehouse_root).read("gold", name)
    return compute(layers.staged(spark, source_dir))


def _routed(spark, source_dir, warehouse_root) -> DataFrame:
    """Every delivery's reject reason, NULL for accepted ones."""
    if not warehouse_root:
        return layers.routed(spark, source_dir)
    wh = open_warehouse(spark, warehouse_root)
    accepted = wh.read_append(*BRONZE, BRONZE_SCHEMA).select(F.lit(None).cast("string").alias("reject_reason"))
    return accepted.unionByName(wh.read_append(*REJECTS, REJECT_SCHEMA).select("reject_reason"))


def kpi_summary(spark: SparkSession, source_dir: str, sites: Sequence[str] = config.KNOWN_SITES,
                now=config.DEFAULT_RUN_CLOCK, warehouse_root: str | None = None) -> DataFrame:
    """Readings, tonnage, average, faults, late readings and freshness."""
    fact, dim_site, _ = _star(spark, source_dir, warehouse_root, now)
    return serving.kpi_summary(fact, dim_site, sites, ntz_literal(now))


def recent_throughput(spark: SparkSession, source_dir: str, sites: Sequence[str] = config.KNOWN_SITES,
                      now=config.DEFAULT_RUN_CLOCK, warehouse_root: str | None = None) -> DataFrame:
    """Newest 288 five-minute rows across the chosen sites."""
    agg = _gold_table(spark, source_dir, warehouse_root, "agg_throughput_5m",
                      lambda staged: rollups.agg_throughput_5m(staged, ntz_literal(now)))
    return serving.recent_throughput(agg, sites)


def throughput_pivot(spark: SparkSession, source_dir: str, sites: Sequence[str] = config.KNOWN_SITES,
                     now=config.DEFAULT_RUN_CLOCK, warehouse_root: str | None = None) -> DataFrame:
    """Recent throughput as one column per chosen site."""
    return serving.throughput_pivot(recent_throughput(spark, source_dir, sites, now, warehouse_root), sites)


def site_totals_for_day(spark: SparkSession, source_dir: str, sites: Sequence[str] = config.KNOWN_SITES,
                        day: str = DEFAULT_DAY, now=config.DEFAULT_RUN_CLOCK,
                        warehouse_root: str | None = None) -> DataFrame:
    """Net tonnage per chosen site on one day, heaviest first."""
    daily = _gold_table(spark, source_dir, warehouse_root, "agg_site_daily",
                        lambda staged: rollups.agg_site_daily(staged, ntz_literal(now)))
    return serving.site_totals_for_day(daily, sites, F.lit(day))


def latest_weights(spark: SparkSession, source_dir: str, sites: Sequence[str] = config.KNOWN_SITES,
                   now=config.DEFAULT_RUN_CLOCK, warehouse_root: str | None = None) -> DataFrame:
    """The 500 newest weighments at the chosen sites."""
    return serving.latest_weights(*_star(spark, source_dir, warehouse_root, now), sites)


def device_board(spark: SparkSession, source_dir: str, sites: Sequence[str] = config.KNOWN_SITES,
                 warehouse_root: str | None = None) -> DataFrame:
    """Current device status board for the chosen sites."""
    return serving.device_board(_gold_table(spark, source_dir, warehouse_root, "dim_device", dimensions.dim_device), sites)


def device_ids(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Sorted device ids of the current device dimension."""
    return serving.device_ids(_gold_table(spark, source_dir, warehouse_root, "dim_device", dimensions.dim_device))


def reject_summary(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Accepted and rejected deliveries and the reject percentage."""
    return serving.reject_summary(_routed(spark, source_dir, warehouse_root))


def publish_panels(wh: Warehouse, sites: Sequence[str] = config.KNOWN_SITES, day: str = DEFAULT_DAY,
                   now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Write each dashboard panel from the stored tables, in place of the one
    before; returns its rows and a control total. Both are observed during the
    write, so no panel is read again."""
    stored = dict(sites=sites, warehouse_root=wh.root)
    known = wh.read("gold", "dim_device").select("device_id")
    versions = wh.read("gold", "dim_device_snapshot").join(known, "device_id", "left_semi")
    panels = {
        "kpi_summary": (kpi_summary(wh.spark, "", now=now, **stored), ["total_net_kg"]),
        "throughput_pivot": (throughput_pivot(wh.spark, "", now=now, **stored), serving.chosen_sites(sites)),
        "site_totals_for_day": (site_totals_for_day(wh.spark, "", day=day, now=now, **stored), ["total_kg"]),
        "latest_weights": (latest_weights(wh.spark, "", now=now, **stored), ["net_weight_kg"]),
        "device_board": (device_board(wh.spark, "", **stored), ["max_capacity_kg"]),
        "reject_summary": (reject_summary(wh.spark, "", wh.root), ["bronze_ok", "bronze_reject"]),
        "device_history": (serving.version_records(versions), None),
    }
    report = []
    for name, (panel, summed) in panels.items():
        values = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,3)") for c in summed or []]
        control = sum(values[1:], values[0]) if values else (F.col("record_type") == "CURRENT").cast("decimal(28,3)")
        seen = Observation(name)
        wh.write_version(panel.observe(seen, F.count("*").alias("rows"), F.sum(control).cast("decimal(38,3)").alias("control")), PANELS, name)
        report.append((name, seen.get["rows"], seen.get["control"]))
    return wh.spark.createDataFrame(report, "panel string, row_count long, control_total decimal(38,3)").na.fill({"control_total": 0})


def publish_dashboard(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                      now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Publish all dashboard panels from the stored warehouse, which is built
    from the landed topic first if it is empty; one row per panel."""
    wh = open_warehouse(spark, warehouse_root)
    if not wh.has_table("gold", "fact_weighments"):
        update_layers(wh, read_messages(spark, source_dir), read_device_history(spark, source_dir), now)
    return publish_panels(wh, now=now)
