"""Device history jobs: one snapshot run, and a replay of daily runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarekit import config
from tarekit.functions.lookups import calibration_state, device_capacity
from tarekit.functions.times import ntz_literal
from tarekit.operators import dimensions, serving
from tarekit.operators.history import scd2_snapshot, with_version_as_of
from tarekit.plans import layers
from tarekit.plans.jobs import open_warehouse
from tarekit.session import stored
from tarekit.sources.landing import read_device_history

HISTORY = "dim_device_snapshot"
REPLAY_FIRST_CUTOFF = "2024-03-05 00:00:00"
DEFAULT_DEVICE = "SCL-SITE_A-01"


def dim_device_snapshot(spark: SparkSession, source_dir: str, now=config.DEFAULT_RUN_CLOCK,
                        warehouse_root: str | None = None) -> DataFrame:
    """Extend the stored device history by one snapshot of today's devices and
    write it; returns the stored table. The first run starts from the landed
    history."""
    wh = open_warehouse(spark, warehouse_root)
    history = wh.read("gold", HISTORY) if wh.has_table("gold", HISTORY) else read_device_history(spark, source_dir)
    current = dimensions.current_devices(layers.staged(spark, source_dir))
    return wh.write_version(scd2_snapshot(history, current, ntz_literal(now)), "gold", HISTORY)


def device_history(spark: SparkSession, source_dir: str, device_id: str = DEFAULT_DEVICE,
                   now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """One scale's versions, newest first, the open one marked CURRENT."""
    return serving.device_history(dim_device_snapshot(spark, source_dir, now), device_id)


def _daily_cutoffs(first: str, last: str) -> list[dt.datetime]:
    start = dt.datetime.fromisoformat(first)
    end = dt.datetime.fromisoformat(last)
    out = []
    while start <= end:
        out.append(start)
        start += dt.timedelta(days=1)
    return out


def latest_per_device_and_cutoff(staged: DataFrame, first_cutoff: str) -> DataFrame:
    """For each device and daily cutoff bucket (the first midnight cutoff
    strictly after the reading's silver_ts), the device's latest reading in
    that bucket. One grouped pass over the staged readings; the result holds
    at most one row per device and day."""
    bucket = F.greatest(
        F.date_trunc("DAY", F.col("silver_ts")).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"),
        ntz_literal(first_cutoff),
    )
    return staged.groupBy("device_id", bucket.alias("cutoff")).agg(
        F.max(F.struct("silver_ts", "event_ts", "event_id", "site_id", "device_status")).alias("_latest")
    )


def _current_as_of(per_bucket: DataFrame, cutoff: dt.datetime) -> DataFrame:
    latest = per_bucket.where(F.col("cutoff") <= ntz_literal(cutoff)).groupBy("device_id").agg(
        F.max("_latest").alias("_latest")
    )
    return latest.select(
        "device_id",
        F.col("_latest.site_id").alias("site_id"),
        F.col("_latest.device_status").alias("device_status"),
        device_capacity(F.col("device_id")).alias("max_capacity_kg"),
        calibration_state(F.col("_latest.device_status")).alias("calibration_state"),
        F.col("_latest.silver_ts").alias("updated_at"),
    )


def replay_snapshots(history: DataFrame, staged: DataFrame, first_cutoff: str, last_cutoff: str) -> DataFrame:
    """Run one snapshot per daily cutoff T, in order, with ``now = T`` and the
    devices as of the staged readings with ``silver_ts < T``. The readings
    are reduced once to one row per device and day; each run then touches
    only device-sized data, and its history is checkpointed so the lineage
    stays short."""
    per_bucket = stored(latest_per_device_and_cutoff(staged, first_cutoff))
    for cutoff in _daily_cutoffs(first_cutoff, last_cutoff):
        after = scd2_snapshot(history, _current_as_of(per_bucket, cutoff), ntz_literal(cutoff))
        # Re-partition by device so the union of kept, closed and new versions
        # does not add partitions run after run.
        history = stored(after.repartition("device_id"))
    return history


def scd2_history_replay(spark: SparkSession, source_dir: str, first_cutoff: str = REPLAY_FIRST_CUTOFF,
                        last_cutoff=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Device history as daily snapshot runs over the span would keep it."""
    staged = layers.staged(spark, source_dir)
    return replay_snapshots(read_device_history(spark, source_dir), staged, first_cutoff, last_cutoff)


def weighments_as_of_history(spark: SparkSession, source_dir: str, first_cutoff: str = REPLAY_FIRST_CUTOFF,
                             last_cutoff=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Every weighment with the site, status, calibration and capacity that its
    device had on record when it was weighed. The history is the one that daily
    snapshot runs over the span would keep."""
    staged = stored(layers.staged(spark, source_dir))
    history = replay_snapshots(read_device_history(spark, source_dir), staged, first_cutoff, last_cutoff)
    return with_version_as_of(staged, history)
