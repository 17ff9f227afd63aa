"""Type-2 device history.

One snapshot run compares the open version of every device with the current
device rows (a full outer join on the device id; one row per device on each
side, so the join never multiplies rows):

* a current device without an open version opens one, valid from the later
  of its ``updated_at`` and the end of its last closed version;
* an open version with an older ``updated_at`` closes at the new
  ``updated_at`` and a new version opens there;
* an equal or newer stored ``updated_at`` changes nothing;
* an open version whose device is absent from the current rows closes at
  ``now``.

Intervals are ``[valid_from, valid_to)``; an open version has NULL
``valid_to``. Version ids hash the device id and ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarekit.functions.lookups import version_id

HISTORY_COLUMNS = (
    "scd_id", "device_id", "site_id", "device_status", "max_capacity_kg",
    "calibration_state", "updated_at", "valid_from", "valid_to",
)
ATTRIBUTES = ("site_id", "device_status", "max_capacity_kg", "calibration_state", "updated_at")


def scd2_snapshot(history: DataFrame, current: DataFrame, now: Column, key: str = "device_id") -> DataFrame:
    """History after one snapshot run at ``now`` (a wall-clock column).

    ``current`` holds one row per device. Every stored open version is judged
    on its own (closed by a newer reading, closed at ``now`` when its device
    is gone, else kept), and a device gets one new version when it has no
    open version or all of them are older, so the run leaves at most one
    open version per device even if stored history held several. All joins
    are between device-sized tables; none multiplies rows.
    """
    history = history.select(*HISTORY_COLUMNS)
    closed = history.where(F.col("valid_to").isNotNull())
    opened = history.where(F.col("valid_to").isNull())
    last_end = closed.groupBy(key).agg(F.max("valid_to").alias("_last_end"))
    open_latest = opened.groupBy(key).agg(F.max("updated_at").alias("_open_updated_at"))
    cur = current.select(key, *[F.col(a).alias(f"_c_{a}") for a in ATTRIBUTES])

    judged = opened.join(cur.select(key, "_c_updated_at"), key, "left")
    stored = judged.select(
        *[c for c in HISTORY_COLUMNS if c != "valid_to"],
        F.when(F.col("_c_updated_at").isNull(), now)
        .when(F.col("updated_at") < F.col("_c_updated_at"), F.col("_c_updated_at"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
        .alias("valid_to"),
    )

    candidates = cur.join(open_latest, key, "left").join(last_end, key, "left")
    no_open = F.col("_open_updated_at").isNull()
    fresh = candidates.where(no_open | (F.col("_open_updated_at") < F.col("_c_updated_at"))).select(
        version_id(F.col(key), F.col("_c_updated_at")).alias("scd_id"),
        F.col(key),
        *[F.col(f"_c_{a}").alias(a) for a in ATTRIBUTES],
        F.when(no_open, F.greatest(F.col("_c_updated_at"), F.col("_last_end")))
        .otherwise(F.col("_c_updated_at"))
        .alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return closed.unionByName(stored.select(*HISTORY_COLUMNS)).unionByName(fresh.select(*HISTORY_COLUMNS))


RECORDED = {
    "scd_id": "scd_id",
    "site_id": "recorded_site_id",
    "device_status": "recorded_status",
    "calibration_state": "recorded_calibration",
    "max_capacity_kg": "recorded_capacity_kg",
}


def version_segments(history: DataFrame) -> DataFrame:
    """Each device's versions cut into segments that don't overlap: rows
    (``device_id``, ``at``, ``version``), where a segment lasts until the next.

    Only at a bound of some version can the valid one change, so one segment
    starts at each bound. Of several versions valid there, the one with the
    latest ``valid_from`` counts, then the greatest ``scd_id``. In a gap, all
    fields of ``version`` are NULL.
    """
    version = F.struct("valid_from", "scd_id", *[c for c in RECORDED if c != "scd_id"], "valid_to")
    devices = history.groupBy("device_id").agg(F.collect_list(version).alias("versions"))
    bounds = F.array_distinct(F.array_compact(F.concat("versions.valid_from", "versions.valid_to")))
    starts = devices.select("device_id", "versions", F.explode(bounds).alias("at"))
    valid = F.filter("versions", lambda v: (v.valid_from <= F.col("at")) & (v.valid_to.isNull() | (v.valid_to > F.col("at"))))
    chosen = starts.select("device_id", "at", F.array_max(valid).alias("chosen"))
    return chosen.select("device_id", "at", F.struct(*[F.col(f"chosen.{c}").alias(n) for c, n in RECORDED.items()]).alias("version"))


def with_version_as_of(readings: DataFrame, history: DataFrame) -> DataFrame:
    """``readings`` (``event_id``, ``device_id``, ``event_ts``, ``net_weight_kg``)
    with the device version valid at ``event_ts``, NULL where there is none.

    An as-of join without a range condition: readings and segment starts are
    put in order of time, and each reading takes the segment before it. The
    ordered groups are one device's day, so that a busy device doesn't end in
    one task; every day opens with the segment that the days before it left.
    That carry is worked out over the days alone, of which there are few.
    """
    columns = ["event_id", "device_id", "event_ts", "net_weight_kg"]
    readings = readings.select(*columns)
    day = lambda c: F.to_date(c).alias("day")
    segments = version_segments(history)
    kind = segments.schema["version"].dataType
    untimed = F.col("event_ts").isNull() | F.col("device_id").isNull()

    last = segments.groupBy("device_id", day("at")).agg(F.max_by("version", "at").alias("last"))
    days = readings.where(~untimed).select("device_id", day("event_ts")).distinct().join(last, ["device_id", "day"], "full")
    earlier = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("device_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("version"))

    no_reading = [F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in ("event_id", "net_weight_kg")]
    events = readings.where(~untimed).select(*columns, day("event_ts"), F.lit(2).alias("turn"), F.lit(None).cast(kind).alias("version"))
    for turn, starts, at in ((0, carried, F.col("day").cast("timestamp_ntz")), (1, segments.select("*", day("at")), F.col("at"))):
        events = events.unionByName(starts.select(*no_reading, "device_id", at.alias("event_ts"), "day", F.lit(turn).alias("turn"), "version"))
    within = Window.partitionBy("device_id", "day").orderBy("event_ts", "turn").rowsBetween(Window.unboundedPreceding, 0)
    timed = events.withColumn("version", F.last("version", ignorenulls=True).over(within)).where("turn = 2")
    return timed.select(*columns, "version").unionByName(
        readings.where(untimed).withColumn("version", F.lit(None).cast(kind))
    ).select(*columns, "version.*")
