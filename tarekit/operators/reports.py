"""Operational reports over the bronze, reject, silver and staged layers.

All are grouped aggregates combined map-side, or filters; none gathers a
group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarekit import config
from tarekit.functions.lookups import device_capacity
from tarekit.functions.payload import encode_payload
from tarekit.functions.times import shift_of


# Characters ignored when matching reporting ids to registered ids.
BLANKS = "[ \\t\\n\\x0B\\f\\r\\x{00A0}\\x{200B}\\x{FEFF}]"


def _floor_seconds(micros):
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Rejects per arrival day and reason, with distinct devices affected."""
    return rejects.groupBy(F.to_date("ingest_ts").alias("ingest_date"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("device_id").alias("devices"),
    )


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    """At-least-once delivery per device: deliveries, distinct readings,
    repeats and the widest first-to-last arrival gap of one reading."""
    per_event = bronze.groupBy("device_id", "event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingest_ts").alias("first"),
        F.max("ingest_ts").alias("last"),
    )
    gap = _floor_seconds(F.unix_micros("last") - F.unix_micros("first"))
    return per_event.groupBy("device_id").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_events"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeat_deliveries"),
        F.coalesce(F.max(gap), F.lit(0)).cast("long").alias("max_repeat_gap_s"),
    )


def quality_flag_summary(silver: DataFrame) -> DataFrame:
    """Per site: readings and counts of each quality outcome."""
    return silver.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~F.col("dq_gross_ok")).alias("gross_out_of_range"),
        F.count_if(~F.col("dq_net_matches")).alias("net_mismatch"),
        F.count_if(F.col("dq_net_matches").isNull()).alias("net_unknown"),
        F.count_if(F.col("event_ts").isNull()).alias("time_unknown"),
        F.count_if(F.col("is_late")).alias("late"),
        F.count_if(F.col("dq_gross_ok") & F.col("dq_net_matches")).alias("staged"),
    )


def late_arrival_report(silver: DataFrame) -> DataFrame:
    """Late readings per site and device day, with the worst lag."""
    late = silver.where(F.col("is_late"))
    lag = _floor_seconds(F.unix_micros("ingest_ts") - F.unix_micros("event_ts"))
    return late.groupBy("site_id", F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("late_readings"),
        F.count_distinct("device_id").alias("devices"),
        F.max(lag).alias("max_lag_s"),
    )


def out_of_range(lo: float = config.GROSS_MIN_KG, hi: float = config.GROSS_MAX_KG):
    g = F.col("gross_weight")
    return (g < F.lit(lo)) | (g > F.lit(hi))


def gross_range_violations(silver: DataFrame) -> DataFrame:
    """Silver readings whose gross lies outside the accepted range."""
    return silver.where(out_of_range()).select("event_id", "device_id", "site_id", "gross_weight")


def anomaly_flags(rows: DataFrame, weight: Column) -> DataFrame:
    """Adds ``_out_of_range`` and ``_over_capacity`` to readings."""
    cap = device_capacity(F.col("device_id"))
    return rows.select(
        "device_id",
        weight.cast("long").alias("_weight"),
        F.coalesce(out_of_range(), F.lit(False)).alias("_out_of_range"),
        F.coalesce((cap > 0) & (F.col("gross_weight") > cap), F.lit(False)).alias("_over_capacity"),
    )


def weight_anomalies(silver: DataFrame, weight: Column | None = None) -> DataFrame:
    """Per device: readings, out-of-range, over-capacity and either. A row
    counts ``weight`` times, by default once."""
    def total(flag):
        return F.sum(F.when(flag, F.col("_weight")).otherwise(0))

    return anomaly_flags(silver, F.lit(1) if weight is None else weight).groupBy("device_id").agg(
        F.sum("_weight").alias("readings"),
        total(F.col("_out_of_range")).alias("out_of_range"),
        total(F.col("_over_capacity")).alias("over_capacity"),
        total(F.col("_out_of_range") | F.col("_over_capacity")).alias("anomalies"),
    )


def device_utilisation_by_shift(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Per device and shift: readings, tonnage and how much of the registered
    capacity the gross weights take. The net weight must match; readings above
    the accepted range count, as large scales rightly weigh more. Utilisation
    is NULL without a registered capacity above 0."""
    rated = registry.groupBy(F.col("device_id").alias("_id")).agg(F.max("max_capacity_kg").alias("rated_capacity_kg"))
    rows = silver.where("dq_net_matches").join(rated, F.col("device_id") == F.col("_id"), "left")
    usable = F.col("rated_capacity_kg") > 0
    share = F.when(usable, F.col("gross_weight") / F.col("rated_capacity_kg"))
    return rows.groupBy("device_id", "shift").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("net_weight").alias("net_kg"),
        F.max("rated_capacity_kg").alias("rated_capacity_kg"),
        F.avg(share).alias("avg_utilisation"),
        F.max(share).alias("peak_utilisation"),
        F.sum(F.when(usable, (F.col("gross_weight") > F.col("rated_capacity_kg")).cast("long"))).alias("over_capacity"),
    )


def _runs(rows: DataFrame, *keys: str) -> DataFrame:
    """Merge neighbouring rows of equal ``is_fault`` within ``keys``, ordered by first reading."""
    order = Window.partitionBy(*keys).orderBy("first")
    turned = rows.withColumn("_turn", (~F.col("is_fault").eqNullSafe(F.lag("is_fault").over(order))).cast("long"))
    return turned.withColumn("_run", F.sum("_turn").over(order)).groupBy(*keys, "_run", "is_fault").agg(
        F.min("first").alias("first"), F.max("last_at").alias("last_at"),
        F.sum("readings").alias("readings"), F.sum("net_kg").alias("net_kg"),
    ).drop("_run")


def device_fault_episodes(staged: DataFrame) -> DataFrame:
    """Each unbroken run of FAULT readings of a device, in order of device time,
    with the time of the next sound reading. Readings are first merged into runs
    per device and day, so that a busy device is spread over many tasks and only
    its runs meet in one."""
    rows = staged.where("event_ts is not null").select(
        "device_id", F.to_date("event_ts").alias("_day"), F.struct("event_ts", "event_id").alias("first"),
        F.col("event_ts").alias("last_at"), F.lit(1).cast("long").alias("readings"), F.col("net_weight_kg").alias("net_kg"),
        F.coalesce(F.col("device_status") == "FAULT", F.lit(False)).alias("is_fault"),
    )
    runs = _runs(_runs(rows, "device_id", "_day"), "device_id")
    following = F.lead("first.event_ts").over(Window.partitionBy("device_id").orderBy("first"))
    return runs.withColumn("recovered_at", following).where("is_fault").select(
        "device_id", F.col("first.event_id").alias("first_event_id"), F.col("first.event_ts").alias("started_at"),
        F.col("last_at").alias("last_fault_at"), "recovered_at", "readings", F.col("net_kg").cast("decimal(38,3)").alias("net_kg"),
    )


def shift_consistency_report(staged: DataFrame) -> DataFrame:
    """Per device: readings with a device time and those whose reported
    shift differs from the one implied by the UTC hour."""
    timed = staged.where(F.col("event_ts").isNotNull())
    return timed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~F.col("shift").eqNullSafe(shift_of(F.col("event_ts")))).alias("mismatched"),
    )


def silent_registered_devices(registry: DataFrame, staged: DataFrame) -> DataFrame:
    """Registered scales with no staged reading at all."""
    reporting = staged.select("device_id").distinct()
    return registry.join(reporting, "device_id", "left_anti").select(
        "device_id", "site_id", "scale_type", "retired_on"
    )


def orphan_device_readings(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Staged readings whose device id is not registered (exact match)."""
    parents = registry.select("device_id").distinct()
    return staged.join(parents, "device_id", "left_anti").select("event_id", "device_id", "site_id")


def normalised_device_id(col):
    """Device id with blanks removed (space, tab, line breaks, no-break,
    zero-width and byte-order-mark spaces) and letters upper-cased."""
    return F.upper(F.regexp_replace(col, BLANKS, ""))


def registry_drift_report(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Reporting device ids that are not registered as written but match a
    registered id once case and blanks are ignored, with the registered id
    they stand for and how many staged readings they sent. Works on the
    distinct reporting ids only, so the readings are aggregated once."""
    reporting = staged.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"))
    registered = registry.select(F.col("device_id").alias("registered_device_id"))
    unregistered = reporting.join(registered, reporting["device_id"] == registered["registered_device_id"], "left_anti")
    return unregistered.join(
        registered,
        normalised_device_id(unregistered["device_id"]) == normalised_device_id(registered["registered_device_id"]),
        "inner",
    ).select("device_id", "registered_device_id", "readings")


def accepted_values_report(staged: DataFrame) -> DataFrame:
    """Unexpected site, status and shift codes in staging, with row counts;
    one scan for all three columns."""
    checks = (
        ("site_id", config.KNOWN_SITES),
        ("device_status", config.KNOWN_STATUSES),
        ("shift", config.KNOWN_SHIFTS),
    )
    cells = F.explode(
        F.array(
            *[
                F.when(F.col(c).isNotNull() & ~F.col(c).isin(*vals),
                       F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                for c, vals in checks
            ]
        )
    )
    return (
        staged.select(cells.alias("_cell"))
        .where(F.col("_cell").isNotNull())
        .groupBy("_cell.column_name", "_cell.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def throughput_by_shift(staged: DataFrame) -> DataFrame:
    """Readings, tonnage and faults per site, day and reported shift."""
    return staged.groupBy("site_id", F.to_date("event_ts").alias("event_date"), "shift").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("net_weight_kg").cast("decimal(38,3)").alias("net_kg"),
        F.count_if(F.col("device_status") == "FAULT").alias("fault_readings"),
    )


def material_mix_by_site_day(enriched: DataFrame) -> DataFrame:
    """Tonnage and readings per site, day and material category."""
    return enriched.groupBy("site_id", F.to_date("event_ts").alias("event_date"), "material_category").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("net_weight_kg").cast("decimal(38,3)").alias("net_kg"),
    )


def encode_messages(silver: DataFrame) -> DataFrame:
    """Clean readings as keyed JSON messages for replay into the topic:
    key = device id, value = the twelve payload fields, device time as an
    ISO-8601 UTC instant."""
    iso = F.date_format(F.col("event_ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return silver.select(F.col("device_id").alias("key"), encode_payload(event_ts=iso).alias("value"))


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """How two states of the daily rollup differ: readings and tonnage of every
    site day found in either, 0 where it is absent."""
    def side(daily, name):
        return daily.select("site_id", "event_date", F.col("total_readings").alias(f"readings_{name}"),
                            F.col("total_net_weight_kg").alias(f"net_kg_{name}"))

    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    def total(name, kind):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return both.groupBy("site_id", "event_date").agg(
        total("readings_before", "long"), total("readings_after", "long"),
        total("net_kg_before", "decimal(38,3)"), total("net_kg_after", "decimal(38,3)"),
    )
