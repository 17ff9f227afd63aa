"""Streaming jobs over the landed topic.

* ``start_bronze_routing``: decode and route continuously; two queries (one
  per sink, each with its own checkpoint) append accepted deliveries to
  bronze and rejects to the dead-letter table. Sinks skip deliveries already
  landed, so a batch replayed after a failure writes nothing twice.
* ``start_silver``: follows bronze and keeps the first arrival of every
  reading in keyed state that never expires; late readings are never dropped.
  The upsert logs its changes, which downstream streams read.
* ``start_throughput_5m``: native windowed aggregation over the change log
  with an event-time watermark bounding state; updated windows are merged
  into a table.
* ``start_site_daily`` / ``start_weight_anomalies``: exact rollups kept
  current by recomputing (or counting) the groups each micro-batch touches.
* ``start_late_arrivals``: late readings per site and hour, from the same log.
* ``start_reject_monitor``: hourly accepted/rejected counts on broker time.
* ``start_bounded_dedup``: silver whose dedup state expires behind an
  arrival-time watermark, for bounded memory at the cost of exactness.

Every job takes a warehouse, a checkpoint folder and a trigger; with
``available_now=True`` it processes all input and stops, which is also how a
catch-up run after an outage works.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarekit import config
from tarekit.functions.times import to_wall_clock
from tarekit.operators import clean, incremental, ingest, reports, rollups
from tarekit.plans.jobs import BRONZE, REJECTS
from tarekit.plans.silver_table import CHANGE_SCHEMA, CHANGES, create_silver, read_silver, upsert_micro_batch
from tarekit.schemas import BRONZE_SCHEMA, REJECT_SCHEMA, SILVER_SCHEMA
from tarekit.session import stored
from tarekit.sources.landing import distinct_deliveries
from tarekit.sources.warehouse import CODEC, Warehouse

SILVER_CHANGES = ("silver", "weigh_readings_admitted")
KEYS = ["kafka_partition", "kafka_offset"]


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, name: str, checkpoint: str, handler, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name).outputMode(output_mode)
        .option("checkpointLocation", checkpoint).foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def with_ingest_watermark(stream: DataFrame, delay: str = config.INGEST_WATERMARK) -> DataFrame:
    """Declare the watermark on broker time. Only stateful operators use it;
    routing and silver have none, so it drops nothing there."""
    return stream.withWatermark("ingest_ts", delay)


def routed_stream(messages: DataFrame) -> DataFrame:
    """Decoded and routed deliveries with the declared watermark."""
    return with_ingest_watermark(ingest.route(ingest.decode(messages)))


def _append_unlanded(wh: Warehouse, rows: DataFrame, table, schema) -> None:
    rows, landed = stored(rows, "batch", CODEC), wh.read_append(*table, schema)
    if not landed.isEmpty():
        rows = ingest.unlanded(rows, landed)
    wh.append(clean.among_repeats(rows, KEYS, distinct_deliveries), *table)


def start_bronze_routing(messages: DataFrame, wh: Warehouse, checkpoint: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    wh.create_layers({BRONZE: BRONZE_SCHEMA, REJECTS: REJECT_SCHEMA})
    routed = routed_stream(messages)

    def to_bronze(batch: DataFrame, _batch_id: int) -> None:
        _append_unlanded(wh, ingest.accepted(batch), BRONZE, BRONZE_SCHEMA)

    def to_rejects(batch: DataFrame, _batch_id: int) -> None:
        _append_unlanded(wh, ingest.rejected(batch), REJECTS, REJECT_SCHEMA)

    return [
        _start(routed, "bronze_sink", f"{checkpoint}/bronze", to_bronze, available_now),
        _start(routed, "reject_sink", f"{checkpoint}/rejects", to_rejects, available_now),
    ]


def bronze_stream(wh: Warehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted deliveries as they are appended to bronze."""
    reader = wh.spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(wh.path(*BRONZE))


def first_arrivals(bronze: DataFrame) -> DataFrame:
    """The earliest arrival of each event id so far, as keyed state that never
    expires. ``_changed`` tells that the latest micro-batch brought it, and
    ``_replaces`` that the id was known before.

    Rows are dealt by id before they are grouped, as grouping whole rows sorts
    them: a dealt part stays small enough for memory, a scanned file may not."""
    rest = [c for c in ingest.BRONZE_COLUMNS if c not in (*clean.ARRIVAL_ORDER, "event_id")]
    # Within a micro-batch, the current time is one fixed value, also when it is replayed.
    seen = bronze.withColumn("_seen", F.current_timestamp()).repartition("event_id")
    state = seen.groupBy("event_id").agg(
        F.min(F.struct(*clean.ARRIVAL_ORDER, *rest, "_seen")).alias("_first"),
        F.min("_seen").alias("_known_since"), F.max("_seen").alias("_now"))
    return state.select("event_id", "_first.*", (F.col("_first._seen") == F.col("_now")).alias("_changed"),
                        (F.col("_known_since") < F.col("_now")).alias("_replaces"))


def start_silver(wh: Warehouse, checkpoint: str, available_now: bool = True, silver_ts=None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bronze stream -> first arrival per event id -> silver upsert, which also
    logs every change for the streams below.

    The first arrivals are kept in RocksDB, beside the checkpoint, so a
    micro-batch reads silver only if an earlier arrival replaces a stored row.
    """
    wh.create_layers({BRONZE: BRONZE_SCHEMA})
    create_silver(wh)
    stamp = silver_ts if silver_ts is not None else clean.processing_stamp_from_arrival(config.SILVER_STAMP_DELAY_S)
    stream = hashlib.md5(checkpoint.encode()).hexdigest()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(wh, stream, batch_id, clean.enrich(batch, stamp, keep=("_changed", "_replaces")))

    before = wh.spark.conf.get(STATE_STORE, None)
    wh.spark.conf.set(STATE_STORE, ROCKSDB)
    try:  # a query keeps the settings that it was started with
        return _start(first_arrivals(bronze_stream(wh, max_files_per_trigger)), "silver_upsert", checkpoint, upsert, available_now, output_mode="update")
    finally:
        wh.spark.conf.set(STATE_STORE, before) if before else wh.spark.conf.unset(STATE_STORE)


def silver_change_stream(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Silver's changes as a stream: ``change`` is 1 for a row that came and -1
    for one that was replaced."""
    return spark.readStream.schema(CHANGE_SCHEMA).parquet(wh.path(*CHANGES))


def _staged_instants(silver_rows: DataFrame) -> DataFrame:
    """Staging filter and decimal weights, keeping instants (a watermark
    needs a timestamp with time zone)."""
    return silver_rows.where(F.col("dq_gross_ok") & F.col("dq_net_matches")).select(
        "site_id", "device_id", "device_status", "material_code", "is_late", "event_ts", "change",
        F.col("net_weight").try_cast(clean.WEIGHT_DECIMAL).alias("net_weight_kg"),
    )


STREAM_THROUGHPUT = ("stream", "throughput_5m")
STREAM_DAILY = ("stream", "site_daily")
STREAM_REJECTS = ("stream", "reject_monitor")
STREAM_ANOMALIES = ("stream", "weight_anomalies")
STREAM_LATE = ("stream", "late_arrivals")
MONITORED = ("stream", "monitored_deliveries")
MONITORED_SCHEMA = "kafka_partition int, kafka_offset long, ingest_ts timestamp, accepted boolean"

# Columns of the maintained tables, for a landing without any message.
STREAM_COLUMNS = {
    STREAM_THROUGHPUT: "site_id string, window_start timestamp_ntz, window_end timestamp_ntz, reading_count long, "
                       "total_net_weight_kg decimal(38,3), avg_net_weight_kg decimal(12,3), fault_count long, late_count long",
    STREAM_DAILY: "site_id string, event_date date, total_readings long, total_net_weight_kg decimal(38,3), "
                  "avg_net_weight_kg decimal(12,3), max_net_weight_kg decimal(12,3), active_devices long, "
                  "distinct_materials long, fault_readings long, late_readings long",
    STREAM_REJECTS: "hour_start timestamp, accepted long, rejected long, reject_rate double",
    STREAM_ANOMALIES: "device_id string, readings long, out_of_range long, over_capacity long, anomalies long",
    STREAM_LATE: "site_id string, hour_start timestamp, readings long, late_readings long",
}


def read_maintained(wh: Warehouse, table) -> DataFrame:
    """A table that a stream maintains; empty before its first micro-batch."""
    return wh.read(*table) if wh.has_table(*table) else wh.spark.createDataFrame([], STREAM_COLUMNS[table])


def _merge_into(wh: Warehouse, table, rows: DataFrame, keys, count: str | None = None, replaced: DataFrame | None = None) -> None:
    """Merge a micro-batch's groups; those whose ``count`` fell to 0 go."""
    rows = stored(rows, "groups")
    merged = incremental.merge_by_key(read_maintained(wh, table), rows, keys, replaced) if wh.has_table(*table) else rows
    if count:
        merged = merged.where(F.col(count) > 0)
    wh.write_version(merged.repartition(*keys), *table)


def start_throughput_5m(spark: SparkSession, wh: Warehouse, checkpoint: str, delay: str = "4 days",
                        available_now: bool = True) -> StreamingQuery:
    """Windowed rollup with a watermark of ``delay`` behind the newest device
    time; a reading whose window already closed is dropped."""
    staged = _staged_instants(silver_change_stream(spark, wh)).where(F.col("event_ts").isNotNull())
    width = config.THROUGHPUT_WINDOW_SECONDS
    agg = (
        staged.withWatermark("event_ts", delay)
        .groupBy("site_id", F.window("event_ts", f"{width} seconds"))
        .agg(
            F.sum("change").alias("reading_count"),
            F.sum(F.when(F.col("change") > 0, F.col("net_weight_kg")).otherwise(-F.col("net_weight_kg"))).alias("_total"),
            F.sum(F.when(F.col("device_status") == "FAULT", F.col("change")).otherwise(0)).alias("fault_count"),
            F.sum(F.when(F.col("is_late"), F.col("change")).otherwise(0)).alias("late_count"),
        )
    )

    def merge(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(
            "site_id",
            to_wall_clock(F.col("window.start")).alias("window_start"),
            to_wall_clock(F.col("window.end")).alias("window_end"),
            "reading_count",
            F.col("_total").cast(rollups.TOTAL_DECIMAL).alias("total_net_weight_kg"),
            rollups.average_kg(F.col("_total"), F.nullif(F.col("reading_count"), F.lit(0))).alias("avg_net_weight_kg"),
            "fault_count",
            "late_count",
        )
        _merge_into(wh, STREAM_THROUGHPUT, rows, ["site_id", "window_start"], "reading_count")

    return _start(agg, "throughput_5m", checkpoint, merge, available_now, output_mode="update")


def start_site_daily(spark: SparkSession, wh: Warehouse, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Exact daily rollup: each micro-batch recomputes the site-days it
    touches from all staged silver rows, so distinct counts stay exact and
    late readings of any age are folded in."""
    changes = silver_change_stream(spark, wh)

    def refresh(batch: DataFrame, _batch_id: int) -> None:
        keys = ["site_id", "event_date"]
        staged = rollups.daily_group_keys(clean.stage_readings(read_silver(wh)))
        groups = stored(rollups.daily_group_keys(clean.stage_readings(batch)).select(*keys).distinct(), "touched")
        rows = rollups.daily_measures(incremental.touched_rows(staged, groups, keys))
        _merge_into(wh, STREAM_DAILY, rows, keys, replaced=groups)

    return _start(changes, "site_daily", checkpoint, refresh, available_now)


def start_weight_anomalies(spark: SparkSession, wh: Warehouse, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Per-device anomaly counts over silver's changes."""
    counts = reports.weight_anomalies(silver_change_stream(spark, wh), F.col("change"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        _merge_into(wh, STREAM_ANOMALIES, batch, ["device_id"], "readings")

    return _start(counts, "weight_anomalies", checkpoint, merge, available_now, output_mode="update")


def start_late_arrivals(spark: SparkSession, wh: Warehouse, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Silver readings and late ones per site and broker-time hour. A reading
    whose earlier arrival is read later moves to that arrival's group."""
    counts = silver_change_stream(spark, wh).groupBy(
        "site_id", F.date_trunc("hour", "ingest_ts").alias("hour_start")
    ).agg(
        F.sum("change").alias("readings"),
        F.sum(F.when(F.col("is_late"), F.col("change")).otherwise(0)).alias("late_readings"),
    )

    def merge(batch: DataFrame, _batch_id: int) -> None:
        _merge_into(wh, STREAM_LATE, batch, ["site_id", "hour_start"], "readings")

    return _start(counts, "late_arrivals", checkpoint, merge, available_now, output_mode="update")


def start_reject_monitor(messages: DataFrame, wh: Warehouse, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Accepted and rejected deliveries per broker-time hour. Files may come in
    any order, so no operator drops rows behind the watermark: each micro-batch
    notes its new deliveries and counts the hours that they touch again."""
    wh.create_folder(*MONITORED)
    routed = routed_stream(messages).select(*KEYS, "ingest_ts", F.col("reject_reason").isNull().alias("accepted"))

    def noted() -> DataFrame:
        return wh.spark.read.schema(MONITORED_SCHEMA).parquet(wh.path(*MONITORED))

    def recount(batch: DataFrame, _batch_id: int) -> None:
        batch = stored(batch.dropDuplicates(KEYS), "batch")
        wh.append(ingest.unlanded(batch, noted()), *MONITORED)
        hour = F.date_trunc("hour", "ingest_ts")
        seconds = F.unix_seconds(hour)
        first, last = batch.agg(F.min(seconds), F.max(seconds)).first()
        if first is None:
            return
        span = (F.col("ingest_ts") >= F.timestamp_seconds(F.lit(first))) & (
            F.col("ingest_ts") < F.timestamp_seconds(F.lit(last + 3600)))
        counts = noted().where(span).groupBy(hour.alias("hour_start")).agg(
            F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
        touched = batch.select(hour.alias("hour_start")).distinct()
        rows = counts.join(touched, "hour_start", "left_semi").withColumn(
            "reject_rate", F.col("rejected").cast("double") / (F.col("accepted") + F.col("rejected")).cast("double"))
        _merge_into(wh, STREAM_REJECTS, rows, ["hour_start"])

    return _start(routed, "reject_monitor", checkpoint, recount, available_now)


def start_bounded_dedup(messages: DataFrame, wh: Warehouse, checkpoint: str, retention: str = "1 hour",
                        available_now: bool = True, table=("silver", "weigh_readings_bounded")) -> StreamingQuery:
    """Silver with bounded dedup state: an event id is remembered until the
    arrival-time watermark passes ``retention`` after its first arrival; a
    repeat arriving later is admitted again. Within one micro-batch the
    surviving copy is arbitrary. Late device times are still kept."""
    wh.create_layers({table: SILVER_SCHEMA})
    accepted = ingest.accepted(ingest.route(ingest.decode(messages))).withWatermark("ingest_ts", retention)
    firsts = accepted.dropDuplicatesWithinWatermark(["event_id"])
    enriched = clean.enrich(firsts, clean.processing_stamp_from_arrival(config.SILVER_STAMP_DELAY_S))

    def append(batch: DataFrame, _batch_id: int) -> None:
        landed = wh.read_append(*table, SILVER_SCHEMA).select(*KEYS)
        wh.append(batch.join(landed, KEYS, "left_anti"), *table)

    return _start(enriched, "bounded_dedup", checkpoint, append, available_now)


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for catch-up queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
