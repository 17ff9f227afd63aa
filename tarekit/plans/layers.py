"""Bronze and silver layers computed from the landed topic.

These readers return lazy DataFrames; nothing is collected. The decode runs
once per row inside the JVM; the only shuffles are the delivery dedup (for
bronze and reject outputs) and the event-id dedup (for silver), both keyed on
well-spread ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarekit import config
from tarekit.functions.times import parse_event_time
from tarekit.operators import clean, ingest
from tarekit.session import use_utc
from tarekit.sources.landing import distinct_deliveries, read_messages


def _silver_stamp():
    return clean.processing_stamp_from_arrival(config.SILVER_STAMP_DELAY_S)


def routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery once, decoded, with its reject reason."""
    use_utc(spark)
    return ingest.route(ingest.decode(distinct_deliveries(read_messages(spark, source_dir))))


def routed_with_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded and routed rows as landed, copies included. Copies of a
    delivery are identical, so first-arrival selection over these rows gives
    the same result as over distinct deliveries without an extra shuffle."""
    use_utc(spark)
    return ingest.route(ingest.decode(read_messages(spark, source_dir)))


def decode_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivery: broker metadata, twelve typed fields, raw text."""
    use_utc(spark)
    return ingest.decode_readings(distinct_deliveries(read_messages(spark, source_dir)))


def accepted_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze: deliveries that pass routing, repeats kept."""
    return ingest.accepted(routed(spark, source_dir))


def rejected_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dead letters: failing deliveries with the first reason that applies."""
    return ingest.rejected(routed(spark, source_dir))


def landed_and_routed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery once with its reason, NULL for accepted ones."""
    return ingest.landed(routed(spark, source_dir))


def parse_event_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device time text and its parsed instant for every delivery."""
    decoded = decode_readings(spark, source_dir)
    return decoded.select(
        "kafka_partition",
        "kafka_offset",
        F.col("event_ts").alias("event_ts_raw"),
        parse_event_time(F.col("event_ts")).alias("event_ts"),
    )


def first_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One accepted delivery per event id: the earliest arrival."""
    bronze = ingest.accepted(routed_with_copies(spark, source_dir))
    return clean.first_arrival(bronze).select(
        *[c for c in ingest.PAYLOAD_FIELDS], "kafka_partition", "kafka_offset", "ingest_ts"
    )


def silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean layer: first arrivals with typed time and quality flags."""
    bronze = ingest.accepted(routed_with_copies(spark, source_dir))
    return clean.silver_readings(bronze, _silver_stamp())


def staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging: silver rows passing both weight flags, decimal weights."""
    return clean.stage_readings(silver(spark, source_dir))
