"""The landed readings topic and the operational device tables.

Landed message files hold one row per delivery with the broker metadata
(partition, offset, broker time), the message key and the raw JSON value.
Files may hold the same delivery twice; deliveries are identified by
(kafka_partition, kafka_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("max_capacity_kg", T.IntegerType()),
        T.StructField("scale_type", T.StringType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("scd_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("device_status", T.StringType()),
        T.StructField("max_capacity_kg", T.IntegerType()),
        T.StructField("calibration_state", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)

MESSAGES = "scale_messages"
REGISTRY = "device_registry"
DEVICE_HISTORY = "device_versions"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_path(source_dir: str, name: str = "scale_messages") -> str:
    """Path for streaming one landed table file. File streams watch folders
    or glob patterns, so the file name is written as a glob matching exactly
    itself."""
    return f"{source_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed deliveries with a declared schema (no inference)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(source_dir, MESSAGES))


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed message files as a stream, from the earliest file on. Kafka
    offsets are carried in the rows, so the same code serves a Kafka source
    whose value has been cast to string."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(table_path(source_dir, REGISTRY))


def read_device_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path(source_dir, DEVICE_HISTORY))


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """One row per delivery. Rows equal in (kafka_partition, kafka_offset) are
    whole copies, so any one of them stands for the delivery."""
    return messages.dropDuplicates(["kafka_partition", "kafka_offset"])
