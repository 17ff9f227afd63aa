"""Declared schemas of the warehouse tables that are read back from storage."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _L, _TS, _B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.BooleanType()

_BRONZE_FIELDS = [
    ("kafka_partition", _I), ("kafka_offset", _L), ("ingest_ts", _TS),
    ("event_id", _S), ("device_id", _S), ("site_id", _S), ("material_code", _S),
    ("gross_weight", _D), ("tare_weight", _D), ("net_weight", _D), ("unit_of_measure", _S),
    ("device_status", _S), ("operator_id", _S), ("shift", _S), ("event_ts", _S),
]

BRONZE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in _BRONZE_FIELDS])
REJECT_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields) + [T.StructField("raw_payload", _S), T.StructField("reject_reason", _S)]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(n, t)
        for n, t in [
            ("event_id", _S), ("device_id", _S), ("site_id", _S), ("material_code", _S),
            ("gross_weight", _D), ("tare_weight", _D), ("net_weight", _D), ("unit_of_measure", _S),
            ("device_status", _S), ("operator_id", _S), ("shift", _S), ("event_ts", _TS),
            ("kafka_partition", _I), ("kafka_offset", _L), ("ingest_ts", _TS),
            ("dq_gross_ok", _B), ("dq_net_matches", _B), ("is_late", _B), ("silver_ts", _TS),
        ]
    ]
)
