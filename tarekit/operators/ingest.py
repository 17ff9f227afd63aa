"""Decode landed deliveries and route them to bronze or the reject table.

Routing is total: every delivery is either accepted or rejected with exactly
one reason, the first rule that applies:

1. ``MALFORMED_JSON``  the value is NULL or not a JSON object
2. ``NULL_KEY_FIELD``  event_id or device_id is NULL
3. ``NEGATIVE_WEIGHT`` gross or tare below 0
4. ``GROSS_LT_TARE``   gross below tare
5. ``UNKNOWN_STATUS``  a status other than OK, CALIB_WARN, FAULT
6. ``UNKNOWN_SHIFT``   a shift other than DAY, EVENING, NIGHT
7. ``OTHER``           gross, tare, status or shift NULL, or a NaN weight

Codes are compared exactly (case and spaces matter). Net weight, site,
material, unit, operator and device time are not checked here; the clean layer
flags them instead.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarekit import config
from tarekit.functions.payload import (
    PAYLOAD_FIELDS,
    WEIGHT_FIELDS,
    decode_payload,
    is_reading_object,
    payload_columns,
    quoted_weights,
)
from tarekit.session import stored

META_COLUMNS = ("kafka_partition", "kafka_offset", "ingest_ts")

# The fifteen bronze columns: broker metadata, then the payload fields.
BRONZE_COLUMNS = META_COLUMNS + PAYLOAD_FIELDS
DECODED_COLUMNS = BRONZE_COLUMNS + ("raw_payload",)
REJECT_COLUMNS = DECODED_COLUMNS + ("reject_reason",)


def decode(messages: DataFrame) -> DataFrame:
    """Landed messages -> broker metadata, the twelve typed payload fields,
    ``raw_payload`` and the internal ``is_json_object`` flag."""
    parsed = messages.select(
        *META_COLUMNS,
        F.col("value").alias("raw_payload"),
        decode_payload(F.col("value")).alias("_payload"),
    )
    # Three projections: parse once, check the shape once, then expand.
    checked = parsed.select(
        "*", is_reading_object(F.col("_payload"), F.col("raw_payload")).alias("is_json_object")
    )
    expanded = checked.select(
        *META_COLUMNS,
        *payload_columns(F.col("_payload"), F.col("raw_payload"), F.col("is_json_object")),
        "is_json_object",
        "raw_payload",
    )
    # Filters on decoded columns (routing, flags) would otherwise be pushed
    # below these projections with the parse inlined into every predicate.
    # A one-row generator keeps the parse and shape checks evaluated once.
    return expanded.select(F.inline(F.array(F.struct(*expanded.columns))))


def decode_readings(messages: DataFrame) -> DataFrame:
    """Public decode: the fifteen bronze columns and the raw text."""
    return decode(messages).select(*DECODED_COLUMNS)


def reject_reason(
    statuses=config.KNOWN_STATUSES, shifts=config.KNOWN_SHIFTS
) -> Column:
    """The reject reason of a decoded row, NULL when the row is accepted.

    NaN never satisfies a comparison here, so a NaN weight falls through to
    ``OTHER`` like a NULL one.
    """
    gross, tare = F.col("gross_weight"), F.col("tare_weight")
    status, shift = F.col("device_status"), F.col("shift")
    gross_nan, tare_nan = F.isnan(gross), F.isnan(tare)
    accepted = F.coalesce(
        gross.isNotNull() & tare.isNotNull() & ~gross_nan & ~tare_nan
        & (gross >= 0) & (tare >= 0) & (gross >= tare)
        & status.isin(*statuses) & shift.isin(*shifts),
        F.lit(False),
    )
    return (
        F.when(~F.col("is_json_object"), F.lit("MALFORMED_JSON"))
        .when(F.col("event_id").isNull() | F.col("device_id").isNull(), F.lit("NULL_KEY_FIELD"))
        .when(
            (~gross_nan & (gross < 0)) | (~tare_nan & (tare < 0)),
            F.lit("NEGATIVE_WEIGHT"),
        )
        .when(~gross_nan & ~tare_nan & (gross < tare), F.lit("GROSS_LT_TARE"))
        .when(status.isNotNull() & ~status.isin(*statuses), F.lit("UNKNOWN_STATUS"))
        .when(shift.isNotNull() & ~shift.isin(*shifts), F.lit("UNKNOWN_SHIFT"))
        .when(~accepted, F.lit("OTHER"))
    )


def route(decoded: DataFrame) -> DataFrame:
    """Decoded rows with ``reject_reason`` (NULL for accepted deliveries)."""
    return decoded.withColumn("reject_reason", reject_reason())


def route_for_layers(messages: DataFrame) -> DataFrame:
    """Decoded and routed messages, copies included, of which only rejects keep
    their raw text: no layer stores that of accepted ones."""
    raw = F.when(F.col("reject_reason").isNotNull(), F.col("raw_payload"))
    return route(decode(messages)).withColumn("raw_payload", raw)


def accepted(routed: DataFrame) -> DataFrame:
    """Bronze rows: accepted deliveries, repeats kept, fifteen columns."""
    return routed.where(F.col("reject_reason").isNull()).select(*BRONZE_COLUMNS)


def rejected(routed: DataFrame) -> DataFrame:
    """Dead-letter rows: decoded columns, raw payload and the reason."""
    return routed.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


def mend_rejects(rejects: DataFrame) -> DataFrame:
    """Dead letters with repairable fields mended, and the ``remaining_reason``
    that routing gives them then, NULL if none.

    Status and shift lose blanks at both ends and are written in capitals;
    weights sent as quoted numbers become numbers. Nothing else changes, so
    malformed payloads and missing ids stay rejected.
    """
    code = lambda name: F.translate(F.trim(F.col(name)), ascii_lowercase, ascii_uppercase).alias(name)
    weight = lambda name: F.coalesce(F.col(name), F.col("_quoted")[name]).alias(name)
    is_object = F.col("reject_reason") != "MALFORMED_JSON"
    read = rejects.withColumn("_quoted", F.when(is_object, quoted_weights(F.col("raw_payload"))))
    mended = {name: weight(name) for name in WEIGHT_FIELDS} | {name: code(name) for name in ("device_status", "shift")}
    columns = [mended.get(name, F.col(name)) for name in BRONZE_COLUMNS]
    return read.select(*columns, "reject_reason", is_object.alias("is_json_object")).withColumn(
        "remaining_reason", reject_reason()).drop("is_json_object")


def landed(routed: DataFrame) -> DataFrame:
    """Every delivery once, with its reason (NULL when accepted)."""
    return routed.select(*REJECT_COLUMNS)


def unlanded(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """The deliveries of ``rows`` that ``landed`` lacks. Copies of a delivery
    share their broker time, so only landed rows inside the span of ``rows``
    are read. Keys alone are compared first, so whole rows only meet the
    deliveries that came again. ``rows`` should be materialised, as it is read
    more than once."""
    keys = ["kafka_partition", "kafka_offset"]
    micros = F.unix_micros("ingest_ts")
    first, last = rows.agg(F.min(micros), F.max(micros)).first()
    near = F.col("ingest_ts").isNull()
    if first is not None:
        near = near | F.col("ingest_ts").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    again = stored(rows.select(*keys).join(landed.where(near).select(*keys), keys, "left_semi"), "landed-again")
    return rows.join(again, keys, "left_anti")
