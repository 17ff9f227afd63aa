"""Time parsing and time buckets. All instants are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarekit import config

# Device time: date, 'T' or one space, HH:MM:SS, an optional fraction of 1 to
# 9 digits and an optional zone (Z or +HH:MM / -HH:MM); no zone means UTC.
_ISO_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
)


def parse_event_time(text: Column) -> Column:
    """ISO-8601 device time as an instant truncated to whole seconds.

    Impossible dates or times, bare times, other text and NULL give NULL.
    The fraction is dropped before parsing, which truncates because zone
    offsets are whole minutes.
    """
    zone = F.regexp_extract(text, _ISO_INSTANT, 3)
    normalised = F.concat(
        F.regexp_extract(text, _ISO_INSTANT, 1),
        F.lit(" "),
        F.regexp_extract(text, _ISO_INSTANT, 2),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(
        text.rlike(_ISO_INSTANT),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def to_wall_clock(ts: Column) -> Column:
    """An instant as a UTC wall-clock time without zone (session zone UTC)."""
    return ts.cast("timestamp_ntz")


def bucket_start(ts: Column, width_seconds: int) -> Column:
    """Start of the aligned ``width_seconds`` bucket holding ``ts``, counted
    from midnight UTC; works on instants and wall-clock times alike and keeps
    NULL as NULL."""
    width_us = width_seconds * 1_000_000
    micros = F.unix_micros(ts.cast("timestamp"))
    start = F.timestamp_micros(F.floor(micros / F.lit(width_us)).cast("long") * F.lit(width_us))
    return start.cast("timestamp_ntz")


def shift_of(ts: Column) -> Column:
    """Shift implied by the UTC hour: [6, 14) DAY, [14, 22) EVENING, else NIGHT."""
    hour = F.hour(ts)
    return (
        F.when(ts.isNull(), F.lit(None))
        .when(
            (hour >= config.DAY_SHIFT_START_HOUR) & (hour < config.EVENING_SHIFT_START_HOUR),
            F.lit("DAY"),
        )
        .when(
            (hour >= config.EVENING_SHIFT_START_HOUR) & (hour < config.NIGHT_SHIFT_START_HOUR),
            F.lit("EVENING"),
        )
        .otherwise(F.lit("NIGHT"))
    )


def ntz_literal(value) -> Column:
    """A wall-clock literal (``datetime`` or ISO text) as ``timestamp_ntz``."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_literal(value) -> Column:
    """A UTC instant literal (``datetime`` or ISO text without zone)."""
    return ntz_literal(value).cast("timestamp")
