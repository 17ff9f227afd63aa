"""The clean (silver) layer and the staging view over it.

Silver keeps the earliest arrival of every reading id, types the device time
and adds three quality flags; flagged and late rows are kept. Staging keeps
the rows that pass both weight flags, with weights as three-decimal numbers
and times as UTC wall-clock values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarekit import config
from tarekit.functions.times import parse_event_time, to_wall_clock
from tarekit.session import stored

ARRIVAL_ORDER = ("ingest_ts", "kafka_partition", "kafka_offset")

SILVER_COLUMNS = (
    "event_id", "device_id", "site_id", "material_code",
    "gross_weight", "tare_weight", "net_weight", "unit_of_measure",
    "device_status", "operator_id", "shift", "event_ts",
    "kafka_partition", "kafka_offset", "ingest_ts",
    "dq_gross_ok", "dq_net_matches", "is_late", "silver_ts",
)

STAGED_COLUMNS = (
    "event_id", "device_id", "site_id", "material_code", "unit_of_measure",
    "device_status", "operator_id", "shift",
    "gross_weight_kg", "tare_weight_kg", "net_weight_kg",
    "event_ts", "ingest_ts", "dq_gross_ok", "dq_net_matches", "is_late", "silver_ts",
)

WEIGHT_DECIMAL = "decimal(12,3)"

# Digests of keys that are broadcast at most: about 80 MB.
MOST_REPEATED_KEYS = 10_000_000


def first_arrival(rows: DataFrame, key: str = "event_id", order=ARRIVAL_ORDER) -> DataFrame:
    """One row per ``key``: the earliest by ``order`` (ingest time, then
    partition, then offset). Whole copies of one delivery tie completely and
    are identical, so no prior delivery dedup is needed.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key repeated many times within a task ships one row.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    return rows.withColumn("_arrival_rank", F.row_number().over(w)).where(
        F.col("_arrival_rank") == 1
    ).drop("_arrival_rank")


def among_repeats(rows: DataFrame, keys: Sequence[str], choose: Callable[[DataFrame], DataFrame],
                  most: int = MOST_REPEATED_KEYS) -> DataFrame:
    """``choose(rows)``, where ``choose`` keeps one row of those with equal
    ``keys``. Most keys occur once, so only digests of the keys are shuffled to
    find the others, and whole rows only where keys repeat. With more than
    ``most`` repeated keys, which are too many to broadcast, all rows are.
    ``rows`` should be materialised, as it is read more than once."""
    marked = rows.withColumn("_digest", F.xxhash64(*keys))
    repeated = stored(marked.groupBy("_digest").count().where("count > 1").select("_digest"), "repeated-keys")
    if repeated.count() > most:
        return choose(rows)
    repeats = marked.join(F.broadcast(repeated), "_digest", "left_semi").drop("_digest")
    return marked.join(F.broadcast(repeated), "_digest", "left_anti").drop("_digest").unionByName(choose(repeats))


def processing_stamp_from_arrival(seconds: int = 1) -> Column:
    """``silver_ts`` derived from the broker time, standing in for the
    processing clock so reruns are reproducible."""
    return F.col("ingest_ts") + F.expr(f"INTERVAL {int(seconds)} SECONDS")


def gross_ok(lo: float = config.GROSS_MIN_KG, hi: float = config.GROSS_MAX_KG) -> Column:
    return F.col("gross_weight").between(F.lit(lo), F.lit(hi))


def net_matches(tol: float = config.NET_TOLERANCE_KG) -> Column:
    return F.abs(F.col("net_weight") - (F.col("gross_weight") - F.col("tare_weight"))) < F.lit(tol)


def is_late(grace_seconds: int = config.LATE_AFTER_SECONDS) -> Column:
    return F.col("ingest_ts") > F.col("event_ts") + F.expr(f"INTERVAL {int(grace_seconds)} SECONDS")


def enrich(rows: DataFrame, silver_ts: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze columns -> silver columns: typed device time, the three flags
    and the processing stamp (the current time unless given). Columns to
    ``keep`` follow as they are."""
    stamp = silver_ts if silver_ts is not None else F.current_timestamp()
    typed = rows.withColumn("event_ts", parse_event_time(F.col("event_ts")))
    return typed.select(
        *[c for c in SILVER_COLUMNS if c not in ("dq_gross_ok", "dq_net_matches", "is_late", "silver_ts")],
        gross_ok().alias("dq_gross_ok"),
        net_matches().alias("dq_net_matches"),
        is_late().alias("is_late"),
        stamp.alias("silver_ts"),
        *keep,
    ).select(*SILVER_COLUMNS, *keep)


def silver_readings(bronze: DataFrame, silver_ts: Column | None = None) -> DataFrame:
    """First arrival per event id, then enrichment."""
    return enrich(first_arrival(bronze), silver_ts)


def silver_readings_of_stored(bronze: DataFrame, silver_ts: Column | None = None) -> DataFrame:
    """:func:`silver_readings` of materialised rows, which only moves repeats."""
    return enrich(among_repeats(bronze, ["event_id"], first_arrival), silver_ts)


def stage_readings(silver: DataFrame) -> DataFrame:
    """Rows passing both weight flags (NULL fails); weights as decimal(12,3)
    rounded half up; times as UTC wall clock; broker position dropped."""
    return silver.where(F.col("dq_gross_ok") & F.col("dq_net_matches")).select(
        "event_id", "device_id", "site_id", "material_code", "unit_of_measure",
        "device_status", "operator_id", "shift",
        F.col("gross_weight").try_cast(WEIGHT_DECIMAL).alias("gross_weight_kg"),
        F.col("tare_weight").try_cast(WEIGHT_DECIMAL).alias("tare_weight_kg"),
        F.col("net_weight").try_cast(WEIGHT_DECIMAL).alias("net_weight_kg"),
        to_wall_clock(F.col("event_ts")).alias("event_ts"),
        to_wall_clock(F.col("ingest_ts")).alias("ingest_ts"),
        "dq_gross_ok", "dq_net_matches", "is_late",
        to_wall_clock(F.col("silver_ts")).alias("silver_ts"),
    )
