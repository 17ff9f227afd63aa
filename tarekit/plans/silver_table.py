"""The stored silver table and the log of its changes.

Every upsert first logs what it is about to change, under its own number, and
then changes the table. A row enters the log with ``change`` 1; the row it
replaces, if any, follows with -1. Sums over ``change`` therefore stay right
when an earlier arrival moves a reading to another site or hour, and a later
job finds its new input by upsert number, however old the broker times are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarekit.operators import clean, incremental
from tarekit.schemas import SILVER_SCHEMA
from tarekit.session import stored
from tarekit.sources.warehouse import CODEC, Warehouse

SILVER = ("silver", "weigh_readings_clean")
SILVER_PARTITIONS = ("site_id", "device_status")
CHANGES = ("silver", "changes")
APPLIED = ("silver", "changes_applied")
WRITERS = ("silver", "writers")

# Partition folders cannot tell an empty site from a missing one, so the exact text is kept in the files.
SITE_TEXT = "site_text"
STORED_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField(SITE_TEXT, T.StringType())])
CHANGE_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [T.StructField("change", T.IntegerType()), T.StructField("upsert", T.LongType())]
)


def _rows_to_store(rows: DataFrame) -> DataFrame:
    """With the exact site, and spread so that file counts follow data size."""
    return rows.withColumn(SITE_TEXT, F.col("site_id")).hint("rebalance", *SILVER_PARTITIONS)


def create_silver(wh: Warehouse) -> None:
    """An empty silver table and change log, unless they exist."""
    wh.create_layers()
    wh.create_folder(*CHANGES)
    if not wh.has_table(*SILVER):
        wh.write_version(wh.spark.createDataFrame([], STORED_SCHEMA), *SILVER, partition_by=SILVER_PARTITIONS)


def read_silver(wh: Warehouse) -> DataFrame:
    return wh.read(*SILVER, schema=STORED_SCHEMA).withColumn("site_id", F.col(SITE_TEXT)).select(*clean.SILVER_COLUMNS)


def last_upsert(wh: Warehouse) -> int:
    """Number of the newest logged upsert, 0 if there is none."""
    return max(wh.partition_numbers(*CHANGES, "upsert"), default=0)


def changes_after(wh: Warehouse, upsert: int) -> DataFrame:
    """Logged changes of later upserts; only their folders are read."""
    return wh.read_append(*CHANGES, CHANGE_SCHEMA).where(F.col("upsert") > upsert)


def _apply(wh: Warehouse, upsert: int, replaced: DataFrame | None) -> None:
    """Bring a logged upsert into the table, where the ids in ``replaced`` go first."""
    rows = _rows_to_store(changes_after(wh, upsert - 1).where("change = 1").select(*clean.SILVER_COLUMNS))
    if replaced is None:
        wh.append_to_version(rows, *SILVER, partition_by=SILVER_PARTITIONS)
    else:  # Rows that stay are already laid out by partition, so only new ones are spread.
        kept = read_silver(wh).withColumn(SITE_TEXT, F.col("site_id"))
        wh.write_version(incremental.merge_by_key(kept, rows, ["event_id"], replaced), *SILVER, partition_by=SILVER_PARTITIONS)
    wh.create_folder(*APPLIED, f"upsert={upsert}")


def _finish_last(wh: Warehouse) -> int:
    """Number of the newest logged upsert. One that stopped after logging its
    changes is applied first."""
    create_silver(wh)
    last = last_upsert(wh)
    if last and last not in wh.partition_numbers(*APPLIED, "upsert"):
        _apply(wh, last, replaced=changes_after(wh, last - 1).select("event_id").distinct())
    return last


def _log_and_apply(wh: Warehouse, last: int, fresh: DataFrame, earlier: DataFrame | None = None) -> None:
    """Log rows that are new or take the place of a stored one, then change the
    table. ``earlier`` holds the ids of the latter; only they read stored rows."""
    changes = fresh.select(*clean.SILVER_COLUMNS).withColumn("change", F.lit(1))
    if earlier is not None and earlier.isEmpty():
        earlier = None
    if earlier is not None:
        changes = changes.unionByName(read_silver(wh).join(earlier, "event_id", "left_semi").withColumn("change", F.lit(-1)))
    wh.append(changes.withColumn("upsert", F.lit(last + 1).cast("long")), *CHANGES, partition_by=("upsert",))
    if last_upsert(wh) > last:
        _apply(wh, last + 1, replaced=earlier)


def _known_arrivals(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """``_id`` and ``_arrival`` of the stored readings that ``batch`` may bring
    again. Digests of the ids find them, so that a batch doesn't move the ids
    of the whole table; ids with equal digests are told apart by the caller.
    The log is read, as it has fewer files than the table; the earliest arrival
    logged for an id is the one that the table holds."""
    digest = F.xxhash64("event_id").alias("_digest")
    logged = changes_after(wh, 0).where("change = 1")
    shared = stored(logged.select(digest).join(batch.select(digest), "_digest", "left_semi"), "shared-digests")
    again = logged.select("event_id", F.struct(*clean.ARRIVAL_ORDER).alias("_arrival"), digest).join(shared, "_digest", "left_semi")
    return stored(again.groupBy(F.col("event_id").alias("_id")).agg(F.min("_arrival").alias("_arrival")), "known-arrivals")


def upsert_silver(wh: Warehouse, batch: DataFrame) -> None:
    """Upsert enriched first arrivals into the silver table on event_id.

    A new id is inserted; a stored id is replaced only by a strictly earlier
    arrival, so repeats and reruns change nothing. Inserts go into the current
    version; a replacement writes a new version, which also removes the old
    row from its old (site, status) partition. An upsert that stopped after
    logging its changes is finished first.
    """
    last = _finish_last(wh)
    wh.create_folder(*WRITERS, f"any={last + 1}")
    if not last:
        _log_and_apply(wh, last, batch)
        return
    batch = stored(batch.select(*clean.SILVER_COLUMNS), "silver-batch", CODEC)
    compared = batch.join(_known_arrivals(wh, batch), F.col("event_id") == F.col("_id"), "left")
    is_earlier = F.struct(*clean.ARRIVAL_ORDER) < F.col("_arrival")
    earlier = stored(compared.where(is_earlier).select("event_id"), "earlier-arrivals")
    _log_and_apply(wh, last, compared.where(F.col("_id").isNull() | is_earlier), earlier)


def upsert_micro_batch(wh: Warehouse, stream: str, batch_id: int, firsts: DataFrame) -> None:
    """Upsert what a stream's keyed state found: its first arrivals with
    ``_changed`` if this micro-batch brought them and ``_replaces`` if the id
    was known before.

    The stream's state knows every stored id only if the stream alone has
    written silver. Otherwise the rows are compared with the table, as in
    :func:`upsert_silver`. Every upsert notes its writer beforehand, and a
    stream's its micro-batch too, so one that is replayed after its changes
    were logged isn't logged again. One writer at a time is assumed.
    """
    last = _finish_last(wh)
    layer, notes = WRITERS
    own = set(wh.partition_numbers(*WRITERS, stream)) - set(wh.partition_numbers(*WRITERS, "any"))
    if last in own and batch_id in wh.partition_numbers(layer, f"{notes}/{stream}={last}", "batch"):
        return
    if any(n not in own for n in range(1, last + 1)):
        upsert_silver(wh, firsts)
        return
    wh.create_folder(*WRITERS, f"{stream}={last + 1}/batch={batch_id}")
    firsts = firsts.where("_changed")
    if not last:
        _log_and_apply(wh, last, firsts)
        return
    firsts = stored(firsts, "silver-changes", CODEC)
    _log_and_apply(wh, last, firsts, stored(firsts.where("_replaces").select("event_id"), "earlier-arrivals"))
