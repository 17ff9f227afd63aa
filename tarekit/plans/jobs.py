"""Warehouse jobs: batch ingest, silver upserts, the gold refresh and the
end-to-end rebuild. Each writes Parquet tables under a warehouse root (a new
folder under the shared checkpoint root when none is given) and returns a
DataFrame read back from what it wrote.

Reruns are no-ops: ingest appends only deliveries not yet landed, silver
admits a reading only for a new id or a strictly earlier arrival, and gold
folds in only what silver changed since the last refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarekit import config
from tarekit.functions.times import ntz_literal
from tarekit.operators import checks, clean, dimensions, incremental, ingest, rollups
from tarekit.operators.facts import fact_weighments
from tarekit.operators.history import scd2_snapshot
from tarekit.plans import layers
from tarekit.plans.silver_table import changes_after, create_silver, last_upsert, read_silver, upsert_silver
from tarekit.session import scratch_dir, stored, use_utc, write_partitions_unsorted
from tarekit.sources.landing import distinct_deliveries, read_device_history, read_messages
from tarekit.sources.warehouse import CODEC, Warehouse
from tarekit.schemas import BRONZE_SCHEMA, REJECT_SCHEMA

BRONZE = ("bronze", "weigh_readings_raw")
REJECTS = ("bronze", "weigh_readings_reject")


def open_warehouse(spark: SparkSession, warehouse_root: str | None) -> Warehouse:
    use_utc(spark)
    write_partitions_unsorted(spark)
    return Warehouse(spark, warehouse_root or scratch_dir(spark, "warehouse"))


# -- ingest -----------------------------------------------------------------

def land_routed(wh: Warehouse, routed: DataFrame) -> DataFrame:
    """Append deliveries not landed before: accepted ones to bronze, the rest
    to the reject table with reason and raw payload. ``routed`` should be
    materialised."""
    wh.create_layers({BRONZE: BRONZE_SCHEMA, REJECTS: REJECT_SCHEMA})
    create_silver(wh)
    columns = ["kafka_partition", "kafka_offset", "ingest_ts"]
    landed = wh.read_append(*BRONZE, BRONZE_SCHEMA).select(*columns).unionByName(
        wh.read_append(*REJECTS, REJECT_SCHEMA).select(*columns)
    )
    fresh = ingest.unlanded(routed, landed)
    wh.append(ingest.accepted(fresh), *BRONZE)
    wh.append(ingest.rejected(fresh), *REJECTS)
    return routed


def land_and_route_messages(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Batch ingest: decode landed messages, append accepted deliveries to
    bronze and rejects to the dead-letter table; returns every delivery once
    with its reason (NULL when accepted)."""
    wh = open_warehouse(spark, warehouse_root)
    routed = stored(layers.routed(spark, source_dir))
    return ingest.landed(land_routed(wh, routed))


# -- silver -----------------------------------------------------------------

def _silver_stamp():
    return clean.processing_stamp_from_arrival(config.SILVER_STAMP_DELAY_S)


def upsert_silver_batches(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Apply each UTC day of accepted deliveries, in order, as one upsert
    batch into an initially empty silver table; returns the final table.
    Copies of a delivery share their day, where the upsert drops them."""
    wh = open_warehouse(spark, warehouse_root)
    bronze = ingest.accepted(layers.routed_with_copies(spark, source_dir)).withColumn("arrival_day", F.to_date("ingest_ts"))
    path = scratch_dir(spark, "bronze-by-day")
    bronze.write.partitionBy("arrival_day").parquet(path, compression=CODEC)
    bronze = spark.read.schema(bronze.schema).parquet(path)
    days = [r[0] for r in bronze.select("arrival_day").distinct().orderBy("arrival_day").collect()]
    for day in days:
        batch = bronze.where(F.col("arrival_day") == F.lit(day))
        upsert_silver(wh, clean.silver_readings_of_stored(batch, _silver_stamp()))
    create_silver(wh)
    return read_silver(wh)


def redrive_rejects(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Mend the stored dead letters and upsert those that pass routing now into
    silver; returns every dead letter with its outcome.

    ``ADDED`` is the earliest usable arrival of its reading, ``REPEAT`` another
    usable one, ``REJECTED`` one that mending doesn't help. Dead letters stay
    stored as they came. A warehouse without layers is filled from the landed
    topic first. A second run changes nothing in silver.
    """
    wh = open_warehouse(spark, warehouse_root)
    if not last_upsert(wh):
        land_layers(wh, read_messages(spark, source_dir))
    mended = stored(ingest.mend_rejects(wh.read_append(*REJECTS, REJECT_SCHEMA)), "mended")
    usable = mended.where("remaining_reason is null").select(*ingest.BRONZE_COLUMNS)
    arrival = F.struct(*clean.ARRIVAL_ORDER)
    # Digests of the ids are few enough to broadcast, so the ids of all bronze rows stay where they are.
    digest = F.xxhash64("event_id").alias("_digest")
    rivals = wh.read_append(*BRONZE, BRONZE_SCHEMA).select("*", digest).join(usable.select(digest), "_digest", "left_semi").drop("_digest")
    firsts = rivals.unionByName(usable).groupBy("event_id").agg(F.min(arrival).alias("_first"))
    upsert_silver(wh, clean.silver_readings(usable, _silver_stamp()))
    outcome = F.when(F.col("remaining_reason").isNotNull(), "REJECTED").when(arrival == F.col("_first"), "ADDED").otherwise("REPEAT")
    return mended.join(firsts, "event_id", "left").select(
        "kafka_partition", "kafka_offset", "event_id", "reject_reason", "remaining_reason", outcome.alias("outcome"))


# -- gold -------------------------------------------------------------------

FOLDED = ("gold", "folded_changes")


def refresh_dimensions(wh: Warehouse, staged: DataFrame, clock) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the site, material and device dimensions and return them in this
    order. Codes that a stored dimension knows keep their keys."""
    def existing(table, code, key):
        return wh.read("gold", table).select(code, key) if wh.has_table("gold", table) else None

    sites = dimensions.dim_site(staged, clock, existing("dim_site", "site_id", "site_sk"))
    materials = dimensions.dim_material(staged, clock, existing("dim_material", "material_code", "material_sk"))
    return (wh.write_version(sites, "gold", "dim_site"), wh.write_version(materials, "gold", "dim_material"),
            wh.write_version(dimensions.dim_device(staged), "gold", "dim_device"))


def refresh_gold_tables(wh: Warehouse, stored_history: DataFrame, now) -> DataFrame:
    """One gold refresh over the silver table; returns the data-test report.

    Order: staging, device history snapshot (before the dimensions), site and
    material dimensions with stable keys, the device dimension, both rollups
    by touched groups, and the fact last. The first refresh builds every
    table. Later ones fold in what silver logged since, so a reading counts
    however old its broker time is; without changes nothing is written. The
    position in the log is stored last, so a stopped refresh is repeated.
    """
    clock = ntz_literal(now)
    last = last_upsert(wh)
    folded = wh.read(*FOLDED).first()[0] if wh.has_table(*FOLDED) else None
    if folded == last:
        return wh.read("gold", "test_report")

    if folded is None:
        changed = ids = None
        fresh = clean.stage_readings(read_silver(wh))
        fresh = staged = wh.write_version(fresh, "gold", "stg_weigh_readings")
    else:
        changes = changes_after(wh, folded)
        ids = changes.select("event_id").distinct()
        changed = clean.stage_readings(changes)
        # The earliest arrival logged for an id is the one that silver holds.
        fresh = stored(clean.stage_readings(clean.among_repeats(changes.where("change = 1"), ["event_id"], clean.first_arrival)), "fresh", CODEC)
        staged = wh.upsert_version(fresh, "gold", "stg_weigh_readings", ["event_id"], replaced=ids)

    history = wh.read("gold", "dim_device_snapshot") if wh.has_table("gold", "dim_device_snapshot") else stored_history
    wh.write_version(scd2_snapshot(history, dimensions.current_devices(staged), clock), "gold", "dim_device_snapshot")

    dim_site, dim_material, dim_device = refresh_dimensions(wh, staged, clock)

    if folded is None:
        agg5 = rollups.agg_throughput_5m(staged, clock)
        daily = rollups.agg_site_daily(staged, clock)
    else:
        agg5 = incremental.refresh_throughput_5m(wh.read("gold", "agg_throughput_5m"), staged, None, clock, changed)
        daily = incremental.refresh_site_daily(wh.read("gold", "agg_site_daily"), staged, None, clock, changed)
    agg5 = wh.write_version(agg5, "gold", "agg_throughput_5m")
    daily = wh.write_version(daily, "gold", "agg_site_daily")

    delta = fact_weighments(fresh, dim_device, dim_material, dim_site, clock)
    if folded is None:
        fact = wh.write_version(delta, "gold", "fact_weighments")
    else:
        fact = wh.upsert_version(delta, "gold", "fact_weighments", ["event_id"], replaced=ids)

    report = wh.write_version(checks.run_tests({
        "stg_weigh_readings": staged, "fact_weighments": fact, "dim_device": dim_device,
        "dim_material": dim_material, "dim_site": dim_site,
        "agg_throughput_5m": agg5, "agg_site_daily": daily,
    }), "gold", "test_report")
    wh.write_version(wh.spark.createDataFrame([(last,)], "upsert long"), *FOLDED)
    return report


def refresh_gold(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                 now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Scheduled gold job over the silver table (built from the landed topic
    when the warehouse has none yet); returns the data-test report."""
    wh = open_warehouse(spark, warehouse_root)
    if not last_upsert(wh):
        upsert_silver(wh, layers.silver(spark, source_dir))
    return refresh_gold_tables(wh, read_device_history(spark, source_dir), now)


def land_layers(wh: Warehouse, messages: DataFrame) -> None:
    """Bring newly landed messages into bronze, rejects and silver."""
    routed = stored(ingest.route_for_layers(messages), "routed", CODEC)
    land_routed(wh, clean.among_repeats(routed, ["kafka_partition", "kafka_offset"], distinct_deliveries))
    upsert_silver(wh, clean.silver_readings_of_stored(ingest.accepted(routed), _silver_stamp()))


def update_layers(wh: Warehouse, messages: DataFrame, stored_history: DataFrame, now) -> DataFrame:
    """Bring newly landed messages into bronze, rejects, silver and gold, in
    whatever order they land; returns the data-test report. Messages landed
    before change nothing."""
    land_layers(wh, messages)
    return refresh_gold_tables(wh, stored_history, now)


def rebuild_warehouse_from_landing(spark: SparkSession, source_dir: str, warehouse_root: str | None = None,
                                   now=config.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Landed messages through bronze, rejects, silver and every gold table,
    then the data tests and the four audits (recorded as a table); returns
    the data-test report. Rerunning over the same input is a no-op."""
    wh = open_warehouse(spark, warehouse_root)
    report = update_layers(wh, read_messages(spark, source_dir), read_device_history(spark, source_dir), now)
    audits = checks.audit_report(
        wh.read_append(*BRONZE, BRONZE_SCHEMA), wh.read_append(*REJECTS, REJECT_SCHEMA),
        read_silver(wh), wh.read("gold", "fact_weighments"), ntz_literal(now),
    )
    wh.write_version(audits, "gold", "audit_report")
    return report
