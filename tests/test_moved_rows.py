"""Jobs move whole rows only where keys repeat; all rows are made up."""

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from tarekit.operators import clean, ingest
from tarekit.plans import silver_table
from tarekit.plans.jobs import BRONZE, open_warehouse, redrive_rejects
from tarekit.schemas import BRONZE_SCHEMA
from tarekit.session import stored
from tarekit.streaming import jobs as streams
from tests.conftest import messages, reading

T0 = dt.datetime(2024, 3, 8, 10, 0)


def _bronze(spark, *deliveries):
    """Stored bronze rows; a delivery is (offset, minute, event id)."""
    rows = [(0, offset, T0 + dt.timedelta(minutes=minute), reading(event_id=event)) for offset, minute, event in deliveries]
    return stored(ingest.accepted(ingest.route(ingest.decode(messages(spark, rows)))))


def test_only_repeated_ids_are_compared(spark):
    bronze = _bronze(spark, (0, 0, "a"), (1, 5, "b"), (2, 3, "b"), (3, 4, "c"), (3, 4, "c"))
    seen = []

    def choose(rows):
        seen.append(rows.count())
        return clean.first_arrival(rows)

    for most, moved in ((10, 4), (0, 5)):
        got = clean.among_repeats(bronze, ["event_id"], choose, most)
        assert sorted((r["event_id"], r["kafka_offset"]) for r in got.collect()) == [("a", 0), ("b", 2), ("c", 3)]
        assert seen.pop() == moved
    stamp = clean.processing_stamp_from_arrival(1)
    assert sorted(clean.silver_readings_of_stored(bronze, stamp).collect()) == sorted(clean.silver_readings(bronze, stamp).collect())


def test_accepted_messages_are_stored_without_raw_text(spark):
    routed = ingest.route_for_layers(messages(spark, [reading(), "{", reading(shift="NOON")]))
    got = {r["reject_reason"]: r["raw_payload"] for r in routed.collect()}
    assert got == {None: None, "MALFORMED_JSON": "{", "UNKNOWN_SHIFT": reading(shift="NOON")}


def test_flags_of_a_micro_batch_need_no_join(spark):
    rows = _bronze(spark, (0, 0, "a")).withColumn("_changed", F.lit(True))
    got = clean.enrich(rows, F.current_timestamp(), keep=["_changed"])
    assert got.columns == [*clean.SILVER_COLUMNS, "_changed"]


def test_upsert_reads_whole_rows_of_shared_ids_only(spark):
    wh = open_warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    stamp = clean.processing_stamp_from_arrival(1)
    batches = [(0, 5, "a"), (1, 6, "b")], [(2, 1, "a"), (3, 9, "b"), (4, 7, "c")], [(5, 3, "a"), (6, 0, "c")]
    for known, batch in zip(([], ["a", "b"], ["a", "c"]), batches):
        rows = clean.silver_readings(_bronze(spark, *batch), stamp)
        if known:
            assert sorted(r["_id"] for r in silver_table._known_arrivals(wh, rows).collect()) == known
        silver_table.upsert_silver(wh, rows)
    assert sorted((r["event_id"], r["kafka_offset"]) for r in silver_table.read_silver(wh).collect()) == [("a", 2), ("b", 1), ("c", 6)]


def test_partition_folders_are_written_without_a_sort(spark):
    open_warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    spark.sql("drop table if exists readings_by_day")
    spark.sql(f"create table readings_by_day (id long, day long) using parquet partitioned by (day) location '{tempfile.mkdtemp()}'")
    plan = spark.sql("explain insert into readings_by_day select id, id % 3 from range(9)").first()[0]
    spark.sql("drop table readings_by_day")
    assert "WriteFiles" in plan and "Sort" not in plan


def test_more_partition_folders_than_open_files(spark):
    wh = open_warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    rows = spark.range(0, 400, 1, 2).selectExpr("id", "id % 40 as upsert")
    wh.append(rows, "silver", "log", partition_by=("upsert",))
    assert sorted(wh.partition_numbers("silver", "log", "upsert")) == list(range(40))
    assert sorted(spark.read.parquet(wh.path("silver", "log")).collect()) == sorted(rows.collect())


def test_redrive_finds_rivals_by_digest(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    rows = messages(spark, [reading(event_id="a", shift="day"), reading(event_id="a"), reading(event_id="b"), reading(event_id="b", shift=" DAY")])
    rows.write.parquet(f"{landing}/scale_messages.parquet")
    got = redrive_rejects(spark, landing)
    assert sorted((r["event_id"], r["outcome"]) for r in got.collect()) == [("a", "ADDED"), ("b", "REPEAT")]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftSemi, \(_digest#\d+L = _digest#\d+L\)", plan)


def test_streamed_deliveries_are_compared_only_where_they_repeat(spark, monkeypatch):
    wh = open_warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create_layers({BRONZE: BRONZE_SCHEMA})
    seen, choose = [], streams.distinct_deliveries
    monkeypatch.setattr(streams, "distinct_deliveries", lambda rows: seen.append(rows.count()) or choose(rows))
    for batch in [(0, 0, "a"), (1, 5, "b"), (1, 5, "b")], [(1, 5, "b"), (2, 6, "c"), (2, 6, "c"), (3, 7, "d")]:
        streams._append_unlanded(wh, _bronze(spark, *batch), BRONZE, BRONZE_SCHEMA)
    assert seen == [2, 2]
    assert sorted(r["kafka_offset"] for r in wh.read_append(*BRONZE, BRONZE_SCHEMA).collect()) == [0, 1, 2, 3]


def test_first_arrivals_are_dealt_before_they_are_sorted(spark):
    plan = streams.first_arrivals(_bronze(spark, (0, 0, "a"), (1, 5, "a")))._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Repartition" if "Repartition" in plan else "Exchange") > plan.rindex("Aggregate")
