"""Readings that land late, move between groups or have odd sites; all rows are made up."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tarekit.operators import clean, ingest, reports
from tarekit.plans import jobs, silver_table
from tests.conftest import messages, reading

NOW = "2024-04-05 00:00:00"
T0 = dt.datetime(2024, 3, 8, 10, 0)


def _go(partition, rows):
    return [(partition, i, T0 + dt.timedelta(minutes=m), reading(**changes)) for i, (m, changes) in enumerate(rows)]


FIRST = _go(0, [(120, dict(event_id="moves", site_id="SITE_A")), (121, dict(event_id="b", site_id="")),
                (122, dict(event_id="breaks")), (123, dict(event_id="d", device_status="FAULT"))])
SECOND = _go(1, [(0, dict(event_id="moves", site_id="SITE_B")), (1, dict(event_id="older", site_id=None)),
                 (2, dict(event_id="breaks", net_weight=1.0)), (3, dict(event_id="rejected", device_status="?"))])


def _rows(df):
    return sorted(map(str, df.collect()))


def test_an_upsert_stopped_after_logging_is_finished(spark):
    wh = jobs.open_warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    silver = clean.silver_readings(ingest.accepted(ingest.route(ingest.decode(messages(spark, FIRST)))), F.col("ingest_ts"))
    silver_table.create_silver(wh)
    wh.append(silver.withColumn("change", F.lit(1)).withColumn("upsert", F.lit(1).cast("long")),
              *silver_table.CHANGES, partition_by=("upsert",))
    silver_table.upsert_silver(wh, silver)
    assert _rows(silver_table.read_silver(wh)) == _rows(silver)
    assert silver_table.last_upsert(wh) == 1


def test_fault_episodes_cross_midnight(spark):
    rows = [("a", "OK", 8, 23), ("b", "FAULT", 8, 23), ("c", "FAULT", 9, 0), ("d", "OK", 9, 1), ("e", "FAULT", 9, 2)]
    staged = spark.createDataFrame(
        [("D", e, s, dt.datetime(2024, 3, d, h), 1) for e, s, d, h in rows],
        "device_id string, event_id string, device_status string, event_ts timestamp_ntz, net_weight_kg int",
    ).withColumn("net_weight_kg", F.col("net_weight_kg").cast("decimal(12,3)"))
    got = [(r["first_event_id"], r["last_fault_at"].hour, r["recovered_at"] and r["recovered_at"].hour, r["readings"])
           for r in reports.device_fault_episodes(staged).orderBy("started_at").collect()]
    assert got == [("b", 0, 1, 2), ("e", 2, None, 1)]


def test_utilisation_needs_a_rated_capacity(spark):
    silver = spark.createDataFrame(
        [("D", "DAY", 50.0, 40.0, True), ("D", "DAY", 150.0, 140.0, True), ("D", "DAY", 9.0, 1.0, False), ("X", None, 5.0, 5.0, True)],
        "device_id string, shift string, gross_weight double, net_weight double, dq_net_matches boolean")
    registry = spark.createDataFrame([("D", 100)], "device_id string, max_capacity_kg int")
    got = sorted(map(tuple, reports.device_utilisation_by_shift(silver, registry).collect()))
    assert got == [("D", "DAY", 2, 180.0, 100, 1.0, 1.5, 1), ("X", None, 1, 5.0, None, None, None, None)]
