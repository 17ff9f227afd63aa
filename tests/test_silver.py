import datetime as dt

from pyspark.sql import functions as F

from tarekit.operators import clean, ingest
from tests.conftest import messages, reading

T0 = dt.datetime(2024, 3, 8, 10, 7, 43)


def silver_of(spark, values):
    bronze = ingest.accepted(ingest.route(ingest.decode(messages(spark, values))))
    return clean.silver_readings(bronze, clean.processing_stamp_from_arrival(1))


def test_earliest_arrival_wins_ties_by_partition_then_offset(spark):
    values = [(0, 7, T0, reading()), (0, 3, T0, reading()), (1, 1, T0 + dt.timedelta(seconds=1), reading()),
              (0, 9, T0 + dt.timedelta(hours=1), reading())]
    rows = silver_of(spark, values).collect()
    assert len(rows) == 1
    assert (rows[0]["kafka_partition"], rows[0]["kafka_offset"]) == (0, 3)
    assert rows[0]["silver_ts"] == T0 + dt.timedelta(seconds=1)


def test_quality_flags(spark):
    cases = [
        (reading(event_id="g1", gross_weight=0.99, tare_weight=0.0, net_weight=0.99), (False, True)),
        (reading(event_id="g2", gross_weight=1.0, tare_weight=0.0, net_weight=1.0), (True, True)),
        (reading(event_id="g3", gross_weight=15000.0, tare_weight=0.0, net_weight=15000.0), (True, True)),
        (reading(event_id="g4", gross_weight=15000.01, tare_weight=0.0, net_weight=15000.01), (False, True)),
        (reading(event_id="n1", net_weight=900.005), (True, True)),
        (reading(event_id="n2", net_weight=900.01), (True, True)),
        (reading(event_id="n3", net_weight=900.02), (True, False)),
        (reading(event_id="n4", net_weight=None), (True, None)),
    ]
    rows = {r["event_id"]: r for r in silver_of(spark, [v for v, _ in cases]).collect()}
    for v, (gross_ok, net_ok) in cases:
        import json
        r = rows[json.loads(v)["event_id"]]
        assert (r["dq_gross_ok"], r["dq_net_matches"]) == (gross_ok, net_ok), v


def test_lateness_boundary(spark):
    event = "2024-03-08T10:07:42.900000+00:00"
    values = [
        (0, 1, dt.datetime(2024, 3, 8, 10, 12, 42, 0), reading(event_id="on-time", event_ts=event)),
        (0, 2, dt.datetime(2024, 3, 8, 10, 12, 42, 1000), reading(event_id="late", event_ts=event)),
        (0, 3, T0, reading(event_id="no-time", event_ts="junk")),
    ]
    rows = {r["event_id"]: r["is_late"] for r in silver_of(spark, values).collect()}
    assert rows == {"on-time": False, "late": True, "no-time": None}


def test_staging_filters_and_casts(spark):
    values = [reading(event_id="ok"), reading(event_id="bad-net", net_weight=1.0),
              reading(event_id="no-net", net_weight=None), reading(event_id="late", event_ts="2024-03-01T00:00:00Z")]
    staged = clean.stage_readings(silver_of(spark, values))
    rows = {r["event_id"]: r for r in staged.collect()}
    assert set(rows) == {"ok", "late"}
    assert str(rows["ok"]["net_weight_kg"]) == "900.000"
    assert dict(staged.dtypes)["event_ts"] == "timestamp_ntz"
    assert rows["late"]["is_late"] is True


def test_silver_law_one_row_per_event(spark, sf001):
    from tarekit.plans import layers

    silver = layers.silver(spark, sf001)
    bronze = layers.accepted_readings(spark, sf001)
    assert silver.count() == bronze.select("event_id").distinct().count()
    assert silver.where(F.col("silver_ts") != F.col("ingest_ts") + F.expr("INTERVAL 1 SECOND")).count() == 0
