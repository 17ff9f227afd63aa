import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarekit.functions.lookups import device_capacity
from tarekit.functions.times import ntz_literal
from tarekit.operators import dimensions, facts
from tarekit.operators.checks import DECLARED_TESTS, run_tests

NOW_TEXT = "2024-04-05 00:00:00"
STAGED = ("event_id string, device_id string, site_id string, material_code string, device_status string, "
          "shift string, net_weight_kg decimal(12,3), gross_weight_kg decimal(12,3), tare_weight_kg decimal(12,3), "
          "event_ts timestamp_ntz, is_late boolean, silver_ts timestamp_ntz")


def staged(spark, rows):
    """Staged readings made up for the tests: (event_id, device_id, site_id,
    material, status, net, event_ts, late, silver_ts)."""
    full = [
        (e, d, s, m, st, "DAY", Decimal(str(n)), Decimal(str(n + 100)), Decimal("100"), t, late, ts)
        for e, d, s, m, st, n, t, late, ts in rows
    ]
    return spark.createDataFrame(full, STAGED)


def at(h, m=0, s=0, day=8):
    return dt.datetime(2024, 3, day, h, m, s)


def test_dense_keys_code_point_order_null_last(spark):
    rows = [("a", "D1", c, "STEEL_COIL", "OK", 1.0, at(1), False, at(1)) for c in ["SITE_b", "SITE_A", None, "SITE_C"]]
    dim = dimensions.dim_site(staged(spark, rows), ntz_literal(NOW_TEXT)).orderBy("site_sk").collect()
    assert [(r["site_sk"], r["site_id"]) for r in dim] == [(1, "SITE_A"), (2, "SITE_C"), (3, "SITE_b"), (4, None)]
    assert dim[0]["site_name"] == "Charlotte Plant" and dim[0]["region"] == "Southeast"
    assert dim[1]["region"] == "South"
    assert dim[2]["site_name"] == "SITE_b" and dim[2]["region"] == "Unknown"
    assert dim[3]["site_name"] is None


def test_stable_keys_for_known_codes(spark):
    first = staged(spark, [("a", "D", s, "X", "OK", 1.0, at(1), False, at(1)) for s in ["SITE_B", "SITE_C"]])
    keys1 = dimensions.dense_keys(first, "site_id", "site_sk")
    second = staged(spark, [("a", "D", s, "X", "OK", 1.0, at(1), False, at(1)) for s in ["SITE_A", "SITE_B", None]])
    keys2 = dict((r["site_id"], r["site_sk"]) for r in dimensions.dense_keys(second, "site_id", "site_sk", keys1).collect())
    assert keys2 == {"SITE_B": 1, "SITE_C": 2, "SITE_A": 3, None: 4}


def test_material_categories(spark):
    codes = ["STEEL_COIL", "ALUMINUM_BILLET", "COPPER_WIRE", "PLASTIC_PELLET", "RUBBER_BLOCK", "steel_coil", None]
    rows = [("a", "D", "S", c, "OK", 1.0, at(1), False, at(1)) for c in codes]
    got = {r["material_code"]: r["material_category"] for r in dimensions.dim_material(staged(spark, rows), ntz_literal(NOW_TEXT)).collect()}
    assert got == {"STEEL_COIL": "Ferrous Metal", "ALUMINUM_BILLET": "Non-Ferrous Metal",
                   "COPPER_WIRE": "Non-Ferrous Metal", "PLASTIC_PELLET": "Polymer",
                   "RUBBER_BLOCK": "Elastomer", "steel_coil": "Unknown", None: "Unknown"}


def test_device_capacity(spark):
    ids = ["SCL-SITE_A-01", "SCL-SITE_A-02", "SCL-SITE_A-03", "SCL-SITE_A-09", "SCL-SITE_A-zz",
           "SCL-SITE_A- 2 ", "SCL-SITE_A", "SCL-SITE_B-T1", "SCL-SITE_A-01-X", None]
    df = spark.createDataFrame([(i,) for i in ids], "device_id string")
    got = [r[0] for r in df.select(device_capacity(F.col("device_id"))).collect()]
    assert got == [5000, 10000, 2000, 0, 0, 10000, 0, 0, 5000, 0]


def test_dim_device_latest_reading_and_status_summary(spark):
    rows = [
        ("e1", "D-1", "SITE_A", "X", "OK", 1.0, at(1), False, at(1)),
        ("e2", "D-1", "SITE_A", "X", "FAULT", 1.0, at(2), False, at(2)),
        ("e3", "D-1", "SITE_B", "X", "OK", 1.0, None, False, at(3)),
        ("e4", "D-1", "SITE_C", "X", "CALIB_WARN", 1.0, at(1), False, at(3)),
    ]
    df = staged(spark, rows)
    dev = dimensions.dim_device(df).collect()
    assert len(dev) == 1
    # Same silver_ts: the reading with an event time beats the NULL one.
    assert (dev[0]["site_id"], dev[0]["device_status"], dev[0]["calibration_state"]) == ("SITE_C", "CALIB_WARN", "DUE_SOON")
    assert dev[0]["is_current"] is True and dev[0]["updated_at"] == at(3)
    assert dimensions.device_status_summary(df).count() == 4


def test_fact_keeps_every_reading(spark):
    rows = [("e1", "D1", "SITE_A", "STEEL_COIL", "OK", 1.0, at(1), False, at(1)),
            ("e2", "D1", None, None, "OK", 1.0, at(1), False, at(2))]
    df = staged(spark, rows).withColumn("unit_of_measure", F.lit("kg")).withColumn("operator_id", F.lit("OP-1")) \
        .withColumn("ingest_ts", F.col("silver_ts"))
    fact = facts.fact_weighments(df, dimensions.dim_device(df), dimensions.dim_material(df, ntz_literal(NOW_TEXT)),
                                 dimensions.dim_site(df, ntz_literal(NOW_TEXT)), ntz_literal(NOW_TEXT))
    got = {r["event_id"]: r for r in fact.collect()}
    assert len(got) == 2
    assert got["e2"]["site_sk"] is None and got["e2"]["material_sk"] is None
    assert got["e1"]["site_sk"] == 1 and got["e1"]["device_sk"] == got["e2"]["device_sk"]


def test_declared_tests_and_planted_faults(spark):
    assert len(DECLARED_TESTS) == 30
    rows = [("e1", "D1", "SITE_A", "STEEL_COIL", "OK", 1.0, at(1), False, at(1)),
            ("e1", "D1", "SITE_Z", "STEEL_COIL", "ok", 1.0, at(1), False, at(1)),
            ("e3", "D1", None, "STEEL_COIL", "OK", 1.0, at(1), False, at(1))]
    df = staged(spark, rows).withColumn("gross_weight_kg", F.when(F.col("event_id") == "e3", F.lit(Decimal("1"))).otherwise(F.col("gross_weight_kg")))
    report = {(r["table_name"], r["column_name"], r["test"]): r["failures"]
              for r in run_tests({"stg_weigh_readings": df}).collect()}
    assert report[("stg_weigh_readings", "event_id", "unique")] == 1
    assert report[("stg_weigh_readings", "site_id", "not_null")] == 1
    assert report[("stg_weigh_readings", "site_id", "accepted_values")] == 1
    assert report[("stg_weigh_readings", "device_status", "accepted_values")] == 1
    assert report[("stg_weigh_readings", "gross_weight_kg", "expression")] == 1
    assert report[("stg_weigh_readings", "device_id", "not_null")] == 0


def test_gold_laws_on_sample(spark, sf001):
    from tarekit.plans import audits, gold

    counts = audits.layer_row_counts(spark, sf001).first()
    assert counts["deliveries"] == counts["bronze_ok"] + counts["bronze_reject"]
    assert counts["fact"] == counts["staged"] <= counts["silver"] <= counts["bronze_ok"]
    agg = gold.agg_throughput_5m(spark, sf001)
    assert agg.agg(F.sum("reading_count")).first()[0] == counts["staged"]
    daily = gold.agg_site_daily(spark, sf001)
    assert daily.agg(F.sum("total_readings")).first()[0] == counts["staged"]
    suite = gold.gold_test_suite(spark, sf001)
    assert suite.count() == 30
