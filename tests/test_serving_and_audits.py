import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarekit.functions.times import ntz_literal
from tarekit.operators import checks, serving

D = dt.datetime


def test_recent_throughput_and_pivot(spark):
    rows = [("SITE_B", D(2024, 3, 8, 10, 5), 3), ("SITE_A", D(2024, 3, 8, 10, 5), 2),
            ("SITE_A", D(2024, 3, 8, 10, 0), 1), ("SITE_C", None, 9), ("SITE_Z", D(2024, 3, 9), 7)]
    agg = spark.createDataFrame(rows, "site_id string, window_start timestamp_ntz, reading_count long")
    recent = serving.recent_throughput(agg, ["SITE_A", "SITE_B", "SITE_C"], n=3)
    got = [(r["site_id"], r["window_start"]) for r in recent.collect()]
    assert got == [("SITE_A", D(2024, 3, 8, 10, 5)), ("SITE_B", D(2024, 3, 8, 10, 5)), ("SITE_A", D(2024, 3, 8, 10, 0))]
    pivot = serving.throughput_pivot(recent, ["SITE_A", "SITE_B", "SITE_C"]).orderBy("window_start").collect()
    assert [tuple(r) for r in pivot] == [(D(2024, 3, 8, 10, 0), 1, 0, 0), (D(2024, 3, 8, 10, 5), 2, 3, 0)]
    assert serving.chosen_sites([]) == ["SITE_A"]


def test_kpi_summary_freshness_and_empty(spark):
    fact = spark.createDataFrame(
        [(1, Decimal("1.000"), "FAULT", True, D(2024, 4, 4, 23, 50, 0, 500000)),
         (1, Decimal("1.001"), "OK", False, D(2024, 4, 4, 23, 0)),
         (None, Decimal("5.000"), "OK", False, D(2024, 4, 4, 23, 59))],
        "site_sk long, net_weight_kg decimal(12,3), device_status string, is_late boolean, ingest_ts timestamp_ntz")
    sites = spark.createDataFrame([(1, "SITE_A", "n", "r")], "site_sk long, site_id string, site_name string, region string")
    r = serving.kpi_summary(fact, sites, ["SITE_A"], ntz_literal("2024-04-05 00:00:00")).first()
    assert (r["total_readings"], r["avg_net_kg"], r["fault_count"], r["late_count"], r["freshness_lag_s"]) == \
        (2, Decimal("1.001"), 1, 1, 599)
    empty = serving.kpi_summary(fact, sites, ["SITE_B"], ntz_literal("2024-04-05 00:00:00")).first()
    assert empty["total_readings"] == 0 and empty["avg_net_kg"] is None


def test_audit_thresholds(spark):
    silver = spark.createDataFrame([("a", D(2024, 4, 4, 23, 50))], "event_id string, ingest_ts timestamp")
    empty = silver.limit(0)
    now = ntz_literal("2024-04-05 00:00:00")
    assert checks.audit_freshness(silver, now).first()["passed"] is True      # 600 s passes
    late = spark.createDataFrame([("a", D(2024, 4, 4, 23, 49, 59))], "event_id string, ingest_ts timestamp")
    r = checks.audit_freshness(late, now).first()
    assert (r["value"], r["passed"]) == (601.0, False)
    r = checks.audit_freshness(empty, now).first()
    assert (r["value"], r["passed"]) == (9999.0, False)
    assert checks.audit_gold_gap(empty, empty).first()["value"] == 0.0
    nine = spark.range(9).select(F.col("id").alias("x"))
    one = spark.range(1).select(F.col("id").alias("x"))
    r = checks.audit_reject_rate(nine, one).first()
    assert (r["check"], r["value"], r["passed"]) == ("reject_rate", 0.1, True)
    assert checks.audit_reject_rate(empty, empty).first()["value"] == 0.0


def test_hourly_audit_reports_all_and_can_raise(spark, sf001):
    import pytest
    from tarekit.plans import audits

    report = audits.hourly_quality_audit(spark, sf001)
    assert sorted(r["check"] for r in report.collect()) == ["freshness_lag_s", "gold_gap", "null_rate", "reject_rate"]
    if report.where(~F.col("passed")).count():
        with pytest.raises(checks.AuditFailed):
            audits.hourly_quality_audit(spark, sf001, raise_on_failure=True)


def test_reports_laws(spark, sf001):
    from tarekit.plans import audits, dashboard, layers, reports

    rejects = layers.rejected_readings(spark, sf001).count()
    assert reports.reject_reason_counts(spark, sf001).agg(F.sum("rejects")).first()[0] == rejects
    summary = dashboard.reject_summary(spark, sf001).first()
    assert summary["bronze_reject"] == rejects
    staged = layers.staged(spark, sf001).count()
    assert reports.quality_flag_summary(spark, sf001).agg(F.sum("staged")).first()[0] == staged
    silver = layers.silver(spark, sf001)
    assert reports.gross_range_violations(spark, sf001).count() == silver.where(~F.col("dq_gross_ok")).count()
    dup = reports.duplicate_delivery_report(spark, sf001)
    assert dup.where(F.col("repeat_deliveries") != F.col("deliveries") - F.col("distinct_events")).count() == 0
    # Replayed messages decode back to the silver values.
    from tarekit.functions.times import parse_event_time
    from tarekit.operators import ingest
    msgs = reports.replay_readings_as_messages(spark, sf001)
    back = ingest.decode_readings(msgs.select(F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
                                              F.current_timestamp().alias("ingest_ts"), F.col("value")))
    back = back.withColumn("event_ts", parse_event_time(F.col("event_ts")))
    cols = ["event_id", "device_id", "site_id", "material_code", "gross_weight", "tare_weight", "unit_of_measure",
            "device_status", "operator_id", "shift", "event_ts"]
    assert back.select(*cols).exceptAll(silver.select(*cols)).count() == 0
    assert audits.audit_null_rate(spark, sf001).first()["value"] == 0.0


def test_registry_drift_report(spark):
    from tarekit.operators.reports import registry_drift_report

    # Device ids made up for the test.
    staged = spark.createDataFrame(
        [("e1", "SCL-SITE_A-01"), ("e2", "scl-site_a-01"), ("e3", " SCL-SITE_A-01 "), ("e4", "scl-site_a-01"),
         ("e5", "TEST-RIG-7"), ("e6", None)],
        "event_id string, device_id string")
    registry = spark.createDataFrame([("SCL-SITE_A-01",), ("SCL-SITE_B-02",)], "device_id string")
    got = sorted(tuple(r) for r in registry_drift_report(staged, registry).collect())
    assert got == [(" SCL-SITE_A-01 ", "SCL-SITE_A-01", 1), ("scl-site_a-01", "SCL-SITE_A-01", 2)]
