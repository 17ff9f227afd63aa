import datetime as dt

from pyspark.sql import functions as F

from tarekit.functions.times import ntz_literal
from tarekit.operators.history import scd2_snapshot
from tarekit.sources.landing import HISTORY_SCHEMA

CUR = "device_id string, site_id string, device_status string, max_capacity_kg int, calibration_state string, updated_at timestamp_ntz"
D = dt.datetime


def test_snapshot_cases(spark):
    history = spark.createDataFrame([
        ("v1", "SAME", "S", "OK", 5000, "CALIBRATED", D(2024, 3, 1), D(2024, 3, 1), None),
        ("v2", "NEWER", "S", "OK", 5000, "CALIBRATED", D(2024, 3, 1), D(2024, 3, 1), None),
        ("v3", "GONE", "S", "OK", 5000, "CALIBRATED", D(2024, 3, 1), D(2024, 3, 1), None),
        ("v4", "BACK", "S", "OK", 5000, "CALIBRATED", D(2024, 2, 1), D(2024, 2, 1), D(2024, 3, 2)),
    ], HISTORY_SCHEMA)
    current = spark.createDataFrame([
        ("SAME", "S", "FAULT", 5000, "UNCALIBRATED", D(2024, 3, 1)),
        ("NEWER", "S", "FAULT", 5000, "UNCALIBRATED", D(2024, 3, 5)),
        ("BACK", "S", "OK", 5000, "CALIBRATED", D(2024, 3, 1)),
        ("NEW", "S", "OK", 5000, "CALIBRATED", D(2024, 3, 4)),
    ], CUR)
    out = scd2_snapshot(history, current, ntz_literal("2024-04-05 00:00:00"))
    rows = {(r["device_id"], r["valid_from"]): r for r in out.collect()}
    assert len(rows) == 7
    assert rows[("SAME", D(2024, 3, 1))]["valid_to"] is None
    assert rows[("NEWER", D(2024, 3, 1))]["valid_to"] == D(2024, 3, 5)
    assert rows[("NEWER", D(2024, 3, 5))]["valid_to"] is None
    assert rows[("GONE", D(2024, 3, 1))]["valid_to"] == D(2024, 4, 5)
    # A returning device opens no earlier than its last closure.
    assert rows[("BACK", D(2024, 3, 2))]["valid_to"] is None
    new = rows[("NEW", D(2024, 3, 4))]
    import hashlib
    assert new["scd_id"] == hashlib.md5(b"NEW|2024-03-04T00:00:00.000000").hexdigest()


def test_snapshot_and_replay_laws(spark, sf001):
    from tarekit.plans import history

    for hist in (history.dim_device_snapshot(spark, sf001), history.scd2_history_replay(spark, sf001)):
        assert hist.select("scd_id").distinct().count() == hist.count()
        assert hist.where(F.col("valid_to").isNull()).groupBy("device_id").count().where("count > 1").count() == 0
        a, b = hist.alias("a"), hist.alias("b")
        overlaps = a.join(b, (F.col("a.device_id") == F.col("b.device_id")) & (F.col("a.scd_id") != F.col("b.scd_id"))
                          & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit(D(9999, 1, 1))))
                          & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit(D(9999, 1, 1)))))
        assert overlaps.count() == 0
    board = history.device_history(spark, sf001)
    kinds = [r["record_type"] for r in board.collect()]
    assert kinds.count("CURRENT") <= 1 and (not kinds or kinds[0] == "CURRENT" or "CURRENT" not in kinds)


def test_two_stored_open_versions_leave_one_open(spark):
    history = spark.createDataFrame([
        ("a", "DUP", "S", "OK", 0, "CALIBRATED", D(2024, 3, 1), D(2024, 3, 1), None),
        ("b", "DUP", "S", "OK", 0, "CALIBRATED", D(2024, 3, 2), D(2024, 3, 2), None),
        ("c", "GONE2", "S", "OK", 0, "CALIBRATED", D(2024, 3, 1), D(2024, 3, 1), None),
        ("d", "GONE2", "S", "OK", 0, "CALIBRATED", D(2024, 3, 2), D(2024, 3, 2), None),
    ], HISTORY_SCHEMA)
    current = spark.createDataFrame([("DUP", "S", "FAULT", 0, "UNCALIBRATED", D(2024, 3, 5))], CUR)
    out = scd2_snapshot(history, current, ntz_literal("2024-04-05 00:00:00")).collect()
    open_rows = [r for r in out if r["valid_to"] is None]
    assert [(r["device_id"], r["valid_from"]) for r in open_rows] == [("DUP", D(2024, 3, 5))]
    assert len(out) == 5


def test_weighments_take_the_version_valid_at_their_time(spark):
    from tarekit.operators.history import with_version_as_of

    # Made up: overlaps, a gap, an empty version, two versions from the same moment, two open ones.
    spans = [("a", 1, 5), ("b", 3, 4), ("c", 3, 8), ("d", 3, 3), ("e", 10, 12), ("f", 20, None), ("g", 21, None), ("h", 12, 12)]
    at = lambda hour: None if hour is None else D(2024, 3, 1) + dt.timedelta(hours=hour * 7)
    history = [(name, device, f"S{name}", "OK", 1, "CALIBRATED", at(a), at(a), at(b)) for device in ("X", "Y") for name, a, b in spans]
    history = [(f"{h[1]}-{h[0]}", *h[1:]) for h in history if h[1] == "X" or h[0] in "ae"]
    times = [at(h) + dt.timedelta(seconds=s) for h in range(24) for s in (-1, 0, 1)] + [None, D(2023, 1, 1), D(2030, 1, 1)]
    readings = [(f"{device}{n}", device, t, None) for device in ("X", "Y", "Z", None) for n, t in enumerate(times)]
    found = with_version_as_of(
        spark.createDataFrame(readings, "event_id string, device_id string, event_ts timestamp_ntz, net_weight_kg decimal(12,3)"),
        spark.createDataFrame(history, HISTORY_SCHEMA))

    def expected(device, t):
        valid = [(h[7], h[0]) for h in history if t and h[1] == device and h[7] <= t and (h[8] is None or t < h[8])]
        return max(valid)[1] if valid else None

    assert sorted((r["event_id"], r["scd_id"]) for r in found.collect()) == sorted((e, expected(d, t)) for e, d, t, _ in readings)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
