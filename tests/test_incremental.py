import datetime as dt
import time

from pyspark.sql import functions as F

from tarekit.functions.times import ntz_literal
from tarekit.operators import incremental
from tests.test_gold import at, staged

C_TEXT = "2024-03-18 00:00:00"
NOW_TEXT = "2024-04-05 00:00:00"


def test_merge_by_key_is_null_safe(spark):
    target = spark.createDataFrame([("A", 1, "old"), (None, 2, "old"), ("B", 3, "keep")], "k string, w int, v string")
    delta = spark.createDataFrame([("A", 1, "new"), (None, 2, "new"), ("C", 4, "ins")], "k string, w int, v string")
    got = sorted((r["k"] or "", r["w"], r["v"]) for r in incremental.merge_by_key(target, delta, ["k", "w"]).collect())
    assert got == [("", 2, "new"), ("A", 1, "new"), ("B", 3, "keep"), ("C", 4, "ins")]


def _without(df, col):
    return df.drop(col)


def test_incremental_equals_full_rebuild(spark, sf001):
    from tarekit.plans import gold, incremental as plans

    for inc, full in [(plans.refresh_throughput_5m_incremental, gold.agg_throughput_5m),
                      (plans.refresh_site_daily_incremental, gold.agg_site_daily)]:
        a = inc(spark, sf001).drop("refreshed_at")
        b = full(spark, sf001).drop("refreshed_at")
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_second_run_changes_no_stored_table(spark, sf001, tmp_path):
    from tarekit.plans import history, incremental as plans
    from tarekit.plans.jobs import open_warehouse

    wh = open_warehouse(spark, str(tmp_path))
    for job, table in [(plans.refresh_throughput_5m_incremental, "agg_throughput_5m"), (plans.refresh_site_daily_incremental, "agg_site_daily"),
                       (plans.refresh_fact_incremental, "fact_weighments"), (history.dim_device_snapshot, "dim_device_snapshot")]:
        first = sorted(map(str, job(spark, sf001, warehouse_root=str(tmp_path)).collect()))
        assert first and first == sorted(map(str, wh.read("gold", table).collect()))
        versions = wh._versions("gold", table)
        assert first == sorted(map(str, job(spark, sf001, warehouse_root=str(tmp_path)).collect()))
        assert table == "dim_device_snapshot" or versions == wh._versions("gold", table)


def test_incremental_fact_matches_staging(spark, sf001):
    from tarekit.plans import gold, incremental as plans

    fact = plans.refresh_fact_incremental(spark, sf001)
    full = gold.fact_weighments(spark, sf001)
    assert fact.count() == full.count() == fact.select("event_id").distinct().count()
    stamps = {r[0] for r in fact.select("gold_loaded_at").distinct().collect()}
    assert stamps <= {dt.datetime(2024, 3, 18), dt.datetime(2024, 4, 5)}
    keys = plans.refresh_dim_keys_stable(spark, sf001)
    assert keys.groupBy("dimension", "sk").count().where("count > 1").count() == 0


def test_replayed_daily_refresh_equals_full(spark, sf001, tmp_path):
    from tarekit.plans import gold, incremental as plans

    replay = plans.replay_gold_by_day(spark, sf001, warehouse_root=str(tmp_path))
    full = gold.agg_site_daily(spark, sf001)
    a, b = replay.drop("refreshed_at"), full.drop("refreshed_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # refreshed_at is the first cutoff after the group's newest reading.
    staged_rows = gold.layers.staged(spark, sf001)
    newest = staged_rows.groupBy("site_id", F.to_date("event_ts").alias("event_date")).agg(F.max("silver_ts").alias("m"))
    expected = newest.select("site_id", "event_date", F.greatest(
        F.date_trunc("DAY", "m").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"), ntz_literal("2024-03-05 00:00:00")).alias("refreshed_at"))
    got = replay.select("site_id", "event_date", "refreshed_at")
    assert got.exceptAll(expected).count() == 0


def test_mark_is_wall_clock_in_any_driver_zone(spark, monkeypatch):
    rows = spark.sql("select timestamp_ntz'2024-03-18 02:00:00' as silver_ts")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert incremental.rows_since(rows, dt.datetime(2024, 3, 18)).count() == 1
        assert incremental.rows_since(rows, dt.datetime(2024, 3, 18, 2)).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_backfill_equals_one_refresh_after_another(spark, tmp_path):
    from tarekit.plans import incremental as plans
    from tarekit.plans.jobs import open_warehouse

    rows = staged(spark, [(f"e{n}", f"D{n % 3}", site, "X", "OK", 10.0 + n, at(1, n, day=day), False, at(2, n, day=day + late))
                          for n, (day, late, site) in enumerate([(5, 0, "A"), (5, 1, "A"), (5, 1, None), (6, 0, "B"), (5, 0, None)])])
    rows = rows.withColumns({"unit_of_measure": F.lit("kg"), "operator_id": F.lit("OP-1"), "ingest_ts": F.col("silver_ts")}).cache()
    once, daily = open_warehouse(spark, str(tmp_path / "once")), open_warehouse(spark, str(tmp_path / "daily"))
    plans.backfill_daily_runs(once, rows, "2024-03-06 00:00:00", "2024-03-07 00:00:00")
    for day in (6, 7):
        cutoff = f"2024-03-{day:02d} 00:00:00"
        for fold in (plans.fold_into_fact, plans.fold_into_throughput_5m, plans.fold_into_site_daily):
            fold(daily, rows.where(F.col("silver_ts") < ntz_literal(cutoff)), cutoff)
    for table in ("fact_weighments", "agg_throughput_5m", "agg_site_daily"):
        content = [sorted(map(str, wh.read("gold", table).drop("site_sk", "material_sk").collect())) for wh in (once, daily)]
        assert content[0] == content[1] and content[0], table
