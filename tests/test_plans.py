import datetime as dt
import tempfile

from tarekit.operators import incremental


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_are_broadcast_and_jvm_only(spark, sf001):
    from tarekit.plans import gold

    plan = _plan(gold.fact_weighments(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 3
    for node in ("SortMergeJoin", "BroadcastNestedLoopJoin", "CartesianProduct", "PythonUDF",
                 "ArrowEvalPython", "BatchEvalPython"):
        assert node not in plan


def test_silver_parses_once_and_limits_before_shuffle(spark, sf001):
    from tarekit.plans import layers

    plan = _plan(layers.silver(spark, sf001))
    # One typed parse per row, plus conditional text parses for odd payloads.
    assert plan.count("from_json") <= 5
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_high_water_mark_reaches_the_scan(spark):
    path = tempfile.mkdtemp(prefix="rows-") + "/t"
    spark.createDataFrame([(1, dt.datetime(2024, 3, 1)), (2, dt.datetime(2024, 3, 20))],
                          "id int, silver_ts timestamp_ntz").write.parquet(path)
    delta = incremental.rows_since(spark.read.parquet(path), dt.datetime(2024, 3, 10))
    plan = _plan(delta)
    assert "PushedFilters: [IsNotNull(silver_ts), GreaterThan(silver_ts," in plan
    assert [r["id"] for r in delta.collect()] == [2]


def test_rollups_combine_map_side(spark, sf001):
    from tarekit.plans import gold

    plan = _plan(gold.agg_site_daily(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan
