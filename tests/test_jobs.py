import tempfile

from tarekit.plans import jobs, layers, silver_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rebuild_twice_is_a_no_op(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    report1 = jobs.rebuild_warehouse_from_landing(spark, sf001, warehouse_root=root)
    wh = jobs.open_warehouse(spark, root)
    tables = ["stg_weigh_readings", "fact_weighments", "dim_site", "dim_material", "dim_device",
              "agg_throughput_5m", "agg_site_daily", "dim_device_snapshot"]
    before = {t: wh.read("gold", t).collect() for t in tables}
    bronze_n = wh.read_append(*jobs.BRONZE, jobs.BRONZE_SCHEMA).count()
    report2 = jobs.rebuild_warehouse_from_landing(spark, sf001, warehouse_root=root)
    assert _same(report1, report2) and report2.count() == 30
    assert wh.read_append(*jobs.BRONZE, jobs.BRONZE_SCHEMA).count() == bronze_n
    for t in tables:
        assert sorted(map(tuple, wh.read("gold", t).collect()), key=str) == sorted(map(tuple, before[t]), key=str), t
    assert _same(silver_table.read_silver(wh),
                 layers.silver(spark, sf001))
    # Nothing new reached silver, so the fact was neither appended to nor rewritten.
    assert len(wh._versions("gold", "fact_weighments")) == 1
    assert len(wh._versions(*silver_table.SILVER)) == 1


def test_daily_silver_batches_equal_full_silver(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    silver = jobs.upsert_silver_batches(spark, sf001, warehouse_root=root)
    assert _same(silver, layers.silver(spark, sf001))


def test_land_and_route_appends_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    jobs.land_and_route_messages(spark, sf001, warehouse_root=root)
    jobs.land_and_route_messages(spark, sf001, warehouse_root=root)
    wh = jobs.open_warehouse(spark, root)
    routed = layers.landed_and_routed(spark, sf001)
    assert wh.read_append(*jobs.BRONZE, jobs.BRONZE_SCHEMA).count() == routed.where("reject_reason is null").count()
    assert wh.read_append(*jobs.REJECTS, jobs.REJECT_SCHEMA).count() == routed.where("reject_reason is not null").count()
