"""Dashboard and audits over the stored warehouse equal those over the landed topic."""

import pytest
from pyspark.sql import functions as F

from tarekit.plans import audits, dashboard, jobs

QUERIES = [dashboard.kpi_summary, dashboard.recent_throughput, dashboard.throughput_pivot, dashboard.site_totals_for_day,
           dashboard.latest_weights, dashboard.device_board, dashboard.device_ids, dashboard.reject_summary,
           audits.audit_reject_rate, audits.audit_null_rate, audits.audit_freshness, audits.audit_gold_gap,
           audits.hourly_quality_audit, audits.layer_row_counts]


@pytest.fixture(scope="module")
def root(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    jobs.rebuild_warehouse_from_landing(spark, sf001, warehouse_root=folder)
    return folder


def _rows(frame):
    return sorted(map(str, frame.collect()))


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_stored_tables_answer_without_decoding(spark, sf001, root, query):
    answer = query(spark, "/no/landed/topic", warehouse_root=root)
    assert "from_json" not in answer._jdf.queryExecution().optimizedPlan().toString()
    assert _rows(answer) == _rows(query(spark, sf001))


def test_published_panels(spark, sf001, root):
    first = _rows(dashboard.publish_dashboard(spark, sf001, root))
    wh = jobs.open_warehouse(spark, root)
    read = lambda name: wh.read("dashboard", name)
    for query in (dashboard.kpi_summary, dashboard.throughput_pivot, dashboard.site_totals_for_day, dashboard.latest_weights, dashboard.device_board, dashboard.reject_summary):
        assert _rows(read(query.__name__)) == _rows(query(spark, sf001))
    report = {r["panel"]: r for r in dashboard.publish_dashboard(spark, sf001, root).collect()}
    assert _rows(spark.createDataFrame(list(report.values()), "panel string, row_count long, control_total decimal(38,3)")) == first and len(report) == 7
    assert all(r["row_count"] == read(name).count() for name, r in report.items())
    assert report["device_history"]["control_total"] == read("device_history").where("record_type = 'CURRENT'").count()
    assert report["latest_weights"]["control_total"] == read("latest_weights").agg(F.sum("net_weight_kg")).first()[0]
