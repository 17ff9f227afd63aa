import datetime as dt

from tarekit.operators import ingest
from tests.conftest import messages, reading


def reasons(spark, values):
    routed = ingest.route(ingest.decode(messages(spark, values)))
    return [r["reject_reason"] for r in routed.orderBy("kafka_offset").collect()]


def test_first_matching_reason_wins(spark):
    # Payloads made up for the test, one per routing rule.
    cases = [
        (reading(), None),
        (reading(event_id=None, gross_weight=-5.0), "NULL_KEY_FIELD"),
        (reading(device_id=None), "NULL_KEY_FIELD"),
        (reading(event_id=""), None),  # empty string is not NULL
        (reading(gross_weight=-5.0), "NEGATIVE_WEIGHT"),
        (reading(tare_weight=-1.0, gross_weight=10.0), "NEGATIVE_WEIGHT"),
        (reading(gross_weight=90.0), "GROSS_LT_TARE"),
        (reading(gross_weight=100.0, net_weight=0.0), None),  # gross = tare
        (reading(device_status="ok"), "UNKNOWN_STATUS"),
        (reading(device_status=" OK"), "UNKNOWN_STATUS"),
        (reading(device_status="UNKNOWN_CODE"), "UNKNOWN_STATUS"),
        (reading(device_status=None), "OTHER"),
        (reading(device_status=None, shift="SWING"), "UNKNOWN_SHIFT"),
        (reading(shift="day"), "UNKNOWN_SHIFT"),
        (reading(shift=None), "OTHER"),
        (reading(gross_weight=None), "OTHER"),
        (reading().replace("1000.0", "NaN"), "OTHER"),
        (reading().replace('"tare_weight": 100.0', '"tare_weight": NaN'), "OTHER"),
        (reading().replace("1000.0", '"1000.0"'), "OTHER"),
        ("nope", "MALFORMED_JSON"),
        ("", "MALFORMED_JSON"),
        (None, "MALFORMED_JSON"),
        ("null", "MALFORMED_JSON"),
        ("[1]", "MALFORMED_JSON"),
        ("{}", "NULL_KEY_FIELD"),
        (reading(net_weight=None, site_id=None, material_code="???"), None),
    ]
    assert reasons(spark, [v for v, _ in cases]) == [r for _, r in cases]


def test_routing_is_total_and_disjoint(spark, sf001):
    from tarekit.plans import layers

    routed = layers.landed_and_routed(spark, sf001)
    ok = layers.accepted_readings(spark, sf001)
    bad = layers.rejected_readings(spark, sf001)
    n = routed.count()
    assert ok.count() + bad.count() == n
    keys = ["kafka_partition", "kafka_offset"]
    assert ok.select(*keys).intersect(bad.select(*keys)).count() == 0
    assert routed.select(*keys).distinct().count() == n


def test_repeats_stay_in_bronze(spark):
    t = dt.datetime(2024, 3, 8, 10, 8)
    values = [(0, 1, t, reading()), (0, 2, t + dt.timedelta(hours=2), reading()), (0, 1, t, reading())]
    bronze = ingest.accepted(ingest.route(ingest.decode(messages(spark, values).dropDuplicates(
        ["kafka_partition", "kafka_offset"]))))
    assert bronze.count() == 2
