import datetime as dt
import json
import os
import sys

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)



@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tarekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


BASE_READING = {
    "event_id": "e-1",
    "device_id": "SCL-SITE_A-01",
    "site_id": "SITE_A",
    "material_code": "STEEL_COIL",
    "gross_weight": 1000.0,
    "tare_weight": 100.0,
    "net_weight": 900.0,
    "unit_of_measure": "kg",
    "device_status": "OK",
    "operator_id": "OP-100",
    "shift": "DAY",
    "event_ts": "2024-03-08T10:07:42.900000+00:00",
}


def reading(**changes):
    """A valid reading payload (made up for the tests) with some fields changed."""
    payload = dict(BASE_READING)
    payload.update(changes)
    return json.dumps(payload)


def messages(spark, values, start=dt.datetime(2024, 3, 8, 10, 7, 43)):
    """Landed deliveries: one per value, partition 0, rising offsets, one
    second apart. Items may also be (partition, offset, ingest_ts, value)."""
    from tarekit.sources.landing import MESSAGE_SCHEMA

    rows = []
    for i, v in enumerate(values):
        if isinstance(v, tuple):
            rows.append(v[:3] + (None, v[3]))
        else:
            rows.append((0, i, start + dt.timedelta(seconds=i), None, v))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
