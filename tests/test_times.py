import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarekit.functions.times import bucket_start, parse_event_time, shift_of


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-08T14:03:19.9+02:00", dt.datetime(2024, 3, 8, 12, 3, 19)),
        ("2024-03-08T12:07:42+02:00", dt.datetime(2024, 3, 8, 10, 7, 42)),
        ("2024-03-08T10:07:42.987654+00:00", dt.datetime(2024, 3, 8, 10, 7, 42)),
        ("2024-03-08T10:07:42Z", dt.datetime(2024, 3, 8, 10, 7, 42)),
        ("2024-03-08T10:07:42.123Z", dt.datetime(2024, 3, 8, 10, 7, 42)),
        ("2024-03-08 10:07:42", dt.datetime(2024, 3, 8, 10, 7, 42)),
        ("2024-03-08T10:07:42.123456789-05:00", dt.datetime(2024, 3, 8, 15, 7, 42)),
        ("2024-02-30T01:00:00Z", None),
        ("2024-00-10T01:00:00Z", None),
        ("2024-03-08T24:00:00Z", None),
        ("10:07:42", None),
        ("", None),
        ("junk", None),
        (None, None),
        ("2024-03-08T10:07:42.1234567890Z", None),
        ("2024-03-08T10:07Z", None),
        ("2024-03-08T10:07:42Z\n", None),
    ],
)
def test_parse_event_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_event_time(F.col("s")).cast("timestamp_ntz").alias("t")).first()["t"]
    assert got == expected


def test_bucket_and_shift(spark):
    rows = [(dt.datetime(2024, 3, 8, 10, 4, 59),), (dt.datetime(2024, 3, 8, 10, 5),),
            (dt.datetime(2024, 3, 8, 10, 7, 42),), (dt.datetime(2024, 3, 8, 5, 59),),
            (dt.datetime(2024, 3, 8, 14),), (dt.datetime(2024, 3, 8, 22),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    out = df.select(bucket_start(F.col("t"), 300).alias("b"), shift_of(F.col("t")).alias("s")).collect()
    assert [r["b"] for r in out[:3]] == [dt.datetime(2024, 3, 8, 10, 0), dt.datetime(2024, 3, 8, 10, 5),
                                        dt.datetime(2024, 3, 8, 10, 5)]
    assert out[6]["b"] is None
    assert [r["s"] for r in out] == ["DAY", "DAY", "DAY", "NIGHT", "EVENING", "NIGHT", None]
