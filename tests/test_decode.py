import json
import math

import pandas as pd
import pytest

from tarekit.functions.payload import PAYLOAD_FIELDS, encode_payload
from tarekit.operators import ingest
from tarekit.sources.landing import read_messages
from tests.conftest import messages, reading

SPACED_SITE = "  SITE_A\u00a0"

FIELDS = ["event_id", "device_id", "site_id", "material_code", "gross_weight", "tare_weight",
          "net_weight", "unit_of_measure", "device_status", "operator_id", "shift", "event_ts"]


def expected_fields(value):
    """Brute-force decode with the standard library: strict JSON objects,
    bare NaN/Infinity/-Infinity accepted as numbers."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f.endswith("_weight"):
            out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[f] = v if isinstance(v, str) else ("<non-string>" if v is not None else None)
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def assert_matches_brute_force(rows):
    bad = []
    for r in rows:
        exp = expected_fields(r["raw_payload"])
        for f in FIELDS:
            got = r[f]
            want = None if exp is None else exp[f]
            if want == "<non-string>":
                continue
            if not same(got, want):
                bad.append((f, want, got, (r["raw_payload"] or "")[:80]))
    assert not bad, bad[:10]


# Odd payloads, made up for the test: every way a value can fail to be a
# reading object, plus values that are objects despite odd fields.
ODD_VALUES = [
    None, "", "nope", "null", "[1, 2]", "7", '"text"', "{}",
    reading()[:-1],                       # cut off
    reading() + "}",                      # trailing brace
    reading() + " junk",                  # trailing text
    reading() + "  \n",                   # trailing blanks are fine
    reading().replace('"', "'"),          # single quotes
    reading().replace("1000.0", "NaN"),   # bare NaN is a number
    reading().replace("1000.0", '"NaN"'),  # quoted NaN is a string -> NULL
    reading().replace("1000.0", "Infinity"),
    reading().replace("1000.0", '"Infinity"'),
    reading().replace("1000.0", "-INF"),  # not strict JSON
    reading().replace("1000.0", "+Infinity"),
    reading().replace("1000.0", '"1.5"'),  # quoted number -> NULL
    reading().replace("1000.0", "true"),
    reading().replace("1000.0", "1e3"),
    reading(site_id=SPACED_SITE, material_code="steel_coil"),
    reading(event_id=None),
    reading(extra={"nested": [1, {"x": "}"}]}),     # nested brackets
    reading(note='has } and { and ] inside "quotes"'),
    reading() + "{}",                     # two objects
    '{"event_id": "a", "device_id": "b"}]',  # stray closing bracket
    "﻿" + reading(),                 # byte-order mark
]


def test_odd_payloads_match_brute_force(spark):
    rows = ingest.decode_readings(messages(spark, ODD_VALUES)).collect()
    assert len(rows) == len(ODD_VALUES)
    assert_matches_brute_force(rows)


def test_quoted_and_bare_non_finite_weights(spark):
    rows = ingest.decode_readings(messages(spark, ODD_VALUES)).collect()
    by_value = {r["raw_payload"]: r for r in rows}
    assert math.isnan(by_value[reading().replace("1000.0", "NaN")]["gross_weight"])
    assert by_value[reading().replace("1000.0", '"NaN"')]["gross_weight"] is None
    assert by_value[reading().replace("1000.0", "Infinity")]["gross_weight"] == float("inf")
    assert by_value[reading().replace("1000.0", '"Infinity"')]["gross_weight"] is None
    assert by_value[reading() + "}"]["event_id"] is None
    assert by_value[reading(site_id=SPACED_SITE, material_code="steel_coil")]["site_id"] == SPACED_SITE


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_tables_match_brute_force(spark, data_root, folder):
    decoded = ingest.decode_readings(read_messages(spark, f"{data_root}/{folder}")).collect()
    assert_matches_brute_force(decoded)


def test_one_row_per_delivery(spark, data_root):
    from tarekit.plans import layers

    src = f"{data_root}/odd"
    raw = pd.read_parquet(f"{src}/scale_messages.parquet")
    n = len(raw.drop_duplicates(["kafka_partition", "kafka_offset"]))
    assert layers.decode_readings(spark, src).count() == n


def test_weights_that_are_no_number_are_written_bare(spark):
    fields = {name: "null" for name in PAYLOAD_FIELDS} | {"net_weight": "double('NaN')", "gross_weight": "double('Infinity')", "tare_weight": "1.5D"}
    row = spark.range(1).selectExpr(*(f"{value} as {name}" for name, value in fields.items()))
    text = row.select(encode_payload()).first()[0]
    assert '"net_weight":NaN' in text and '"gross_weight":Infinity' in text and '"tare_weight":1.5' in text
