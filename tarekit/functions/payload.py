"""Decoding of the JSON reading payload, entirely with Spark's JSON reader.

A payload counts as a reading object when it is a JSON object in the strict
sense (RFC 8259), except that the bare tokens ``NaN``, ``Infinity`` and
``-Infinity`` are accepted as numbers. Single quotes, trailing text after the
closing brace and truncation all make it "not an object". Spark's reader is
more lenient in a few corners (it ignores trailing text, reads ``+INF`` and
turns the quoted strings ``"NaN"``/``"Infinity"`` into numbers), so a few
cheap guards close those gaps:

* one ``from_json`` pass decodes all twelve fields, weights as doubles;
* only when that pass reports a problem, or yields a NaN/infinite weight, a
  second all-text pass decides whether the problem was the syntax (not an
  object) or a single field (the field alone becomes NULL);
* a single linear regular expression proves for ordinary payloads that
  nothing follows the object; payloads with nested brackets or odd tokens
  take an exact path that strips string literals and checks bracket depth.

Everything stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRING_FIELDS = (
    "event_id",
    "device_id",
    "site_id",
    "material_code",
    "unit_of_measure",
    "device_status",
    "operator_id",
    "shift",
    "event_ts",
)
WEIGHT_FIELDS = ("gross_weight", "tare_weight", "net_weight")

# Payload fields in their published order.
PAYLOAD_FIELDS = (
    "event_id",
    "device_id",
    "site_id",
    "material_code",
    "gross_weight",
    "tare_weight",
    "net_weight",
    "unit_of_measure",
    "device_status",
    "operator_id",
    "shift",
    "event_ts",
)

_CORRUPT = "_unparsed_payload"

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in WEIGHT_FIELDS else T.StringType())
        for name in PAYLOAD_FIELDS
    ]
)

_TYPED_SCHEMA = T.StructType(list(PAYLOAD_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])
_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_WS = "[ \\t\\n\\r]"
# An object whose only brackets are its own opening and closing brace.
_FLAT_OBJECT = f"^{_WS}*\\{{[^{{}}\\[\\]]*\\}}{_WS}*$"
# Non-finite spellings Spark's reader accepts but strict JSON does not.
_LENIENT_TOKENS = "[+-]INF|\\+Infinity"
# A JSON string literal (escapes included), matched without backtracking.
_STRING_LITERAL = '(?s)"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'


def _typed_parse(value: Column) -> Column:
    return F.from_json(value, _TYPED_SCHEMA, _JSON_OPTIONS)


def _text_parse(value: Column) -> Column:
    return F.from_json(value, _TEXT_SCHEMA, _JSON_OPTIONS)


def _closes_at_end(value: Column) -> Column:
    """Exact check that the first JSON value in ``value`` is an object that
    ends at the last non-blank character and uses only strict tokens."""
    skeleton = F.regexp_replace(value, _STRING_LITERAL, '""')
    brackets = F.regexp_replace(skeleton, "[^{}\\[\\]]", "")
    # Depth over all but the last bracket must never return to zero.
    depth = F.aggregate(
        F.split(F.substring(brackets, F.lit(1), F.length(brackets) - 1), ""),
        F.lit(0),
        lambda d, c: F.when(d < 0, d)
        .when(c.isin("{", "["), d + 1)
        .when(d - 1 == 0, F.lit(-1))
        .otherwise(d - 1),
    )
    return (
        skeleton.rlike(f"^{_WS}*\\{{")
        & skeleton.rlike(f"\\}}{_WS}*$")
        & ~skeleton.rlike(_LENIENT_TOKENS)
        & (depth > 0)
    )


def decode_payload(value: Column) -> Column:
    """Parse ``value`` once; returns a struct to be expanded by
    :func:`payload_columns`. Keep it in its own projection so the parse runs
    once per row."""
    return _typed_parse(value)


def is_reading_object(parsed: Column, value: Column) -> Column:
    """True when ``value`` is a JSON object as defined above. Select it into
    its own column before :func:`payload_columns` so it runs once per row."""
    parse_ok = (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed[_CORRUPT].isNull(), F.lit(True))
        .otherwise(_text_parse(value)[_CORRUPT].isNull())
    )
    # Substring tests are far cheaper than a regular expression scan.
    no_lenient_token = ~(value.contains("INF") | value.contains("+Infinity"))
    shape_ok = F.when(
        value.rlike(_FLAT_OBJECT) & no_lenient_token, F.lit(True)
    ).otherwise(_closes_at_end(value))
    return value.isNotNull() & parse_ok & shape_ok


def payload_columns(parsed: Column, value: Column, is_object: Column) -> list[Column]:
    """The twelve payload columns from the struct of :func:`decode_payload`;
    every one is NULL when the value is not a reading object."""
    cols: list[Column] = []
    for name in PAYLOAD_FIELDS:
        field = parsed[name]
        if name in WEIGHT_FIELDS:
            # NaN and infinities are numbers only when written bare; a quoted
            # "NaN" is a string and decodes to NULL. The text pass writes bare
            # non-finite numbers back with quotes and strings without.
            non_finite = F.isnan(field) | (F.abs(field) == F.lit(float("inf")))
            field = F.when(
                non_finite & ~_text_parse(value)[name].startswith('"'), F.lit(None)
            ).otherwise(field)
        cols.append(F.when(is_object, field).alias(name))
    return cols


# A number as JSON writes it, and nothing else.
_JSON_NUMBER = "\\A-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"


def quoted_weights(value: Column) -> Column:
    """The weights that ``value`` holds as text, read as numbers: a struct of the
    three weight fields, NULL for text that isn't exactly a JSON number. Bare
    numbers appear too, so use it only where the field itself decoded to NULL."""
    text = _text_parse(value)
    number = lambda name: F.when(text[name].rlike(_JSON_NUMBER), text[name].try_cast("double"))
    finite = lambda x: F.when(F.abs(x) < F.lit(float("inf")), x)
    return F.struct(*[finite(number(name)).alias(name) for name in WEIGHT_FIELDS])


def encode_payload(*, event_ts: Column | None = None) -> Column:
    """Serialise the twelve payload columns of the current row as one JSON
    object. NULL fields are written as ``null``; ``event_ts`` may be given as a
    formatted column to replace the stored one. Weights that are no finite
    number are written bare (``NaN``, ``Infinity``), as the scales send them."""
    fields = [
        (event_ts if (name == "event_ts" and event_ts is not None) else F.col(name)).alias(name)
        for name in PAYLOAD_FIELDS
    ]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, r'"(gross_weight|tare_weight|net_weight)":"(NaN|-?Infinity)"', '"$1":$2')
