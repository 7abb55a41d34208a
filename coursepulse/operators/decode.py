"""Strict decoding of the JSON payloads in ``record_value``, for batch and streaming DataFrames.

A payload must be a single JSON object, optionally surrounded by whitespace. Fields must be
top-level JSON strings, and duplicate keys resolve to the last value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split, when

from coursepulse.functions.fields import parse_event_time, parse_user_id
from coursepulse.operators.reuse import add_optimizer_barrier
from coursepulse.schema import EVENT_FIELDS, RECORD_ID

# Fast path: nearly all producers send the five fields first and in order, with no escapes and at
# most a few simple extra fields. Splitting these payloads on quotes yields the same strings as the
# JSON parser in a quarter of the time. All other payloads fall back to the parser.
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
_FIELDS_PATTERN = ",".join(
    f'{_WHITESPACE_PATTERN}"{name}":{_WHITESPACE_PATTERN}{_STRING_PATTERN}'
    for name in EVENT_FIELDS
)
_EXTRA_KEY_PATTERN = f'(?!"(?:{"|".join(EVENT_FIELDS)})"){_STRING_PATTERN}'
_EXTRA_FIELD_PATTERN = rf",{_WHITESPACE_PATTERN}{_EXTRA_KEY_PATTERN}:{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|true|false|null|0|-?[1-9]\d*)"
_PLAIN_PAYLOAD_PATTERN = (
    rf"^\{{{_FIELDS_PATTERN}(?:{_EXTRA_FIELD_PATTERN})*+{_WHITESPACE_PATTERN}\}}\z"
)
_PLAIN_FIELD_POSITIONS = {
    name: 4 * index + 3 for index, name in enumerate(EVENT_FIELDS)
}


def with_payload(records: DataFrame, only_if: str = "true") -> DataFrame:
    """Add ``payload``: the value as a variant, or null unless it is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its hash appended as a sentinel. The sentinel is the second element
    only if the text was exactly one value. Duplicate keys are enabled for the whole session
    because Spark has no per-call option.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json_expr = (
        "try_parse_json(concat('[', record_value, ',', xxhash64(record_value), ']'))"
    )
    starts_with_brace = rf"record_value rlike r'^{_WHITESPACE_PATTERN}\{{'"
    return (
        records.selectExpr(
            "*",
            f"if({only_if} AND {starts_with_brace}, {wrapped_json_expr}, null) AS _sealed",
        )
        .selectExpr(
            "*",
            "if(try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(record_value),"
            " try_variant_get(_sealed, '$[0]'), null) AS payload",
        )
        .drop("_sealed")
    )


def with_field_text(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add one column per field with its decoded text, or null if it is not a JSON string."""
    value = col("record_value")
    split_records = records.withColumn(
        "_parts", when(value.rlike(_PLAIN_PAYLOAD_PATTERN), split(value, '"'))
    )
    parsed_records = with_payload(split_records, only_if="_parts IS NULL").selectExpr(
        "*", *(f"try_variant_get(payload, '$.{name}') AS _{name}" for name in fields)
    )
    field_exprs = (
        f"CASE WHEN _parts IS NOT NULL THEN get(_parts, {_PLAIN_FIELD_POSITIONS[name]})"
        f" WHEN schema_of_variant(_{name}) = 'STRING' THEN string(_{name}) END AS {name}"
        for name in fields
    )
    return parsed_records.selectExpr(*records.columns, *field_exprs)


def decode(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS, zone: str = "UTC"
) -> DataFrame:
    """Add one typed column per field, with null for invalid values. No rows are dropped."""
    parse_exprs = {
        "user_id": parse_user_id("user_id"),
        "event_time": parse_event_time("event_time", zone),
    }
    typed_records = with_field_text(records, fields).withColumns(
        {name: expr for name, expr in parse_exprs.items() if name in fields}
    )
    return add_optimizer_barrier(typed_records, fields)


def has_valid_fields(fields: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``fields`` of a decoded row are valid."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))


def decode_valid_events(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS, zone: str = "UTC"
) -> DataFrame:
    """Decode ``records`` and keep the rows where all ``fields`` are valid."""
    return decode(records, fields, zone).filter(has_valid_fields(fields))


def build_quarantine_rows(
    decoded: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    record_id: Sequence[str] = RECORD_ID,
) -> DataFrame:
    """Build deduplicated quarantine rows for decoded records where any of ``fields`` is invalid.

    ``reason`` is ``null_value`` or ``not_object`` for payload-level errors. Otherwise it is
    ``missing``, ``not_string`` or ``bad_format``, and ``field_name`` is the first invalid field.
    """
    invalid_field_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in fields
    )
    return (
        with_payload(decoded.filter(~has_valid_fields(fields)))
        .selectExpr(
            "*",
            f"CASE WHEN payload IS NULL THEN null {invalid_field_cases} END AS field_name",
        )
        .selectExpr(
            "*",
            "schema_of_variant(try_variant_get(payload, '$.' || field_name)) AS json_type",
        )
        .selectExpr(
            *record_id,
            """CASE WHEN record_value IS NULL THEN 'null_value'
                    WHEN payload IS NULL THEN 'not_object'
                    WHEN json_type IS NULL THEN 'missing'
                    WHEN json_type != 'STRING' THEN 'not_string'
                    ELSE 'bad_format' END AS reason""",
            "field_name",
            "record_key",
            "record_value",
        )
        .distinct()
    )
