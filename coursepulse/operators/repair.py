"""Repair rejected payloads whose errors have an unambiguous fix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, when

from coursepulse.functions.fields import parse_event_time, parse_user_id
from coursepulse.operators.decode import has_valid_fields, with_payload
from coursepulse.operators.reuse import add_optimizer_barrier
from coursepulse.schema import EVENT_FIELDS

REPAIRABLE_FIELDS = ("user_id", "session_id", "event_time")


def repaired_events(decoded: DataFrame) -> DataFrame:
    """Return the invalid decoded records that become valid after the following repairs.

    * A ``user_id`` that is a JSON integer or has surrounding spaces is parsed as that number.
    * A missing or null ``session_id`` defaults to the empty string, meaning no session.
    * A space between date and time in ``event_time`` is replaced with ``T``.

    ``repaired_fields`` lists the fields that were repaired.
    """
    invalid_fields = (when(col(name).isNull(), name) for name in REPAIRABLE_FIELDS)
    with_raw_fields = with_payload(
        decoded.filter(~has_valid_fields(REPAIRABLE_FIELDS))
    ).withColumns(
        {
            f"sent_{name}": expr(f"variant_get(payload, '$.{name}')")
            for name in REPAIRABLE_FIELDS
        }
    )
    repaired = with_raw_fields.selectExpr(
        "*",
        "if(schema_of_variant(sent_user_id) IN ('STRING', 'BIGINT'),"
        " trim(string(sent_user_id)), null) AS user_text",
        "if(coalesce(schema_of_variant(sent_session_id), 'VOID') = 'VOID', '', null) AS no_session",
        "regexp_replace(string(sent_event_time), '^(.{10}) ', '$1T') AS time_text",
    ).withColumns(
        {
            "user_id": parse_user_id("user_text"),
            "session_id": coalesce("session_id", "no_session"),
            "event_time": parse_event_time("time_text"),
            "repaired_fields": concat_ws(",", *invalid_fields),
        }
    )
    events = add_optimizer_barrier(
        repaired.select(*decoded.columns, "repaired_fields"), REPAIRABLE_FIELDS
    )
    return events.filter(has_valid_fields(EVENT_FIELDS))
