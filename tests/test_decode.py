"""Test strict payload decoding. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest

from coursepulse.operators.decode import (
    decode_valid_events,
    decode,
    build_quarantine_rows,
)
from coursepulse.operators.repair import repaired_events
from coursepulse.schema import (
    COURSE_TOPIC,
    EVENT_FIELDS,
    REQUIRED_FIELDS,
    USER_TOPIC,
    VIDEO_TOPIC,
)
from tests.support import (
    timestamp_at,
    make_df,
    make_payload,
    record,
    collect_sorted_rows,
)

TEN_AM = datetime(2024, 1, 1, 10)


def records(spark, payloads):
    return make_df(
        spark,
        COURSE_TOPIC,
        [record(i, 0, payload) for i, payload in enumerate(payloads)],
    )


def decoded(spark, payloads, field, zone="UTC"):
    rows = collect_sorted_rows(
        decode(records(spark, payloads), zone=zone), "record_offset", field
    )
    return [value for _, value in rows]


def without(name):
    return json.dumps(
        {key: value for key, value in json.loads(make_payload()).items() if key != name}
    )


def test_user_id_must_be_an_ascii_int32_string(spark):
    valid = {
        "7": 7,
        "007": 7,
        "+7": 7,
        "-0": 0,
        "0" * 30 + "7": 7,
        "-2147483648": -(2**31),
    }
    invalid = [
        7,
        None,
        True,
        "",
        "+",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "7e0",
        "2147483648",
        "\u0667",
    ]
    payloads = [make_payload(user=text) for text in [*valid, *invalid]]
    assert decoded(spark, payloads, "user_id") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_event_time_ignores_utc_offset_and_truncates_to_milliseconds(spark):
    valid = {
        "2024-01-01T10:00:00Z": TEN_AM,
        "2024-01-01T10:00:00+03:30": TEN_AM,
        "2024-01-01T10:00:00-03:30:15": TEN_AM,
        "2024-01-01T10:00:00+01:00[Europe/Paris]": TEN_AM,
        "2024-01-01T10:00": TEN_AM,
        "2024-01-01t10:00z": TEN_AM,
        "2024-01-01T10:00:00.5": TEN_AM.replace(microsecond=500_000),
        "2024-01-01T10:00:00.123987654": TEN_AM.replace(microsecond=123_000),
        "1969-12-31T23:59:59.9999": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01T00:00": datetime(1, 1, 1),
    }
    invalid = [
        "2024-01-01 10:00:00",
        "2024-01-01",
        "2024-01-01T10",
        "2023-02-29T10:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:60",
        "2024-01-01T10:00.5",
        "2024-01-01T10:00:00.",
        "2024-01-01T10:00:00.1234567890",
        "2024-01-01T10:00:00+0330",
        "2024-01-01T10:00:00[Europe/Paris]",
        "2024-01-01T10:00:00Z\n",
    ]
    payloads = [make_payload(time=text) for text in [*valid, *invalid]]
    assert decoded(spark, payloads, "event_time") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_event_time_handles_dst_transitions(spark):
    ambiguous_time = "2024-10-27T02:30:00.1239+03:30"
    nonexistent_time = "2024-03-31T02:30"
    payloads = [make_payload(time=ambiguous_time), make_payload(time=nonexistent_time)]
    assert decoded(spark, payloads, "event_time", "Europe/Paris") == [
        datetime(2024, 10, 27, 0, 30, 0, 123_000),
        datetime(2024, 3, 31, 1, 30),
    ]


def test_payload_must_be_a_single_strict_json_object(spark):
    valid = make_payload()
    invalid = [
        None,
        "",
        "{bad",
        f"[{valid}]",
        f"{valid}x",
        f"{valid}{valid}",
        f"{valid},1",
        f"{valid}]",
        f"\ufeff{valid}",
        valid.replace('"', "'"),
        valid.replace("s1", "s\t1"),
        *(f'{valid[:-1]},"x":{value}}}' for value in ("NaN", "01", "1,", '"\\q"')),
    ]
    payloads = [valid, f" \r\n\t{valid}\n", *invalid]
    assert decoded(spark, payloads, "course_id") == ["c1", "c1", *[None] * len(invalid)]


def test_uses_last_top_level_key_with_exact_name(spark):
    cases = {
        make_payload()[:-1] + ',"course_id":"later"}': "later",
        make_payload()[:-1] + ',"course_id":5}': None,
        '{"course_id":5,' + make_payload()[1:]: "c1",
        make_payload().replace("course_id", "course\\u005fid"): "c1",
        make_payload().replace("course_id", "Course_id"): None,
        '{"inner":' + make_payload() + "}": None,
        make_payload(course='a,"b"\\é\n'): 'a,"b"\\é\n',
        make_payload(course=""): "",
    }
    assert decoded(spark, cases, "course_id") == list(cases.values())


def test_large_payloads_are_not_truncated(spark):
    session_id = "\U0001d518x" * 100_000
    extra_fields = {f"extra{i}": i for i in range(20_000)}
    payloads = [
        make_payload(session=session_id),
        make_payload(session=session_id + '"'),
        make_payload(**extra_fields),
    ]
    assert decoded(spark, payloads, "session_id") == [
        session_id,
        session_id + '"',
        "s1",
    ]


@pytest.mark.parametrize(
    "topic, may_lack",
    [
        (USER_TOPIC, ["course_id", "session_id", "event_type", "event_time"]),
        (VIDEO_TOPIC, ["session_id"]),
        (COURSE_TOPIC, []),
    ],
)
def test_required_fields_are_validated_even_when_not_selected(spark, topic, may_lack):
    events_df = decode_valid_events(
        records(spark, map(without, EVENT_FIELDS)), REQUIRED_FIELDS[topic]
    )
    assert [
        EVENT_FIELDS[i]
        for (i,) in collect_sorted_rows(events_df.select("record_offset"))
    ] == may_lack


def test_quarantine_rows_report_first_validation_error(spark):
    cases = {
        None: ("null_value", None),
        "[1]": ("not_object", None),
        "{}": ("missing", "course_id"),
        without("session_id"): ("missing", "session_id"),
        make_payload(user=7, time="never"): ("not_string", "user_id"),
        make_payload(kind=None): ("not_string", "event_type"),
        make_payload(user=" 7"): ("bad_format", "user_id"),
        make_payload(time="2024-01-01"): ("bad_format", "event_time"),
    }
    quarantine_df = build_quarantine_rows(
        decode(records(spark, [*cases, make_payload()]))
    )
    actual = collect_sorted_rows(
        quarantine_df, "record_offset", "record_value", "reason", "field_name"
    )
    assert [row[1:] for row in actual] == [
        (payload, *error) for payload, error in cases.items()
    ]


def test_only_unambiguous_errors_are_repaired(spark):
    repairable = [
        make_payload(user=7),
        make_payload(user=" 7 ", session=None, time="2024-01-01 00:00:05Z"),
    ]
    unrepairable = [
        make_payload(user=7.5),
        make_payload(session=3),
        make_payload(time="2024-01-01"),
        "{bad",
    ]
    repaired_df = repaired_events(
        decode(records(spark, [*repairable, *unrepairable, make_payload()]))
    )
    assert collect_sorted_rows(
        repaired_df, "event_time", "user_id", "session_id", "repaired_fields"
    ) == [
        (timestamp_at(0), 7, "s1", "user_id"),
        (timestamp_at(5), 7, "", "user_id,session_id,event_time"),
    ]
