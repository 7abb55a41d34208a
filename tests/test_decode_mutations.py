"""Fuzz the decoder with randomly mutated payloads, using Python's JSON parser as the reference."""

import json
import random
import re
from contextlib import suppress
from datetime import datetime

from coursepulse.operators.decode import decode
from coursepulse.schema import COURSE_TOPIC, EVENT_FIELDS
from tests.support import make_df, make_payload, record, collect_sorted_rows

SEED_PAYLOADS = [
    make_payload(user="-007", time="2024-02-29T23:59:58.1234+01:00[Europe/Paris]"),
    make_payload(
        course='é"\\',
        user="2147483647",
        time="1969-12-31t23:59z",
        muted=True,
        build=-10,
    ),
    make_payload(context={"user_id": "5"}, tags=[1.5e300, None, 10**50]),
    json.dumps(json.loads(make_payload(course="é\x00")), indent=1, sort_keys=True),
]
MUTATION_FRAGMENTS = [
    *'"\\{}[],:.+-019eETZ \t\n\r\f\x00\x7f\xa0 ',
    "",
    "null",
    "\\u0031",
    ',"user_id":"3"',
]
TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d(:\d\d(\.\d{1,9})?)?)"
    r"((Z|[+-]\d\d:\d\d(:\d\d)?)(\[[^\]]+\])?)?",
    re.ASCII | re.IGNORECASE,
)


def mutate_payload(rng: random.Random) -> str:
    payload = rng.choice(SEED_PAYLOADS)
    for _ in range(rng.choice([1, 1, 2])):
        index = rng.randrange(len(payload) + 1)
        payload = (
            payload[:index]
            + rng.choice(MUTATION_FRAGMENTS)
            + payload[index + rng.randrange(2) :]
        )
    return payload


def reference_decode(payload: str) -> tuple:
    parsed, user_id, event_time = {}, None, None
    with suppress(ValueError):
        parsed = json.loads(payload)
    string_fields = {
        name: value for name, value in parsed.items() if isinstance(value, str)
    }
    if re.fullmatch(r"[+-]?[0-9]+", digits := string_fields.get("user_id", "")):
        user_id = int(digits) if -(2**31) <= int(digits) < 2**31 else None
    if timestamp_match := TIMESTAMP_PATTERN.fullmatch(
        string_fields.get("event_time", "")
    ):
        with suppress(ValueError):
            event_time = datetime.fromisoformat(timestamp_match[1][:23])
    typed_fields = string_fields | {"user_id": user_id, "event_time": event_time}
    return tuple(typed_fields.get(name) for name in EVENT_FIELDS)


def test_decoder_matches_reference_on_every_field(spark):
    rng = random.Random(11)
    payloads = [mutate_payload(rng) for _ in range(30_000)]
    records_df = make_df(
        spark,
        COURSE_TOPIC,
        [record(i, 0, payload) for i, payload in enumerate(payloads)],
    )
    actual = collect_sorted_rows(decode(records_df), "record_offset", *EVENT_FIELDS)
    for payload, (_, *fields) in zip(payloads, actual, strict=True):
        assert tuple(fields) == reference_decode(payload), payload
