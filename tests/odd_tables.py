"""Generate small random tables with a high rate of edge cases.

All data is synthetic, and some payloads and archive lines are deliberately malformed.
Values have low cardinality, so ties, duplicates, a hot user key and rows on window boundaries are common.
"""

import json
import random
import uuid
from datetime import datetime, timedelta
from typing import NamedTuple

from coursepulse.operators.positions import CONSUMERS
from coursepulse.schema import COURSE_TOPIC, TOPICS, USER_TOPIC, VIDEO_TOPIC

EPOCH = datetime(1970, 1, 1)
TOPICS_START = datetime(2024, 10, 27, 0, 20)

# IDs differ in case, whitespace or Unicode normalization; the last two sort differently in UTF-16.
COURSES = ["c1", "C1", "c1 ", "", "é", "e\u0301", 'a,"b"', "\U0001d518", "\uffee"]
USERS = [1, 2, 3, 7, 8, 9, -3, 0, 2**31 - 1, -(2**31)]
SESSIONS = ["s1", "s2", "S1", ""]
STEPS = ["enroll", "submit_answer", "complete_course", "read_forum"]
EVENT_TYPES = [
    *["play_video"] * 6,
    *["pause_video"] * 2,
    "PLAY_VIDEO",
    "play_video ",
    "",
    *STEPS,
]
LAGS = [0, 0, 0, 0.3, 1, 5, 60, 600, 660, 1800, 4000, -3600]
# Starting offsets just below zero or a power of two, or beyond the 32-bit range.
FIRST_OFFSETS = {0: 2**16 - 40, 1: -5, 2: 2**33 - 20, 2**32: 1000}


class Event(NamedTuple):
    course_id: str
    user_id: int
    session_id: str | None
    event_type: str | None
    event_time: datetime | None


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    arrival_times = sorted(_random_arrival_time(rng) for _ in range(500))
    live_events = [
        (time, _random_event(rng, time - timedelta(seconds=rng.choice(LAGS))))
        for time in arrival_times
    ]
    messages = [
        (time, event, _random_payload(rng, event)) for time, event in live_events
    ]
    rows_by_topic = {topic: _make_topic_rows(rng, topic, messages) for topic in TOPICS}
    historical_events = [_random_event(rng, _random_past_time(rng)) for _ in range(700)]
    return rows_by_topic | {
        "stored_events": _make_stored_event_rows(rng, historical_events),
        "archive_lines": _make_archive_rows(rng, historical_events),
        "offset_commits": _make_commit_rows(rng, rows_by_topic),
        "prior_type_counts": [
            (course_id, event_type, partition, rng.choice([None, 0, 5]))
            for course_id in ("c1", "", "retired")
            for event_type in ("play_video", "")
            for partition in (0, 9)
        ],
    }


def _random_arrival_time(rng: random.Random) -> datetime:
    minute = rng.choice(
        [0, 1, 30, 59, 60, 61, 70, 70, 70, 99, 99, 100, 170, rng.randrange(170)]
    )
    micros = rng.choice([0, 0, 1, -1, 400_000])
    return TOPICS_START + timedelta(0, 60 * minute + 10 * rng.randrange(6), micros)


def _random_past_time(rng: random.Random) -> datetime:
    days_ago = rng.choice([1, 2, 3, 8, 15, rng.randrange(1, 56)])
    seconds = rng.choice([0, -0.001, 0.5, 1, 599, 600, 3600, rng.randrange(7200)])
    return TOPICS_START.replace(minute=0) + timedelta(-days_ago, seconds)


def _random_event(rng: random.Random, event_time: datetime) -> Event:
    if rng.random() < 0.08:
        event_time = EPOCH + timedelta(
            seconds=rng.choice([-60.5, -60, -1.5, -0.5, 0, 0.5, 7, 3599.5])
        )
    event_time = event_time.replace(microsecond=event_time.microsecond // 1000 * 1000)
    if rng.random() < 1 / 3:
        return Event("c1", 1, "s1", rng.choice(EVENT_TYPES), event_time)
    user_id = rng.choice(USERS)
    session_id = rng.choice(SESSIONS) if user_id < 7 else f"of {user_id // 2}"
    return Event(
        rng.choice(COURSES[user_id % 4 :]),
        user_id,
        session_id,
        rng.choice(EVENT_TYPES),
        event_time,
    )


def _random_payload(rng: random.Random, event: Event) -> str | None:
    zone_suffix = rng.choice(
        ["", "Z", "z", "999Z", "+03:30", "-01:00:30", "+01:00[Europe/Paris]"]
    )
    fields = event._asdict() | {
        "user_id": rng.choice(["{:d}", "{:d}", "{:+d}", "{:04d}"]).format(
            event.user_id
        ),
        "event_time": event.event_time.isoformat(timespec="milliseconds") + zone_suffix,
    }
    if rng.random() < 0.15:
        field_name = rng.choice(Event._fields)
        text = fields.pop(field_name)
        corrupt_values = [None, 7, 7.5, [text], f" {text}", text.replace("T", " ")]
        fields |= rng.choice([{}, *({field_name: value} for value in corrupt_values)])
    fields |= rng.choice(
        [{}, {}, {"build": 3}, {"context": {"user_id": 1}, "muted": True}]
    )
    json_options = rng.choice(
        [{"separators": (",", ":")}, {}, {"indent": 1}, {"sort_keys": True}]
    )
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.3, **json_options)
    edge_cases = [
        None,
        "",
        "{}",
        "null",
        text[:-1],
        f"{text}x",
        f"[{text}]",
        f" {text}\n",
    ]
    return (
        rng.choice([*edge_cases, f'{{"user_id":5,{text[1:]}'])
        if rng.random() < 0.1
        else text
    )


def _make_topic_rows(
    rng: random.Random, topic: str, messages: list[tuple]
) -> list[tuple]:
    offsets, rows = dict(FIRST_OFFSETS), []
    for arrival_time, event, value in messages:
        matches_topic = topic != VIDEO_TOPIC or "video" in event.event_type.lower()
        for _ in range(
            rng.choice([0, *[1] * 12, 2]) if matches_topic else int(rng.random() < 0.05)
        ):
            key = (
                str(event.user_id) if topic == USER_TOPIC else "{1}:{0}".format(*event)
            )
            partition = (
                rng.choice(list(offsets)) if rng.random() < 0.2 else event.user_id % 3
            )
            offsets[partition] += rng.choice([*[1] * 20, 2, 3000])
            delay = (
                0
                if topic == COURSE_TOPIC
                else rng.choice([0, 0, 0, 60, -60, 60.000001])
            )
            row = (
                offsets[partition],
                partition,
                arrival_time + timedelta(seconds=delay),
                rng.choice([*[key] * 10, None, ""]),
                value,
            )
            rows += [row] * rng.choice([*[1] * 10, 2, 3])
    return rows


def _make_stored_event_rows(
    rng: random.Random, historical_events: list[Event]
) -> list[tuple]:
    rows = []
    for event in historical_events:
        if rng.random() < 0.1:
            event = event._replace(**{rng.choice(Event._fields[2:]): None})
        num_copies = rng.choice([0, *[1] * 8, 2, 3])
        rows += [
            (str(uuid.UUID(int=rng.getrandbits(128))), *event)
            for _ in range(num_copies)
        ]
    return [*rows, ("no-time", "undated", 99, None, None, None)]


def _make_archive_rows(
    rng: random.Random, historical_events: list[Event]
) -> list[tuple]:
    lines_by_file: dict[tuple[int, int], list[str]] = {}
    for event in rng.choices(historical_events, k=250):
        timestamp = max(event.event_time, TOPICS_START - timedelta(days=4))
        batch_ms = (timestamp - EPOCH) // timedelta(minutes=20) * 1_200_000
        key = rng.choice(["null", "", "a,b", f"{event.user_id}:{event.course_id}"])
        text = f"({key},{_random_payload(rng, event) or 'null'})"
        if rng.random() < 0.1:
            text = rng.choice([text[:-1], text[1:], "()", "(,)", "(", ""])
        lines_by_file.setdefault((batch_ms, event.user_id % 2), []).extend(
            text.split("\n")
        )
    return [
        (*file_key, line_number, line)
        for file_key, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _make_commit_rows(
    rng: random.Random, rows_by_topic: dict[str, list[tuple]]
) -> list[tuple]:
    rows = []
    for job, topic, _ in [
        *CONSUMERS,
        ("stranger", VIDEO_TOPIC, ""),
        ("event_table", USER_TOPIC, ""),
    ]:
        for partition in (0, 1, 2, 77):
            available_offsets = [
                row[0] for row in rows_by_topic[topic] if row[1] == partition
            ] or [0]
            boundary_offsets = [
                min(available_offsets) - 1,
                min(available_offsets),
                max(available_offsets) + 1,
                max(available_offsets) + 2,
            ]
            for _ in range(4):
                committed_offset = rng.choice(
                    rng.choice([available_offsets, boundary_offsets])
                )
                commit_time = TOPICS_START + timedelta(
                    minutes=rng.choice([-5, 30, 70, 70, 200])
                )
                rows.append((job, topic, partition, committed_offset, commit_time))
    return rows + rows[:5]
