"""Test the five sliding-window metrics and play time against hand-calculated results."""

from dataclasses import replace

import pytest

from coursepulse.operators import metrics
from coursepulse.operators.decode import decode_valid_events
from coursepulse.operators.metrics import PLAY_TIME, PlayTime
from coursepulse.schema import COURSE_TOPIC
from tests.support import (
    timestamp_at,
    make_df,
    make_payload,
    record,
    collect_sorted_rows,
)

# (partition, arrival and event time in seconds, course ID, user ID, event type)
EVENTS = [
    (0, 1, "c1", "1", "play_video"),
    (0, 5, "c1", "2", "play_video"),
    (1, 9, "c2", "1", "play_video"),
    (0, 31, "c1", "1", "pause_video"),
    (1, 49, "c2", "1", "stop_video"),
    (1, 55, "c1", "3", "pause_video"),
    (0, 60, "c1", "2", "pause_video"),
]

# Maps one viewer's events, in offset order, to the expected play time in seconds.
# P is a play event, X is any other event, and the number is the event time in seconds.
TIMELINES = {
    "P0 X30": 30,
    "P0 X10 P20 X50": 40,
    "P0 P10 X30": 30,
    "P5": 0,
    "P0 X10 P20": 10,
    "P0 P25": 25,
    "X0 X20 P30 X45": 15,
    "X0 X9": 0,
    "P0 X10 X40": 10,
    "X30 P0": 30,
    "P0 X0 X20": 0,
    "X0 P0 X20": 20,
    "X0.9 P0.1 X20": 20,
    "P0.9 X1.1": 1,
    "P3599 X3601": 2,
    "P0 P7300 X90000": 90000,
}


def make_events_df(spark, rows):
    records = [
        record(
            offset, second, make_payload(course, user, event_type, second), partition
        )
        for offset, (partition, second, course, user, event_type) in enumerate(rows)
    ]
    return decode_valid_events(make_df(spark, COURSE_TOPIC, records))


def rows_for_window_end(second, series_df):
    return [
        row[2:]
        for row in collect_sorted_rows(series_df)
        if row[1] == timestamp_at(second)
    ]


@pytest.mark.parametrize(
    "metric, end, expected",
    [
        (metrics.ACTIVE_USERS, 60, [(0, 2), (1, 2)]),
        (replace(metrics.ACTIVE_USERS, keys=()), 60, [(3,)]),
        (
            metrics.ACTIVE_USERS_IN_COURSE,
            60,
            [("c1", 0, 2), ("c1", 1, 1), ("c2", 1, 1)],
        ),
        (
            metrics.EVENT_TYPES_COUNT,
            60,
            [
                ("pause_video", 0, 1),
                ("pause_video", 1, 1),
                ("play_video", 0, 2),
                ("play_video", 1, 1),
                ("stop_video", 1, 1),
            ],
        ),
        (metrics.EVENT_TYPES_COUNT_IN_COURSE, 3660, [("c1", "pause_video", 0, 1)]),
        (metrics.COURSE_PLAYED_TIME, 60, [("c1", 0, 30), ("c1", 1, 0), ("c2", 1, 40)]),
        (metrics.COURSE_PLAYED_TIME, 120, [("c1", 0, 85), ("c1", 1, 0), ("c2", 1, 40)]),
        (metrics.COURSE_PLAYED_TIME, 3660, [("c1", 0, 0)]),
        (metrics.COURSE_PLAYED_TIME, 3720, []),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_metric_values_for_single_window(spark, metric, end, expected):
    assert (
        rows_for_window_end(end, metric.series(make_events_df(spark, EVENTS)))
        == expected
    )


def test_inactive_key_retains_last_window_value(spark):
    metric = metrics.COURSE_PLAYED_TIME
    assert collect_sorted_rows(
        metric.latest(metric.panes(make_events_df(spark, EVENTS)))
    ) == [
        ("c1", 0, timestamp_at(3660), 0),
        ("c1", 1, timestamp_at(3600), 0),
        ("c2", 1, timestamp_at(3600), 40),
    ]


def test_play_time_sums_intervals_from_play_to_next_event(spark):
    payloads = [
        make_payload(
            timeline,
            kind="play_video" if token[0] == "P" else "other",
            time=float(token[1:]),
        )
        for timeline in TIMELINES
        for token in timeline.split()
    ]
    records = [record(offset, 0, payload) for offset, payload in enumerate(payloads)]
    events_df = decode_valid_events(make_df(spark, COURSE_TOPIC, records * 2))
    assert (
        dict(collect_sorted_rows(PLAY_TIME.of(events_df, ["course_id"]))) == TIMELINES
    )
    window_rows = rows_for_window_end(60, metrics.COURSE_PLAYED_TIME.series(events_df))
    assert {course: seconds for course, _, seconds in window_rows} == TIMELINES


def test_play_event_types_are_configurable(spark):
    event_types = ["play_video", "seek_video", "stop_video"]
    events_df = make_events_df(
        spark,
        [
            (0, 10 * i, "c1", "1", event_type)
            for i, event_type in enumerate(event_types)
        ],
    )
    assert collect_sorted_rows(PLAY_TIME.of(events_df, ["course_id"])) == [("c1", 10)]
    assert collect_sorted_rows(
        PlayTime(tuple(event_types[:2])).of(events_df, ["course_id"])
    ) == [("c1", 20)]


def test_windows_use_arrival_time_unless_time_column_is_specified(spark):
    events_df = decode_valid_events(
        make_df(spark, COURSE_TOPIC, [record(0, 1000, make_payload(time=5))])
    )
    assert collect_sorted_rows(metrics.ACTIVE_USERS.series(events_df), "window_end")[
        0
    ] == (timestamp_at(1010),)
    assert collect_sorted_rows(
        metrics.ACTIVE_USERS.series(events_df, "event_time"), "window_end"
    )[0] == (timestamp_at(10),)
