"""Compare window operators with a brute-force reference that copies each row to all its windows."""

import random
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from coursepulse.operators import metrics
from coursepulse.operators.windows import SlidingWindow, merge_panes
from tests.support import make_df, collect_sorted_rows

WINDOWS = [
    SlidingWindow(10, 10),
    SlidingWindow(60, 10),
    SlidingWindow(60, 1),
    SlidingWindow(75, 1),
]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice("ab"),
            rng.randrange(4),
            offset,
            rng.choice([rng.randrange(-200, 200), -1, 0, 59, 60]),
            rng.choice([0, 1, 5, 3599, 3600, rng.randrange(9000)]),
            rng.choice(["play_video", "pause_video"]),
        )
        for offset in range(150)
    ]
    schema = (
        "course_id string, user_id bigint, record_offset bigint, arrival bigint, second bigint,"
        " event_type string"
    )
    return make_df(spark, schema, rows + rows[:20]).selectExpr(
        "*",
        "0L AS partition_id",
        "timestamp_seconds(arrival) AS arrival_time",
        "timestamp_seconds(second) AS event_time",
    )


def group_by_window(events, window):
    """Group rows by course ID and window end."""
    groups = defaultdict(list)
    for row in events.collect():
        first_end = (row.arrival // window.slide + 1) * window.slide
        for end in range(first_end, first_end + window.length, window.slide):
            groups[row.course_id, end].append(row)
    return groups


def play_time(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row.user_id, row.second, row.record_offset)
    )
    return sum(
        next_row.second - row.second
        for row, next_row in pairwise(sorted_rows)
        if row.user_id == next_row.user_id and row.event_type == "play_video"
    )


@pytest.mark.parametrize("window", WINDOWS, ids=str)
@pytest.mark.parametrize(
    "metric, measure",
    [
        (metrics.ACTIVE_USERS, lambda rows: len({row.user_id for row in rows})),
        (metrics.EVENT_TYPES_COUNT, len),
        (metrics.COURSE_PLAYED_TIME, play_time),
    ],
    ids=["users", "events", "play_time"],
)
def test_series_equals_brute_force(events, window, metric, measure):
    series_df = replace(metric, keys=("course_id",), window=window).series(events)
    actual_df = series_df.select(
        "course_id", unix_seconds("window_end"), metric.measure.column
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*key, measure(rows)) for key, rows in group_by_window(events, window).items()
    )


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_merge_panes_aggregates_each_row_once_per_window(events, window):
    merged_df = merge_panes(
        window.with_pane(events), ["course_id"], "second", F.sum, window
    )
    actual_df = merged_df.select(
        "course_id", (col("window_no") + 1) * window.slide, "second"
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*key, sum(row.second for row in rows))
        for key, rows in group_by_window(events, window).items()
    )


@pytest.mark.parametrize("length, slide", [(60, 0), (60, 7), (10, 60), (-60, -10)])
def test_window_length_must_be_positive_multiple_of_slide(length, slide):
    with pytest.raises(ValueError):
        SlidingWindow(length, slide)
