"""Sketch estimates match the exact results within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from coursepulse.plans.event_table import approx_course_reach, estimate_reach_between
from coursepulse.plans.playback import approx_play_span_quantiles, viewer_timeline
from coursepulse.plans.topic_health import approx_heavy_keys
from coursepulse.schema import TOPICS
from coursepulse.sources.tables import read_table, read_timed_events
from tests.support import (
    add_file,
    assert_close_estimates,
    timestamp_at,
    record,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """High-cardinality data with more users and keys than the sketches can track exactly."""
    rng = random.Random(7)
    data_dir = tmp_path_factory.mktemp("crowded")
    times = (timestamp_at(rng.randrange(12 * 86400)) for _ in range(60_000))
    events = [
        (str(i), "c1", rng.randrange(40_000), None, None, t)
        for i, t in enumerate(times)
    ]
    add_file(data_dir, "stored_events", events)
    keys = [
        *map(str, range(60_000)),
        *[""] * 30_000,
        *["edge"] * 181,
        *["light"] * 90,
        None,
    ]
    for topic in TOPICS:
        rng.shuffle(keys)
        for file_keys in (keys[::2], keys[1::2]):
            add_file(
                data_dir, topic, [record(0, 0, None, key=key) for key in file_keys]
            )
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "crowded_dir"])
def test_course_reach(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_users = defaultdict(lambda: defaultdict(set))
    events_df = read_timed_events(spark, data_dir)
    for course, user, event_time in collect_sorted_rows(
        events_df, "course_id", "user_id", "event_time"
    ):
        daily_users[course][event_time.date()].add(user)

    reach = collect_sorted_rows(approx_course_reach(spark, data_dir))
    assert [row[:2] for row in reach] == sorted(
        (course_id, day) for course_id in daily_users for day in daily_users[course_id]
    )
    for column_index, window_days in enumerate([1, 7, math.inf], start=2):
        exact_users = [
            set().union(
                *(
                    user_ids
                    for event_day, user_ids in daily_users[course_id].items()
                    if 0 <= (day - event_day).days < window_days
                )
            )
            for course_id, day, *_ in reach
        ]
        assert_close_estimates(
            [row[column_index] for row in reach], list(map(len, exact_users))
        )


def test_date_range_reach_is_estimated_from_stored_sketches(
    spark, crowded_dir, tmp_path
):
    approx_course_reach(spark, crowded_dir, str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / "course_day_sketches"))
    ((_, estimate),) = collect_sorted_rows(
        estimate_reach_between(sketches_df, date(2024, 1, 3), date(2024, 1, 5))
    )
    events = collect_sorted_rows(
        read_timed_events(spark, crowded_dir), "user_id", "event_time"
    )
    assert_close_estimates(
        [estimate],
        [len({user for user, event_time in events if 3 <= event_time.day <= 5})],
    )


@pytest.mark.parametrize("folder", ["large_sample_dir", "odd_dir", "crowded_dir"])
def test_heavy_keys(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    heavy_keys = collect_sorted_rows(approx_heavy_keys(spark, data_dir))
    for topic in TOPICS:
        keys_df = read_table(spark, data_dir, topic).select("record_key").dropna()
        exact_counts = Counter(keys_df.toArrow()["record_key"].to_pylist())
        error_bound = exact_counts.total() / 1000
        estimates = {
            key: count for topic_name, key, count in heavy_keys if topic_name == topic
        }
        assert estimates.keys() >= {
            key for key, count in exact_counts.items() if count >= 2 * error_bound
        }
        for key, count in estimates.items():
            assert exact_counts[key] >= error_bound >= abs(count - exact_counts[key])


@pytest.mark.parametrize("folder", ["large_sample_dir", "odd_dir"])
def test_play_span_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    plays_df = viewer_timeline(spark, data_dir).filter(
        "playing AND seconds_to_next IS NOT NULL"
    )
    spans = defaultdict(list)
    for course, seconds in collect_sorted_rows(
        plays_df, "course_id", "seconds_to_next"
    ):
        spans[course].append(seconds)

    quantiles = collect_sorted_rows(approx_play_span_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (course, len(course_spans)) for course, course_spans in spans.items()
    ]
    for course, count, *values in quantiles:
        assert values == sorted(values) and set(values) <= set(spans[course])
        for percentile, value in zip((50, 90, 99), values):
            assert (
                100 * sum(span <= value for span in spans[course])
                >= (percentile - 0.5) * count
            )
            assert (
                100 * sum(span < value for span in spans[course])
                <= (percentile + 0.5) * count
            )
