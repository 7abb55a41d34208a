"""Test topic, commit log and archive jobs against hand-calculated results."""

import pytest

from coursepulse.catalog import get_batch_jobs
from tests.support import (
    EPOCH,
    add_tables,
    timestamp_at,
    make_payload,
    record,
    collect_sorted_rows,
)

JOBS = get_batch_jobs()
CLOCK_RESET_TIME = "2001-01-01T00:00:00"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, params=None, **tables):
        return JOBS[job_name](
            spark, add_tables(tmp_path / job_name, **tables), **params or {}
        )

    return run_job


def make_playback_records(*events):
    """Build topic records from (second, event_type[, user[, partition]]) tuples."""

    def make_record(offset, second, event_type, user=1, partition=0):
        return record(
            offset,
            0,
            make_payload(user=str(user), kind=event_type, time=second),
            partition,
        )

    return [make_record(offset, *event) for offset, event in enumerate(events)]


def test_stalled_consumer_lag_grows_hourly_and_is_null_without_end_offset(run):
    arrival_by_offset = {9: 3600, 19: 3700, 99: 7200, 299: 14_399}
    commits = [(0, 5), (3650, 8), (3660, 2)]
    lag_df = run(
        "consumer_lag",
        course_topic=[
            record(offset, second, None) for offset, second in arrival_by_offset.items()
        ],
        offset_commits=[
            ("j", "course_topic", 0, offset, timestamp_at(s))
            for s, offset in commits * 2
        ],
    )
    assert collect_sorted_rows(lag_df.drop("job_name", "topic")) == [
        (timestamp_at(0), 1, None, None, 0, 0),
        (timestamp_at(3600), 2, 18, 18, 1, 6),
        (timestamp_at(7200), 0, 98, 98, 0, 0),
        (timestamp_at(10_800), 0, 298, 298, 0, 0),
    ]


def test_clock_skew_detects_buffering_and_reset_despite_one_on_time_event(run):
    session_times = {
        "ahead": [301, 302],
        "behind": [-400, -410],
        "buffered": [-3600, -1800, 0],
        "reset": [0, CLOCK_RESET_TIME],
        "fine": [-300, 300],
        "": [CLOCK_RESET_TIME],
    }
    payloads = [
        make_payload(time=time, session=session_id)
        for session_id in session_times
        for time in session_times[session_id]
    ]
    skew_df = run(
        "client_clock_skew",
        course_topic=[record(i, 0, payload) for i, payload in enumerate(payloads)],
    )
    assert collect_sorted_rows(
        skew_df, "session_id", "verdict", "off_events", "skew_ms"
    ) == [
        ("ahead", "ahead", 2, 302_000),
        ("behind", "behind", 2, -400_000),
        ("buffered", "buffered", 2, 0),
        ("reset", "reset", 1, 0),
    ]


def test_archive_coverage_counts_missing_events_regardless_of_clock_skew(run):
    distant_past = -200_000 * 3600
    archived_times = [10, 20, distant_past, distant_past + 1, distant_past + 2, 9000]
    stored_times = [10, 30, distant_past, distant_past + 3, -1]
    tables = {
        "archive_lines": [
            (1000 * (EPOCH + 10 * i), 0, 1, f"(k,{make_payload(time=t)})")
            for i, t in enumerate(archived_times)
        ],
        "stored_events": [
            (str(t), "c1", 1, "s1", "play_video", timestamp_at(t)) for t in stored_times
        ],
    }
    coverage_rows = collect_sorted_rows(run("archive_coverage", **tables))
    assert coverage_rows == [
        (timestamp_at(distant_past), 1, 2, 0),
        (timestamp_at(0), 1, 1, 1),
        (timestamp_at(7200), 0, 1, 0),
    ]
    assert (
        sum(row[2] for row in coverage_rows)
        == run("archive_backfill_events", **tables).count()
    )


def test_serving_row_is_stale_after_its_last_window_ends(run):
    arrivals = [(39.999, 0, "1"), (39, 0, "2"), (40, 1, "3"), (100, 2, "4")]
    records = [
        record(0, second, make_payload(user=user), p) for second, p, user in arrivals
    ]
    staleness_df = run(
        "serving_staleness", {"as_of": timestamp_at(109)}, course_topic=records
    )
    assert collect_sorted_rows(staleness_df) == [("c1", 3, 1, 1, timestamp_at(90))]


def test_topic_gap_equal_to_minimum_duration_is_reported(run):
    records = [
        record(0, second, None, p)
        for p, second in enumerate([0, 29.999, 59.999, 90_000])
    ]
    assert collect_sorted_rows(
        run("topic_silences", user_topic=records, video_topic=records[:1])
    ) == [
        ("user_topic", timestamp_at(29.999), timestamp_at(59.999), 30_000),
        ("user_topic", timestamp_at(59.999), timestamp_at(90_000), 89_940_001),
    ]


def test_lag_thresholds_are_exclusive_and_equal_timestamps_are_in_order(run):
    event_times = [0.001, -60, -60, -60.001, -3600.001]
    records = [
        record(i, 0.0009, make_payload(time=t), int(i == 0))
        for i, t in enumerate(event_times)
    ]
    profile_df = run("arrival_lag_profile", course_topic=records + records[-1:])
    assert collect_sorted_rows(profile_df) == [
        (timestamp_at(0), 5, 1, 2, 1, 60_000, *[3_600_001] * 3, 2)
    ]


def test_snapshot_windows_include_start_and_exclude_end(run):
    arrivals = [
        (-0.001, "1"),
        (0, "2"),
        (3539.999, "3"),
        (3540, "4"),
        (3540, "04"),
        (3600, "5"),
    ]
    records = [
        record(i, second, make_payload(user=user))
        for i, (second, user) in enumerate(arrivals)
    ]
    other_course_records = [
        record(6, -5, make_payload("silent")),
        record(7, 3600, make_payload("future")),
    ]
    snapshot_df = run(
        "course_dashboard_snapshot",
        {"as_of": timestamp_at(3600)},
        course_topic=records + other_course_records,
        video_topic=make_playback_records(
            (0.9, "play_video"), (7.1, "stop_video"), (9, "play_video")
        ),
    )
    assert collect_sorted_rows(snapshot_df) == [
        ("c1", timestamp_at(3540), 1, 4, 7),
        ("silent", timestamp_at(-5), 0, 0, 0),
    ]


def test_partition_health_counts_duplicates_separately_and_breaks_key_ties(run):
    records = [
        record(0, 0, "é", key="b"),
        record(1, 9.999, None, key="B"),
        record(5, 10, "", key=None),
    ]
    health_df = run(
        "partition_health",
        user_topic=[*records, records[0], record(0, 0, "x", 1, None)],
    )
    assert collect_sorted_rows(health_df.drop("topic")) == [
        (0, 3, 1, 0.75, 2, 1, 2, "B", 1),
        (1, 1, 0, 0.25, 1, 1, 1, None, 0),
    ]


def test_user_is_overcounted_only_when_in_multiple_partitions_within_window(run):
    arrivals = [(9.999, "7"), (50, "007"), (59, "+7"), (55, "8"), (110, "7")]
    records = [
        record(0, s, make_payload(user=user), p) for p, (s, user) in enumerate(arrivals)
    ]
    assert collect_sorted_rows(
        run("partition_overcount", course_topic=records * 2)
    ) == [
        (timestamp_at(60), "c1", 4, 2, 1),
        *((timestamp_at(end), "c1", 3, 2, 1) for end in range(70, 120, 10)),
    ]


def test_field_census_uses_last_value_for_duplicate_keys_and_counts_empty_objects(run):
    payloads = [
        '{"user_id":7,"user_\\u0069d":"7"}',
        '{"user_id":null,"a":{"b":1.5}}',
        '{"a":[]}',
    ]
    records = [
        record(i, i, payload)
        for i, payload in enumerate([*payloads, "{}", "[]", None, "{} x"])
    ]
    assert collect_sorted_rows(
        run("payload_field_census", course_topic=records + records[:1])
    ) == [
        ("a", "array", 1, 0.25, timestamp_at(2), timestamp_at(2), False),
        ("a", "object", 1, 0.25, timestamp_at(1), timestamp_at(1), False),
        ("user_id", "null", 1, 0.25, timestamp_at(1), timestamp_at(1), False),
        ("user_id", "string", 1, 0.25, timestamp_at(0), timestamp_at(0), True),
    ]


def test_resume_uses_latest_commit_only_if_within_partition_offset_range(run):
    records = [
        record(offset, 50 - offset, None, p) for offset in (5, 7, 7) for p in range(4)
    ]
    commits = [
        (0, 8, 1),
        (0, 5, 2),
        (0, 6, 2),
        (1, 8, 0),
        (2, 6, 0),
        (2, 9, 1),
        (3, 4, 0),
    ]
    positions_df = run(
        "resume_positions",
        course_topic=records,
        user_topic=records[:1],
        offset_commits=[
            ("event_table", "course_topic", p, o, timestamp_at(s))
            for p, o, s in commits
        ],
    )
    assert collect_sorted_rows(
        positions_df.filter("job_name IN ('active_users', 'event_table')")
    ) == [
        ("active_users", 0, 6, "latest", 0, None),
        ("event_table", 0, 6, "committed", 1, timestamp_at(43)),
        ("event_table", 1, 8, "committed", 0, None),
        ("event_table", 2, 5, "earliest", 2, timestamp_at(43)),
        ("event_table", 3, 5, "earliest", 2, timestamp_at(43)),
    ]


def test_split_keys_breaks_timestamp_ties_by_partition(run):
    arrivals = [(0, 5), (1, 5), (1, 2), (2, 5)]
    records = [record(i, s, None, p, key="") for i, (s, p) in enumerate(arrivals)]
    other_key_records = [
        record(7, 0, None, 1, None),
        record(8, 0, None, 2, None),
        record(9, 0, None, 1, "k"),
    ]
    split_keys_df = run("split_keys", video_topic=records * 2 + other_key_records)
    assert collect_sorted_rows(split_keys_df) == [
        ("video_topic", "", 2, 4, 5, 5, 2, timestamp_at(1))
    ]


def test_reconciliation_ignores_redeliveries_and_reports_misrouted_records(run):
    matched, missing, misrouted = (
        make_payload(kind=event_type)
        for event_type in ("play_video", "VIDEO", "enroll")
    )
    all_records = [
        record(i, i, payload) for i, payload in enumerate([matched, missing, misrouted])
    ]
    mismatches_df = run(
        "topic_reconciliation",
        user_topic=all_records * 2,
        course_topic=[*all_records, record(8, 0, missing), record(9, 0, matched)],
        video_topic=all_records[::2],
    )
    count_columns = ("user_records", "course_records", "video_records")
    assert collect_sorted_rows(mismatches_df, "event_type", *count_columns) == [
        ("VIDEO", 1, 2, 0),
        ("enroll", 1, 1, 1),
    ]


def test_archive_replay_computes_played_time_per_file_number_and_hour(run):
    events = [
        (0, 0, 0, "play_video"),
        (0, 0, 3, "view_page"),
        (0, 1, 4, "stop_video"),
        (3_599_999, 0, 10, "PLAY_VIDEO"),
        (3_599_999, 0, 20, "stop_video"),
        (3_599_999, 0, 20, "play_video"),
        (3_599_999, 0, 22, "play_video"),
        (3_600_000, 0, 90, "stop_video"),
    ]
    lines = [
        (
            1000 * EPOCH + ms,
            file_no,
            line_no,
            f"(k,{make_payload(kind=event_type, time=second)})",
        )
        for line_no, (ms, file_no, second, event_type) in enumerate(events, 1)
    ]
    assert collect_sorted_rows(run("archive_replay_metrics", archive_lines=lines)) == [
        (timestamp_at(0), "c1", 7, 1, 12),
        (timestamp_at(3600), "c1", 1, 1, 0),
    ]


def test_adjacent_playback_intervals_are_not_concurrent(run):
    intervals = [(1, 0, 10), (2, 10, 20), (3, 15, 16), (1, 18, 30)]
    play_events = [(start, "play_video", user) for user, start, _ in intervals]
    stop_events = [(end, "stop_video", user, 1) for user, _, end in intervals]
    records = [
        *make_playback_records(*play_events, *stop_events),
        record(99, 0, make_payload("idle")),
    ]
    assert collect_sorted_rows(run("peak_concurrent_viewers", video_topic=records)) == [
        ("c1", 2, EPOCH + 15, 30),
        ("idle", 0, None, 0),
    ]


def test_playback_intervals_can_be_zero_length_or_unclosed(run):
    actions = ["stop", "play", "play", "seek", "play", "pause", "play", "play"]
    records = make_playback_records(
        *zip([0, 1, 2, 5, 5.9, 5.1, 7, 9], (f"{action}_video" for action in actions))
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(
            run("playback_intervals", video_topic=records * 2)
        )
    ] == [
        (1, EPOCH + 1, EPOCH + 5, 2, "seek_video"),
        (2, EPOCH + 5, EPOCH + 5, 1, "pause_video"),
        (3, EPOCH + 7, EPOCH + 9, 2, None),
    ]


def test_played_time_counts_only_in_windows_containing_both_play_and_stop(run):
    records = make_playback_records((59.999, "play_video"), (120, "stop_video", 1, 4))
    assert collect_sorted_rows(
        run("played_time_by_event_time", video_topic=records)
    ) == [
        (timestamp_at(end), "c1", 1, 61 if 180 <= end <= 3600 else 0)
        for end in range(60, 3780, 60)
    ]
