"""Test that hot keys (duplicates, a stuck player or a guest account) are split across tasks."""

from datetime import timedelta

import pytest

from coursepulse.catalog import get_batch_jobs
from coursepulse.schema import TOPICS
from tests.odd_tables import TOPICS_START, generate_edge_case_tables
from tests.support import add_file, configured, make_payload, task_loads

GROUP_ROWS = 80_000

# One job for each sort, join or deduplication strategy in the library.
JOBS = [
    "approx_play_span_quantiles",
    "archive_backfill_events",
    "arrival_lag_profile",
    "backfill_active_users",
    "backfill_course_played_time",
    "course_funnel",
    "daily_course_metrics",
    "enrollment_history",
    "erase_withdrawn_learners",
    "event_table_dedup",
    "linked_accounts",
    "offset_gaps",
    "playback_intervals",
    "session_summary",
    "split_keys",
    "stream_dedup_events",
    "stream_event_table_load",
    "stream_raw_archive",
    "stream_user_visits",
    "stream_video_delivery_match",
    "stream_viewer_play_totals",
    "viewer_timeline",
]


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    for table, rows in generate_edge_case_tables(seed=2).items():
        add_file(data_dir, table, rows)
    indices = range(GROUP_ROWS)
    repeated_payload = make_payload()
    timestamps = [TOPICS_START + timedelta(seconds=n) for n in indices]
    for topic in TOPICS:
        add_file(
            data_dir,
            topic,
            [(0, 7, TOPICS_START, "copy", repeated_payload)] * GROUP_ROWS,
        )
        add_file(
            data_dir,
            topic,
            [(n, 8, TOPICS_START, "stuck", repeated_payload) for n in indices],
        )
        add_file(
            data_dir,
            topic,
            [(n, 9, timestamps[n], "guest", make_payload(time=n)) for n in indices],
        )
    guest_fields = ("c1", 1, "s1", "play_video")
    add_file(
        data_dir,
        "stored_events",
        [(f"copy{n}", *guest_fields, TOPICS_START) for n in indices],
    )
    add_file(
        data_dir,
        "stored_events",
        [(f"guest{n}", *guest_fields, timestamps[n]) for n in indices],
    )
    add_file(
        data_dir,
        "archive_lines",
        [(0, 0, n + 1, f"(k,{repeated_payload})") for n in indices],
    )
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_each_task_reads_less_than_half_of_hot_key_rows(
    spark, event_log_dir, hot_dir, name
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf), task_loads(
        spark, event_log_dir
    ) as task_metrics:
        get_batch_jobs()[name](spark, hot_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    assert 0 < max(task.shuffled for task in task_metrics) < GROUP_ROWS / 2
