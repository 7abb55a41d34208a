"""Streaming jobs produce the same tables despite late data, redeliveries, crashes and restarts."""

import random
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from coursepulse.catalog import get_batch_jobs, get_streaming_jobs
from coursepulse.operators.decode import decode_valid_events
from coursepulse.operators.metrics import ACTIVE_USERS_IN_COURSE, METRICS
from coursepulse.operators.positions import EARLIEST
from coursepulse.operators.windows import LAST_HOUR
from coursepulse.plans.consumers import resume_positions
from coursepulse.plans.ingest import rejected_records
from coursepulse.schema import (
    COURSE_TOPIC,
    EVENT_FIELDS,
    RECORD_ID,
    TOPICS,
    USER_TOPIC,
    VIDEO_TOPIC,
)
from coursepulse.sources.tables import read_stored_events, read_table, read_topic_events
from coursepulse.sources.topics import TopicFolder
from coursepulse.streaming.deployment import (
    Deployment,
    core_jobs,
    stream_all_jobs,
    stream_deployment_takeover,
)
from coursepulse.streaming.feeds import TopicRouter
from coursepulse.streaming.learner_state import LearnerStateMerge
from coursepulse.streaming.settings import Settings
from tests.odd_tables import TOPICS_START
from tests.support import (
    add_file,
    assert_close_estimates,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")

# Maps streaming job names to the names of their SQL definitions.
TABLES_WITH_SQL = {
    **{metric.name: f"stream_{metric.name}" for metric in METRICS},
    "active_user_changes": "stream_active_user_changes",
    "closed_window_history": "stream_closed_window_history",
    "course_spike_alerts": "stream_course_spike_alerts",
    "event_time_counts": "stream_event_time_counts",
    "learner_state": "stream_learner_state_merge",
    "user_visits": "stream_user_visits",
    "video_delivery_match": "stream_video_delivery_match",
    "viewer_play_totals": "stream_viewer_play_totals",
}


def deliveries(records: list[tuple], topic: str) -> list[list[tuple]]:
    """Split records into five files to simulate out-of-order delivery.

    The first three are split within high-traffic minutes, the fourth holds randomly delayed
    records, and the fifth holds the earliest records. The video topic lags the others, and
    duplicates of a record may land in different files.
    """
    rng = random.Random(topic)
    minutes = (2, 60.5, 70.5) if topic == VIDEO_TOPIC else (2, 70.4, 99.5)
    boundaries = [TOPICS_START + timedelta(minutes=minute) for minute in minutes]
    files = [[] for _ in range(5)]
    for record in records:
        files[
            3 if rng.random() < 0.1 else bisect_right(boundaries, record[2]) - 1
        ].append(record)
    return files


def crash_before_commit(job):
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("lost after writing")

    job.process = process_and_crash
    return job


@pytest.fixture(scope="module")
def jobs(spark, odd_dir, tmp_path_factory):
    """All streaming jobs after processing the edge-case topics with a crash and restarts."""
    source_dir = tmp_path_factory.mktemp("live")
    output_dir = str(tmp_path_factory.mktemp("output"))
    source = TopicFolder(str(source_dir), max_files_per_batch=1)
    settings = Settings(source, output_dir, EARLIEST, export_positions=True)
    files = {
        name: deliveries(collect_sorted_rows(read_table(spark, odd_dir, name)), name)
        for name in TOPICS
    }

    def add_files_and_create_jobs(*file_indices):
        for topic in TOPICS:
            for file_index in file_indices:
                add_file(source_dir, topic, files[topic][file_index])
        new_jobs = {
            name: job(spark, settings) for name, job in get_streaming_jobs().items()
        }
        history_df = read_stored_events(spark, odd_dir)
        return new_jobs | {
            LearnerStateMerge.name: LearnerStateMerge(spark, settings, history_df)
        }

    Deployment(list(add_files_and_create_jobs(0).values())).run()
    for query in [
        crash_before_commit(job).start()
        for job in add_files_and_create_jobs(1).values()
    ]:
        with pytest.raises(StreamingQueryException, match="lost after writing"):
            query.awaitTermination()
    restarted_jobs = add_files_and_create_jobs(2, 3, 4)
    Deployment(list(restarted_jobs.values())).run()
    return restarted_jobs


def test_history_and_late_table_account_for_every_event(jobs):
    job = jobs["closed_window_history"]
    columns = ("window_end", "course_id", "event_count")
    late_counts = Counter(collect_sorted_rows(job.late.read(), *columns[:2]))
    history_rows = collect_sorted_rows(job.history.read(), *columns)
    on_time_counts = Counter({row[:2]: row[2] for row in history_rows})
    assert late_counts and len(on_time_counts) == len(history_rows)
    assert on_time_counts + late_counts == {
        row[:2]: row[2] for row in collect_sorted_rows(job.result(), *columns)
    }


def test_alerts_for_closed_minutes_are_appended_once(jobs, odd_dir):
    job = jobs["course_spike_alerts"]
    key_columns = ("course_id", "minute_start")
    last_minute_sql = (
        f"SELECT date_trunc('minute', max(arrival_time)) FROM {COURSE_TOPIC}"
    )
    ((open_minute,),) = collect_sorted_rows(run_sql(odd_dir, last_minute_sql))
    append_counts = Counter(collect_sorted_rows(job.alerts.read(), *key_columns))
    current_alerts = collect_sorted_rows(job.result(), *key_columns)
    assert set(append_counts.values()) == {1}
    assert all(
        (alert in append_counts) == (alert[1] < open_minute) for alert in current_alerts
    )


@pytest.mark.parametrize("name", ["closed_window_history", "distinct_events"])
def test_optional_jobs_quarantine_same_records_as_loader(jobs, name):
    assert_same_rows(jobs[name].rejected(), jobs["event_table"].rejected())


@pytest.mark.parametrize(
    "name", ["active_users", "raw_archive", "video_delivery_match"]
)
def test_exported_offsets_match_topic_end_offsets(jobs, odd_dir, name):
    topics = {
        jobs[name].topic,
        *([VIDEO_TOPIC] if name == "video_delivery_match" else []),
    }
    end_offsets_sql = " UNION ".join(
        f"SELECT '{topic}' AS topic, partition_id, max(record_offset) + 1 FROM {topic} GROUP BY ALL"
        for topic in topics
    )
    exported_offsets = collect_sorted_rows(
        jobs[name].commits.read(), "topic", "partition_id", "next_offset"
    )
    assert exported_offsets == collect_sorted_rows(run_sql(odd_dir, end_offsets_sql))


def test_each_record_is_loaded_or_quarantined_once(spark, jobs, odd_dir):
    loader = jobs["event_table"]
    columns = [*RECORD_ID, *EVENT_FIELDS]
    valid_rows = set(
        collect_sorted_rows(read_topic_events(spark, odd_dir, COURSE_TOPIC), *columns)
    )
    assert collect_sorted_rows(loader.result(), *columns) == sorted(valid_rows)
    row_ids = {row_id for (row_id,) in collect_sorted_rows(loader.result(), "uuid")}
    assert len(row_ids) == len(valid_rows) and all(map(UUID.fullmatch, row_ids))
    processed_ids = collect_sorted_rows(
        loader.result(), *RECORD_ID
    ) + collect_sorted_rows(loader.rejected(), *RECORD_ID)
    records_df = read_table(spark, odd_dir, COURSE_TOPIC)
    assert sorted(processed_ids) == sorted(
        set(collect_sorted_rows(records_df, *RECORD_ID))
    )


def test_archive_preserves_all_lines_including_duplicates(spark, jobs, odd_dir):
    expected = Counter()
    for *_, key, value in collect_sorted_rows(read_table(spark, odd_dir, COURSE_TOPIC)):
        key, value = ("null" if text is None else text for text in (key, value))
        expected.update(f"({key},{value})".split("\n"))
    assert (
        Counter(line for _, line in collect_sorted_rows(jobs["raw_archive"].result()))
        == expected
    )


def test_deduplicated_feed_contains_each_event_once(spark, jobs, odd_dir):
    events_df = read_topic_events(spark, odd_dir, COURSE_TOPIC)
    source_rows = set(collect_sorted_rows(events_df, *EVENT_FIELDS, *RECORD_ID))
    feed_rows = collect_sorted_rows(jobs["distinct_events"].result())
    assert set(feed_rows) <= source_rows
    assert [row[:5] for row in feed_rows] == sorted({row[:5] for row in source_rows})


def test_router_rekeys_each_record_once(spark, jobs, odd_dir):
    events = decode_valid_events(
        read_table(spark, odd_dir, USER_TOPIC), TopicRouter.fields
    ).collect()
    expected = {
        (target_topic, row.partition_id, row.record_offset, key, row.record_value)
        for row, key in ((row, f"{row.user_id}:{row.course_id}") for row in events)
        for target_topic in (COURSE_TOPIC, VIDEO_TOPIC)
        if target_topic == COURSE_TOPIC or "video" in row.event_type.lower()
    }
    routed_rows = collect_sorted_rows(jobs["topic_router"].result())
    assert [row[:-1] for row in routed_rows] == sorted(expected)
    key_partitions = {(key, partition) for *_, key, _, partition in routed_rows}
    assert len(key_partitions) == len(dict(key_partitions)) and set(
        dict(key_partitions).values()
    ) == set(range(8))


def test_approx_active_users_is_within_tolerance_for_every_window(spark, jobs, odd_dir):
    metric = replace(ACTIVE_USERS_IN_COURSE, keys=("course_id",), window=LAST_HOUR)
    series = collect_sorted_rows(
        metric.series(read_topic_events(spark, odd_dir, COURSE_TOPIC))
    )
    (last_arrival,) = collect_sorted_rows(
        read_table(spark, odd_dir, COURSE_TOPIC), "arrival_time"
    )[-1]
    exact_counts = [
        row[1:] for row in series if row[1] <= last_arrival + timedelta(minutes=1)
    ]
    estimates = collect_sorted_rows(jobs["approx_active_users"].result())
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    assert_close_estimates(
        [row[2] for row in estimates], [row[2] for row in exact_counts]
    )


def test_deployment_report_is_independent_of_stop_point(spark, jobs, odd_dir):
    rejected_counts = Counter(
        topic for topic, *_ in collect_sorted_rows(rejected_records(spark, odd_dir))
    )
    expected = [
        (
            "event_table",
            jobs["event_table"].result().count(),
            None,
            rejected_counts[COURSE_TOPIC],
        ),
        ("raw_archive", jobs["raw_archive"].result().count(), None, 0),
    ]
    for metric in METRICS:
        values = [row[-1] for row in collect_sorted_rows(jobs[metric.name].result())]
        expected.append(
            (metric.name, len(values), sum(values), rejected_counts[metric.topic])
        )
    assert collect_sorted_rows(stream_all_jobs(spark, odd_dir, stop_at=0.3)) == sorted(
        expected
    )
