"""Tests for streaming jobs: starting offsets, strict mode, trigger intervals and time semantics."""

import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from coursepulse.catalog import get_streaming_jobs
from coursepulse.operators.metrics import ACTIVE_USERS, EVENT_TYPES_COUNT
from coursepulse.operators.positions import EARLIEST
from coursepulse.operators.windows import SlidingWindow
from coursepulse.schema import COURSE_TOPIC, TOPICS, USER_TOPIC
from coursepulse.sinks import tables
from coursepulse.sources.topics import PausedTopicFolder, TopicFolder
from coursepulse.streaming.archiver import RawArchiver
from coursepulse.streaming.course_signals import EventTimeCounts, SpikeAlerts
from coursepulse.streaming.deployment import Deployment, core_jobs, wait_until
from coursepulse.streaming.history import ClosedWindowHistory
from coursepulse.streaming.learner_state import UserVisits
from coursepulse.streaming.loader import EventLoader
from coursepulse.streaming.serving import MetricJob
from coursepulse.streaming.settings import Settings
from coursepulse.streaming.wall_clock import WallClockArchiver, WallClockMetricJob
from tests.support import (
    add_file,
    timestamp_at,
    make_df,
    make_payload,
    record,
    collect_sorted_rows,
)


@pytest.fixture
def settings(tmp_path):
    return Settings(
        TopicFolder(str(tmp_path), 1), str(tmp_path / "output"), start=EARLIEST
    )


def test_core_jobs_have_expected_refresh_intervals(spark, settings):
    intervals = [
        factory(spark, settings).refresh_seconds for factory in core_jobs().values()
    ]
    assert intervals == [10, 10, 60, 60, 60, 10, 10]


def test_batches_run_in_job_scheduler_pool_and_are_logged(
    spark, tmp_path, settings, caplog
):
    add_file(tmp_path, COURSE_TOPIC, [record(0, 1, make_payload()), record(1, 2, None)])
    job, pools = EventLoader(spark, settings), []
    get_current_pool = partial(
        spark.sparkContext.getLocalProperty, "spark.scheduler.pool"
    )
    job.apply = lambda batch: pools.append(get_current_pool())
    with caplog.at_level("INFO", logger="coursepulse"):
        job.run()
    assert pools == ["event_table"] and get_current_pool() is None
    assert "event_table, batch 0: 1 accepted, 1 rejected" in caplog.messages


def test_metric_job_skips_backlog_only_on_first_start(spark, tmp_path, settings):
    settings = replace(settings, start=None)
    add_file(tmp_path, USER_TOPIC, [record(0, 1, make_payload(user="1"))])
    assert collect_sorted_rows(MetricJob(spark, settings, ACTIVE_USERS).run()) == []
    add_file(
        tmp_path,
        USER_TOPIC,
        [record(1, 2, make_payload(user="2")), record(0, 3, make_payload(), 5)],
    )
    assert collect_sorted_rows(MetricJob(spark, settings, ACTIVE_USERS).run()) == [
        (1, 0, timestamp_at(10), 1),
        (1, 5, timestamp_at(10), 1),
    ]


def test_strict_job_fails_batch_and_lenient_job_reprocesses_it(
    spark, tmp_path, settings
):
    add_file(tmp_path, COURSE_TOPIC, [record(0, 1, make_payload())])
    add_file(
        tmp_path,
        COURSE_TOPIC,
        [record(1, 2, make_payload()), record(2, 3, make_payload(user=7))],
    )
    strict_loader = EventLoader(spark, replace(settings, strict=True))
    with pytest.raises(
        StreamingQueryException, match="'record_offset': 2, 'reason': 'not_string'"
    ):
        Deployment([strict_loader]).run()
    assert collect_sorted_rows(strict_loader.result(), "record_offset") == [(0,)]

    lenient_loader = EventLoader(spark, settings)
    assert collect_sorted_rows(lenient_loader.run(), "record_offset") == [(0,), (1,)]
    assert collect_sorted_rows(lenient_loader.rejected()) == [
        (0, 2, "not_string", "user_id", "k", make_payload(user=7))
    ]


def test_all_decoding_jobs_enforce_strict_mode(spark, tmp_path, settings):
    for topic in TOPICS:
        add_file(
            tmp_path,
            topic,
            [record(0, 1, make_payload()), record(1, 2, make_payload(user=7))],
        )
    factories = [
        factory
        for factory in get_streaming_jobs().values()
        if factory is not RawArchiver
    ]
    for query in [
        factory(spark, replace(settings, strict=True)).start() for factory in factories
    ]:
        with pytest.raises(StreamingQueryException, match="'reason': 'not_string'"):
            query.awaitTermination()


def test_file_with_old_modification_time_is_loaded_and_archived(
    spark, tmp_path, settings
):
    for offset, age_days in enumerate([0, 30, 15_000]):
        add_file(tmp_path, COURSE_TOPIC, [record(offset, 0, make_payload())], age_days)
        for job_class in (EventLoader, RawArchiver):
            assert job_class(spark, settings).run().count() == offset + 1


def test_loader_resumes_from_committed_offsets_and_commits_new_ones(
    spark, tmp_path, settings
):
    add_file(
        tmp_path,
        COURSE_TOPIC,
        [record(i, i, make_payload(), p) for i in (5, 6) for p in range(3)],
    )
    commits = [
        ("event_table", COURSE_TOPIC, *position, timestamp_at(0))
        for position in [(0, 6), (1, 8)]
    ]
    add_file(tmp_path, "offset_commits", commits)
    commit_log_path = str(tmp_path / "offset_commits.parquet")
    settings = replace(settings, commit_log=commit_log_path, export_positions=True)
    existing_df = make_df(spark, "stored_events", [("old", "c1", 1, None, None, None)])

    for _ in range(2):
        loader = EventLoader(spark, settings)
        loader.table.seed(existing_df)
        loaded_offsets = collect_sorted_rows(
            loader.run(), "partition_id", "record_offset"
        )
        assert loaded_offsets == [(0, 6), (1, 5), (1, 6), (2, 5), (2, 6), (None, None)]
    assert collect_sorted_rows(
        loader.commits.read(), "partition_id", "next_offset"
    ) == [(0, 7), (1, 7), (2, 7)]


@pytest.mark.parametrize("random_ids", [False, True])
def test_row_ids_are_deterministic_unless_random_ids_is_set(
    spark, tmp_path, settings, random_ids
):
    add_file(tmp_path, COURSE_TOPIC, [record(0, 1, make_payload(time=3600))])
    settings = replace(settings, random_ids=random_ids, source_zone="Europe/Paris")
    loaders = [
        EventLoader(spark, replace(settings, output_dir=str(tmp_path / n)))
        for n in "ab"
    ]
    (first_row,), (second_row,) = (
        collect_sorted_rows(loader.run(), "uuid", "event_time") for loader in loaders
    )
    assert (first_row[0] != second_row[0]) == random_ids
    assert first_row[1] == second_row[1] == timestamp_at(0)


def test_paused_source_reads_remaining_records_after_resume(spark, tmp_path, settings):
    add_file(tmp_path, COURSE_TOPIC, [record(i, i, str(i)) for i in range(3)])
    paused_source = PausedTopicFolder(str(tmp_path), pause_micros=1_704_067_201_000_000)
    for source, expected in [
        (paused_source, "0"),
        (replace(paused_source, resumed=True), "012"),
    ]:
        lines_df = RawArchiver(spark, replace(settings, source=source)).run()
        assert collect_sorted_rows(lines_df, "line_text") == [
            (f"(k,{value})",) for value in expected
        ]


def test_late_record_is_counted_after_state_compaction(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    arrivals = [(10, "old"), (4000, "old"), (9000, "new"), (9100, "new"), (4001, "old")]
    for offset, (second, event_type) in enumerate(arrivals):
        add_file(
            tmp_path,
            COURSE_TOPIC,
            [record(offset, second, make_payload(kind=event_type))],
        )
    assert collect_sorted_rows(MetricJob(spark, settings, EVENT_TYPES_COUNT).run()) == [
        ("new", 0, timestamp_at(9120), 2),
        ("old", 0, timestamp_at(7560), 2),
    ]


def test_late_event_merges_two_visits(spark, tmp_path, settings):
    add_file(
        tmp_path,
        USER_TOPIC,
        [record(i, 0, make_payload(time=1800 * i)) for i in (-1, 1)],
    )
    assert UserVisits(spark, settings).run().count() == 2
    add_file(tmp_path, USER_TOPIC, [record(2, 2, make_payload("c2", time=0))])
    assert collect_sorted_rows(UserVisits(spark, settings).run()) == [
        (1, timestamp_at(-1800), timestamp_at(1800), 3, 2)
    ]


def test_late_earliest_record_ends_alert_warm_up(spark, tmp_path, settings):
    add_file(
        tmp_path,
        COURSE_TOPIC,
        [record(i, 90_000, make_payload()) for i in range(1, 11)],
    )
    assert collect_sorted_rows(SpikeAlerts(spark, settings).run()) == []
    add_file(tmp_path, COURSE_TOPIC, [record(0, 0, None)])
    assert collect_sorted_rows(SpikeAlerts(spark, settings).run()) == [
        ("c1", timestamp_at(90_000), 10, 0)
    ]


def test_alert_is_appended_once_when_its_minute_spans_batches(
    spark, tmp_path, settings
):
    batches = [[0, *[3600] * 10], [3659] * 10, [3660] * 9, [3720, 3600], [3660], [3660]]
    for batch_id, seconds in enumerate(batches):
        records = [
            record(100 * batch_id + i, second, make_payload())
            for i, second in enumerate(seconds)
        ]
        add_file(tmp_path, COURSE_TOPIC, records)
    job = SpikeAlerts(spark, settings)
    assert collect_sorted_rows(job.run()) == [
        ("c1", timestamp_at(3600), 21, 1),
        ("c1", timestamp_at(3660), 11, 21),
    ]
    alerts_df = spark.read.parquet(job.warehouse.path("course_spike_alerts"))
    assert collect_sorted_rows(
        alerts_df, "batch_id", "minute_start", "event_count"
    ) == [
        (2, timestamp_at(3600), 20),
        (4, timestamp_at(3660), 10),
    ]


def test_rows_past_allowed_lateness_go_to_side_table(spark, tmp_path, settings):
    arrivals = enumerate([-5000, 659.999, 660])
    add_file(
        tmp_path,
        COURSE_TOPIC,
        [record(*arrival, make_payload(time=59)) for arrival in arrivals],
    )
    job = EventTimeCounts(spark, settings)
    assert collect_sorted_rows(job.run()) == [(timestamp_at(60), "c1", 2, 1)]
    assert collect_sorted_rows(job.too_late.read(), "record_offset") == [(2,)]


def test_history_closes_windows_after_delay_and_never_updates_them(
    spark, tmp_path, settings
):
    for seconds in ([1, 5, 50], [25, 200], [2, 210]):
        add_file(
            tmp_path,
            COURSE_TOPIC,
            [record(s, s, make_payload(user=str(s % 2))) for s in seconds],
        )
        job = ClosedWindowHistory(spark, settings, delay_seconds=30)
        job.run()
    user_counts = [1, 1, 1, 1, 1, 2, 2, 2, 1, 1, 1]
    event_counts = [2, 2, 3, 3, 3, 4, 2, 2, 1, 1, 1]
    assert collect_sorted_rows(job.history.read()) == [
        (timestamp_at(end), "c1", *counts)
        for end, *counts in zip(range(10, 120, 10), user_counts, event_counts)
    ]
    expected_late = [
        (timestamp_at(end), "c1", 0, 0, 2, timestamp_at(2)) for end in range(10, 70, 10)
    ]
    assert collect_sorted_rows(job.late.read()) == expected_late


def test_wall_clock_windows_slide_while_topic_is_idle(spark, tmp_path, settings):
    add_file(tmp_path, USER_TOPIC, [record(0, 0, make_payload(user="1"))])
    metric = replace(ACTIVE_USERS, window=SlidingWindow(600, 1))
    live_settings = replace(settings, start=None, live=True, refresh_seconds=1)
    job = WallClockMetricJob(spark, live_settings, metric)
    seen_windows = set()
    start_time = time.time()

    def has_window_advanced():
        assert time.time() < start_time + 120
        seen_windows.update(
            collect_sorted_rows(
                job.result().selectExpr("unix_seconds(window_end)", "user_count")
            )
        )
        return len(seen_windows) > 1

    with Deployment([job]).running() as queries:
        add_file(
            tmp_path,
            USER_TOPIC,
            [record(i, 0, make_payload(user=str(i))) for i in (2, 3)],
        )
        wait_until(queries, has_window_advanced)
    assert all(end > start_time and user_count == 2 for end, user_count in seen_windows)
    assert not spark.streams.active


def test_wall_clock_archiver_writes_empty_folders_for_idle_triggers(
    spark, tmp_path, settings
):
    add_file(tmp_path, COURSE_TOPIC, [record(0, 0, None, key=None)])
    job = WallClockArchiver(spark, replace(settings, live=True, refresh_seconds=1))
    with Deployment([job]).running() as queries:
        wait_until(queries, lambda: len(job.archive.names()) >= 3)
    assert collect_sorted_rows(job.result(), "line_text") == [("(null,null)",)]
