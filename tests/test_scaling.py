"""Use Spark task metrics to test that scan and shuffle volumes scale with batch or table size."""

import random
from collections import defaultdict

import pytest

from coursepulse.operators.overlap import find_similar_courses
from coursepulse.operators.positions import EARLIEST
from coursepulse.plans.topic_health import approx_heavy_keys
from coursepulse.schema import COURSE_TOPIC, USER_TOPIC
from coursepulse.sources.topics import TopicFolder
from coursepulse.streaming.deployment import Deployment, core_jobs
from coursepulse.streaming.job import takeover_settings
from coursepulse.streaming.learner_state import UserVisits, ViewerPlayTotals
from coursepulse.streaming.loader import EventLoader
from coursepulse.streaming.settings import Settings
from tests.support import (
    add_file,
    add_tables,
    timestamp_at,
    configured,
    make_df,
    make_payload,
    record,
    collect_sorted_rows,
    task_loads,
)

NUM_LEARNERS = 100_000


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [(ViewerPlayTotals, "play_time", [100, 50]), (UserVisits, "event_count", [2, 3])],
)
def test_on_time_and_late_records_scan_small_fraction_of_state(
    spark, event_log_dir, tmp_path, job, column, values
):
    settings = Settings(TopicFolder(str(tmp_path)), str(tmp_path / "output"), EARLIEST)
    add_file(
        tmp_path,
        job.topic,
        [record(n, 0, make_payload(user=str(n))) for n in range(NUM_LEARNERS)],
    )
    job(spark, settings).run()
    for second, expected in zip((100, 50), values):
        stop_payload = make_payload(user="54321", kind="stop_video", time=second)
        add_file(
            tmp_path, job.topic, [record(NUM_LEARNERS + second, 100, stop_payload)]
        )
        with task_loads(spark, event_log_dir) as task_metrics:
            result_df = job(spark, settings).run()
        assert 0 < sum(task.scanned for task in task_metrics) < NUM_LEARNERS / 8
        assert collect_sorted_rows(result_df.filter("user_id = 54321"), column) == [
            (expected,)
        ]


def test_takeover_skips_files_before_starting_offset(spark, event_log_dir, tmp_path):
    for base_offset in range(0, 5000, 1000):
        add_file(
            tmp_path,
            COURSE_TOPIC,
            [record(base_offset + n, 0, make_payload()) for n in range(1000)],
        )
    add_file(
        tmp_path,
        "offset_commits",
        [("event_table", COURSE_TOPIC, 0, 4990, timestamp_at(0))],
    )
    loader = EventLoader(spark, takeover_settings(spark, str(tmp_path), None))
    assert loader.first_position(COURSE_TOPIC) == {0: 4990}
    with task_loads(spark, event_log_dir) as task_metrics:
        result_df = loader.run()
    assert sum(task.scanned for task in task_metrics) < 1100 and result_df.count() == 10


def test_deployment_resolves_all_starting_offsets_in_one_scan(
    spark, event_log_dir, tmp_path
):
    records = [record(n, 0, None, key=None) for n in range(1000)] * 2
    commits = [
        ("event_table", COURSE_TOPIC, 0, 1000, timestamp_at(1)),
        ("event_table", USER_TOPIC, 0, 7, timestamp_at(2)),
        ("event_types_count", COURSE_TOPIC, 0, 1001, timestamp_at(0)),
        ("event_types_count", COURSE_TOPIC, 1, 5, timestamp_at(0)),
        ("retired_job", COURSE_TOPIC, 0, 3, timestamp_at(0)),
        *(("raw_archive", COURSE_TOPIC, 0, n, timestamp_at(n)) for n in range(1001)),
    ]
    add_file(tmp_path, COURSE_TOPIC, [record(5, 0, make_payload(), partition=1)])
    data_dir = add_tables(
        tmp_path, user_topic=records, course_topic=records, offset_commits=commits
    )
    settings = takeover_settings(spark, data_dir, None)
    jobs = [job(spark, settings) for job in core_jobs().values()]
    with task_loads(spark, event_log_dir) as task_metrics:
        Deployment(jobs).run()
    assert sum(task.scanned for task in task_metrics) < 1.1 * (
        2 * len(records) + len(commits)
    )
    assert {job.name: job.first_position(job.topic) for job in jobs} == {
        "active_users": {0: 1000},
        "active_users_in_course": {0: 1000, 1: 6},
        "event_types_count": {0: 1000, 1: 5},
        "event_types_count_in_course": {0: 1000, 1: 6},
        "course_played_time": {},
        "event_table": {0: 1000, 1: 5},
        "raw_archive": {0: 1000, 1: 5},
    }


def test_similar_courses_with_crawlers_stay_exact_without_quadratic_shuffle(
    spark, event_log_dir
):
    shuffle_totals = []
    for num_courses in (800, 1600):
        rng, courses = random.Random(num_courses), [f"c{i}" for i in range(num_courses)]
        course_counts = [num_courses // 2] * 30 + [2] * num_courses
        user_courses = [
            (user, c)
            for user, n in enumerate(course_counts)
            for c in rng.sample(courses, n)
        ]
        with task_loads(spark, event_log_dir) as task_metrics:
            events_df = make_df(spark, "user_id bigint, course_id string", user_courses)
            actual = collect_sorted_rows(
                find_similar_courses(events_df, 3),
                "course_id",
                "place",
                "other_course_id",
            )
        shuffle_totals.append(sum(task.shuffled for task in task_metrics))

        user_bitmaps, expected = defaultdict(int), []
        for user, course in user_courses:
            user_bitmaps[course] |= 1 << user
        for course, bitmap in sorted(user_bitmaps.items()):
            candidates = sorted(
                (
                    -(bitmap & other_bitmap).bit_count()
                    / (bitmap | other_bitmap).bit_count(),
                    other_course,
                )
                for other_course, other_bitmap in user_bitmaps.items()
                if other_course != course
            )
            expected += [
                (course, rank, other_course)
                for rank, (_, other_course) in enumerate(candidates[:3], 1)
            ]
        assert actual == expected
    assert shuffle_totals[1] < 2.4 * shuffle_totals[0]


def test_sketch_merging_is_distributed_across_tasks(
    spark, event_log_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("coursepulse.plans.topic_health.SKETCH_MERGERS", 6)
    for offset in range(36):
        add_file(tmp_path, USER_TOPIC, [record(offset, 0, None)])
    task_per_file_conf = {
        "spark.sql.files.minPartitionNum": "1000",
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, task_per_file_conf), task_loads(
        spark, event_log_dir
    ) as task_metrics:
        assert collect_sorted_rows(approx_heavy_keys(spark, add_tables(tmp_path))) == [
            (USER_TOPIC, "k", 36)
        ]
    assert max(task.shuffled for task in task_metrics) <= 18
