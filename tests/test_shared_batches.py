"""Jobs that read the same files share one decoded batch. Malformed records are synthetic."""

from dataclasses import replace
from threading import Barrier

import pytest

from coursepulse.operators.metrics import EVENT_TYPES_COUNT
from coursepulse.operators.positions import EARLIEST, LATEST
from coursepulse.schema import COURSE_TOPIC
from coursepulse.sources.topics import KafkaTopics, TopicFolder
from coursepulse.storage import Folder
from coursepulse.streaming.deployment import Deployment
from coursepulse.streaming.loader import EventLoader
from coursepulse.streaming.serving import MetricJob
from coursepulse.streaming.settings import Settings
from coursepulse.streaming.sharing import read_batch_files
from coursepulse.streaming.wall_clock import WallClockMetricJob
from tests.support import (
    add_file,
    assert_same_rows,
    make_payload,
    record,
    collect_sorted_rows,
    task_loads,
)

FILE_ROWS = 2000


@pytest.fixture
def settings(tmp_path):
    return Settings(TopicFolder(str(tmp_path), 1), str(tmp_path / "output"), EARLIEST)


def make_metric_and_loader_jobs(spark, settings):
    return [MetricJob(spark, settings, EVENT_TYPES_COUNT), EventLoader(spark, settings)]


def run_concurrently(jobs):
    """Run jobs with equal batch counts, using a barrier so that even small batches overlap."""
    barrier = Barrier(len(jobs), timeout=120)

    def with_barrier(apply):
        def wait_and_apply(batch):
            barrier.wait()
            apply(batch)

        return wait_and_apply

    for job in jobs:
        job.apply = with_barrier(job.apply)
    Deployment(jobs).run()


def test_concurrent_jobs_scan_files_once_and_match_standalone_output(
    spark, event_log_dir, tmp_path, settings
):
    payloads = [
        make_payload(),
        make_payload(kind="enroll", user="2"),
        make_payload(user=7),
        None,
        "",
        "{",
    ]
    records = [record(n, 0, payloads[n % 6], n % 2, key=None) for n in range(FILE_ROWS)]
    for _ in range(2):
        add_file(tmp_path, COURSE_TOPIC, records)
    jobs = make_metric_and_loader_jobs(spark, settings)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with task_loads(spark, event_log_dir) as task_metrics:
        run_concurrently(jobs)
    assert 2 * FILE_ROWS <= sum(task.scanned for task in task_metrics) < 3 * FILE_ROWS
    assert set(get_cached_rdds()) <= cached_before

    standalone_jobs = make_metric_and_loader_jobs(
        spark, replace(settings, output_dir=str(tmp_path / "apart"))
    )
    for job, standalone_job in zip(jobs, standalone_jobs):
        assert_same_rows(job.result(), standalone_job.run())
        assert_same_rows(job.rejected(), standalone_job.rejected())


def test_jobs_at_different_offsets_do_not_share_batches(spark, tmp_path, settings):
    settings = replace(settings, source=TopicFolder(str(tmp_path)))
    add_file(tmp_path, COURSE_TOPIC, [])
    EventLoader(spark, settings).run()
    add_file(tmp_path, COURSE_TOPIC, [record(0, 0, make_payload())])
    MetricJob(spark, settings, EVENT_TYPES_COUNT).run()
    add_file(tmp_path, COURSE_TOPIC, [record(1, 0, make_payload())])
    metric_job, loader = make_metric_and_loader_jobs(spark, settings)
    run_concurrently([metric_job, loader])
    assert collect_sorted_rows(metric_job.result(), "event_count") == [(2,)]
    assert collect_sorted_rows(loader.result(), "record_offset") == [(0,), (1,)]


def test_sharing_key_matches_only_for_jobs_that_decode_identical_rows(
    spark, tmp_path, settings
):
    add_file(tmp_path, COURSE_TOPIC, [record(0, 0, make_payload())])

    def loader_key(**overrides):
        return EventLoader(spark, replace(settings, **overrides)).sharing_key()

    assert loader_key() == MetricJob(spark, settings, EVENT_TYPES_COUNT).sharing_key()
    assert loader_key() != loader_key(source_zone="Europe/Paris")
    assert loader_key() != loader_key(start=LATEST, output_dir=str(tmp_path / "later"))
    assert (
        loader_key(live=True) is None
        and loader_key(source=KafkaTopics("broker:9092")) is None
    )
    assert WallClockMetricJob(spark, settings, EVENT_TYPES_COUNT).sharing_key() is None


def test_read_batch_files_supports_compacted_source_log(spark, tmp_path, settings):
    for _ in range(11):
        add_file(tmp_path, COURSE_TOPIC, [])
    checkpoint = Folder(spark, str(tmp_path / "checkpoint"))
    writer = settings.source.stream(spark, COURSE_TOPIC).writeStream.trigger(
        availableNow=True
    )
    writer.start(format="noop", checkpointLocation=checkpoint.path).awaitTermination()
    assert checkpoint.has("sources/0/9.compact")
    for batch_id, file in enumerate(
        sorted(tmp_path.glob(f"{COURSE_TOPIC}.parquet/part-*"))
    ):
        assert read_batch_files(checkpoint, batch_id) == {(0, file.as_uri())}

    checkpoint.write_text("offsets/0", "v2\n{}")
    assert read_batch_files(checkpoint, 0) is None
