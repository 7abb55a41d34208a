"""Run multiple streaming jobs together and report on their output."""

import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators.metrics import METRICS
from coursepulse.sources.archive import read_archive_text
from coursepulse.sources.tables import read_topics
from coursepulse.sources.topics import PausedTopicFolder
from coursepulse.streaming.archiver import RawArchiver
from coursepulse.streaming.job import (
    EventJob,
    StreamJob,
    replay_settings,
    save_starting_offsets,
    takeover_settings,
)
from coursepulse.streaming.loader import EventLoader
from coursepulse.streaming.serving import MetricJob
from coursepulse.streaming.settings import Settings
from coursepulse.streaming.sharing import SharedBatches
from coursepulse.streaming.wall_clock import WallClockArchiver, WallClockMetricJob

JobFactory = Callable[[SparkSession, Settings], StreamJob]

POLL_SECONDS = 0.1

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def core_jobs(wall_clock: bool = False) -> dict[str, JobFactory]:
    """Return factories for the seven jobs of a full deployment, keyed by job name."""
    metric_job_cls = WallClockMetricJob if wall_clock else MetricJob
    return {
        **{metric.name: partial(metric_job_cls, metric=metric) for metric in METRICS},
        EventLoader.name: EventLoader,
        RawArchiver.name: WallClockArchiver if wall_clock else RawArchiver,
    }


class Deployment:
    """Jobs that share a SparkSession but resume independently from their own checkpoints."""

    def __init__(self, jobs: Sequence[StreamJob]):
        self.jobs = jobs

    @contextmanager
    def running(self) -> Iterator[list[StreamingQuery]]:
        """Start all jobs. On exit, stop each one after its current batch completes."""
        save_starting_offsets((job, job.topic) for job in self.jobs)
        self._share_batches()
        queries: list[StreamingQuery] = []
        try:
            for job in self.jobs:
                queries.append(job.start())
            yield queries
        finally:
            with ThreadPoolExecutor(len(self.jobs)) as pool:
                list(pool.map(stop_between_batches, queries))

    def run(self, should_stop: Callable[[], bool] = lambda: False) -> None:
        """Run until all jobs terminate or ``should_stop`` returns True.

        The first failure stops the other jobs and is re-raised so a supervisor can restart them all.
        """
        with self.running() as queries:
            wait_until(
                queries, lambda: should_stop() or not any(q.isActive for q in queries)
            )

    def report(self) -> DataFrame:
        """Return each job's output row count, metric total and quarantined record count."""
        agg_exprs = (
            F.sum(name).alias(name) for name in ("row_count", "total", "rejected")
        )
        return _union_by_name(self._tallies()).groupBy("job_name").agg(*agg_exprs)

    def progress(self) -> DataFrame:
        """Return the starting and committed offsets, rejected count and total per job and partition.

        For the event table and the archive, ``total`` is the row count and line count respectively.
        """
        stats = _union_by_name([*self._tallies(), *self._positions()]).filter(
            "partition_id IS NOT NULL"
        )
        return stats.groupBy("job_name", "partition_id").agg(
            F.max("start_offset").alias("start_offset"),
            F.max("next_offset").alias("next_offset"),
            expr("sum(coalesce(rejected, 0)) AS rejected"),
            expr("sum(coalesce(total, row_count, 0)) AS total"),
        )

    def serving_rows(self) -> DataFrame:
        """Union all serving tables. Key columns that do not apply to a ``metric`` are null."""
        return _union_by_name(
            job.result().select(
                lit(job.name).alias("metric"),
                "window_end",
                col(job.metric.measure.column).alias("value"),
                *job.metric.keys,
            )
            for job in self.jobs
            if isinstance(job, MetricJob)
        )

    def _share_batches(self) -> None:
        """Share batches between jobs that read the same records, so each is decoded only once."""
        groups = defaultdict(list)
        for job in self.jobs:
            if isinstance(job, EventJob) and (key := job.sharing_key()):
                groups[key].append(job)
        for group in (group for group in groups.values() if len(group) > 1):
            batch_cache = SharedBatches()
            columns = sorted({name for job in group for name in job.reads})
            for job in group:
                job.share_batches(batch_cache, columns)

    def _tallies(self) -> Iterator[DataFrame]:
        for job in self.jobs:
            name_expr = f"'{job.name}' AS job_name"
            is_metric = isinstance(job, MetricJob)
            default_total = "0L" if is_metric else "bigint(null)"
            total_expr = job.metric.measure.column if is_metric else default_total
            yield job.spark.sql(
                f"SELECT {name_expr}, 0L AS row_count, {default_total} AS total, 0L AS rejected"
            )
            output = job.result()
            if isinstance(job, RawArchiver):
                output = read_archive_text(job.spark, job.archive.path)
            yield output.selectExpr(
                name_expr, "partition_id", "1L AS row_count", f"{total_expr} AS total"
            )
            if isinstance(job, EventJob):
                yield job.rejected().selectExpr(
                    name_expr, "partition_id", "1L AS rejected"
                )

    def _positions(self) -> Iterator[DataFrame]:
        for job in self.jobs:
            yield job.commits.read()
            yield job.first_commits().withColumnRenamed("next_offset", "start_offset")


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query after its current batch completes, so a restart does not reprocess that batch."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    last_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == last_batch_id
    ):
        time.sleep(POLL_SECONDS / 10)
    query.stop()


def wait_until(
    queries: Sequence[StreamingQuery], condition: Callable[[], bool]
) -> None:
    """Block until ``condition`` returns True, raising the exception of any query that fails."""
    while True:
        done = condition()
        for query in queries:
            if error := query.exception():
                raise error
        if done:
            return
        time.sleep(POLL_SECONDS)


def stream_all_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: float = 0.5,
) -> DataFrame:
    """Simulate a restart of the seven jobs on captured topics and report on their outputs.

    The deployment stops after the fraction ``stop_at`` of the topics' arrival time range. New job
    instances then resume from the persisted state alone and process the remaining records.
    """
    start, end = (
        read_topics(spark, data_dir)
        .selectExpr("unix_micros(arrival_time) AS arrival")
        .selectExpr("coalesce(min(arrival), 0)", "coalesce(max(arrival), 0)")
        .first()
    )
    paused_source = PausedTopicFolder(
        data_dir, pause_micros=start + int(stop_at * (end - start))
    )
    settings = replay_settings(spark, data_dir, output_dir)
    for source in (paused_source, replace(paused_source, resumed=True)):
        jobs = [
            factory(spark, replace(settings, source=source))
            for factory in core_jobs().values()
        ]
        deployment = Deployment(jobs)
        deployment.run()
    return deployment.report()


def stream_deployment_takeover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume the seven jobs from a previous deployment's committed offsets and process the backlog.

    Returns each job's progress per partition. A later deployment can resume from the offsets in
    the output directory's ``offset_commits``.
    """
    settings = takeover_settings(spark, data_dir, output_dir)
    deployment = Deployment(
        [factory(spark, settings) for factory in core_jobs().values()]
    )
    deployment.run()
    return deployment.progress()
