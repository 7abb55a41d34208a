"""Live serving tables for the five rolling metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coursepulse.operators import metrics
from coursepulse.operators.metrics import Metric
from coursepulse.operators.positions import LATEST
from coursepulse.schema import REQUIRED_FIELDS
from coursepulse.sinks.tables import KeyedTable
from coursepulse.streaming.job import Batch, run_until_caught_up
from coursepulse.streaming.panes import PaneJob
from coursepulse.streaming.settings import Settings

_KEY_TYPES = {"tof": "int", "partition_id": "bigint", "user_id": "bigint"}


class MetricJob(PaneJob):
    """Maintains the table named after ``metric``, with one row per key that has ever had an event.

    Each refresh upserts the keys present in its window. An inactive key retains its last value,
    and ``window_end`` indicates how stale that value is.
    """

    default_start = LATEST

    def __init__(self, spark: SparkSession, settings: Settings, metric: Metric):
        super().__init__(spark, settings)
        self.metric = metric
        self.name = metric.name
        self.topic = metric.topic
        self.window = metric.window
        self.fields = REQUIRED_FIELDS[metric.topic]
        self.reads = (*metric.keys, *metric.measure.reads)
        # Tables with only one row per partition get a constant key, so one lookup fetches all rows.
        keys = (
            ("tof", *metric.keys)
            if set(metric.keys) <= {"partition_id"}
            else metric.keys
        )
        key_schema = ", ".join(f"{key} {_KEY_TYPES.get(key, 'string')}" for key in keys)
        self.table = KeyedTable(
            spark,
            self.warehouse.path(metric.name),
            f"{key_schema}, window_end timestamp, {metric.measure.column} bigint",
            keys,
            version="window_end",
        )

    def summarise(self, events: DataFrame, batch: Batch) -> DataFrame:
        """Aggregate only the events that can still be served, to reduce the shuffle on a backlog.

        Keeps the current window, plus the last pane of each key that became inactive before it.
        """
        keys = self.metric.keys
        last_expired_pane = self.current_window(batch) - self.window.panes
        if self.window.pane_at(batch.arrivals.earliest) < last_expired_pane:
            last_panes = events.groupBy(*keys).agg(F.max("pane").alias("pane"))
            is_expired = col("pane") <= last_expired_pane
            idle_key_events = batch.touching(
                events.filter(is_expired), last_panes.filter(is_expired)
            )
            events = events.filter(~is_expired).unionByName(idle_key_events)
        return self.metric.measure.summarise(events, [*keys, "pane"])

    def changed_windows(self, batch: Batch) -> range:
        """Extend the changed range through the current window.

        A key's row comes from its last window, which can be any window up to the current one.
        """
        return range(
            super().changed_windows(batch).start, self.current_window(batch) + 1
        )

    def compact(self, summaries: DataFrame) -> DataFrame:
        """Drop panes at least a full window before their key's last pane; they are never reused."""
        pane_key = [*self.metric.keys, "pane"]
        last_pane = F.max("pane").over(Window.partitionBy(*self.metric.keys))
        retained_panes = (
            summaries.select(*pane_key)
            .distinct()
            .withColumn("last_pane", last_pane)
            .filter(f"pane > last_pane - {self.window.panes}")
        )
        return summaries.join(retained_panes, pane_key, "left_semi")

    def refresh(self, summaries: DataFrame, windows: range, batch: Batch) -> None:
        latest_values = self.metric.latest(summaries, current_window=windows[-1])
        self.table.upsert(latest_values.selectExpr("1 AS tof", "*"), batch.id)
        if self.settings.cassandra:
            refreshed = self.table.written_in(batch.id).drop("window_end")
            self.settings.cassandra.upsert(self.name, refreshed)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve one-minute distinct user counts per partition, refreshed every 10 seconds."""
    return run_until_caught_up(
        MetricJob, spark, data_dir, output_dir, metric=metrics.ACTIVE_USERS
    )


def stream_active_users_in_course(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve one-minute distinct user counts per course and partition, every 10 seconds."""
    return run_until_caught_up(
        MetricJob, spark, data_dir, output_dir, metric=metrics.ACTIVE_USERS_IN_COURSE
    )


def stream_event_types_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve one-hour event counts per type and partition, refreshed every minute."""
    return run_until_caught_up(
        MetricJob, spark, data_dir, output_dir, metric=metrics.EVENT_TYPES_COUNT
    )


def stream_event_types_count_in_course(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve one-hour event counts per course, type and partition, refreshed every minute."""
    return run_until_caught_up(
        MetricJob,
        spark,
        data_dir,
        output_dir,
        metric=metrics.EVENT_TYPES_COUNT_IN_COURSE,
    )


def stream_course_played_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve the seconds of video played in the last hour per course and partition, every minute."""
    return run_until_caught_up(
        MetricJob, spark, data_dir, output_dir, metric=metrics.COURSE_PLAYED_TIME
    )
