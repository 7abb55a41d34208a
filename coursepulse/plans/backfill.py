"""Backfill the rolling metrics over the full history of a topic.

Each backfill writes one row per refresh and key to a table that is overwritten on rerun. Windows
are based on arrival time, and partial windows at the start and end of the data are included.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.clock import SECONDS_PER_HOUR
from coursepulse.operators import metrics
from coursepulse.operators.metrics import Metric
from coursepulse.operators.windows import SlidingWindow
from coursepulse.sinks.tables import KeyedTable
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.tables import read_table, read_topic_events


def _compute_metric_series(
    spark: SparkSession, data_dir: str, metric: Metric
) -> DataFrame:
    return metric.series(read_topic_events(spark, data_dir, metric.topic))


def _write(series: DataFrame, metric: Metric, output_dir: str | None) -> DataFrame:
    return Warehouse(series.sparkSession, output_dir).replace(
        f"{metric.name}_history", series
    )


def backfill_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill platform-wide distinct users (1-minute window, 10-second slide).

    Users are deduplicated across partitions, so a user with records in several counts once.
    """
    metric = replace(metrics.ACTIVE_USERS, keys=())
    return _write(_compute_metric_series(spark, data_dir, metric), metric, output_dir)


def backfill_active_users_in_course(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill distinct users per course and partition (1-minute window, 10-second slide)."""
    metric = metrics.ACTIVE_USERS_IN_COURSE
    return _write(_compute_metric_series(spark, data_dir, metric), metric, output_dir)


def backfill_event_types_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill counts per event type, by partition and in total (1-hour window, 1-minute slide)."""
    metric = metrics.EVENT_TYPES_COUNT
    type_total = F.sum("event_count").over(
        Window.partitionBy("window_end", "event_type")
    )
    series = _compute_metric_series(spark, data_dir, metric).withColumn(
        "type_total", type_total
    )
    return _write(series, metric, output_dir)


def backfill_event_types_count_in_course(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill cross-partition event counts per course and type (1-hour window, 1-minute slide)."""
    metric = replace(
        metrics.EVENT_TYPES_COUNT_IN_COURSE, keys=("course_id", "event_type")
    )
    return _write(_compute_metric_series(spark, data_dir, metric), metric, output_dir)


def backfill_course_played_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill seconds of video played per course and partition (1-hour window, 1-minute slide)."""
    metric = metrics.COURSE_PLAYED_TIME
    return _write(_compute_metric_series(spark, data_dir, metric), metric, output_dir)


def serving_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert hourly refreshes of the event counts into a copy of an existing serving table.

    A refresh overwrites only the keys it contains. Rows are versioned by ``window_end``, so
    replaying a refresh, or applying it after a newer one, is a no-op.
    ``outcome`` indicates whether a key was ``inserted``, ``updated`` or ``kept``.
    """
    metric = replace(
        metrics.EVENT_TYPES_COUNT_IN_COURSE,
        window=SlidingWindow(SECONDS_PER_HOUR, SECONDS_PER_HOUR),
    )
    table = KeyedTable(
        spark,
        Warehouse(spark, output_dir).path("hourly_type_counts"),
        "course_id string, event_type string, partition_id bigint,"
        " event_count bigint, window_end timestamp",
        metric.keys,
        version="window_end",
    )
    prior_counts = read_table(spark, data_dir, "prior_type_counts")
    table.seed(prior_counts.selectExpr("*", "timestamp(null) AS window_end"))
    hourly_panes = metric.panes(read_topic_events(spark, data_dir, metric.topic))
    table.upsert(metric.latest(hourly_panes), table.next_batch_id())
    return (
        table.read()
        .join(
            prior_counts.selectExpr(*metric.keys, "true AS existed"),
            list(metric.keys),
            "left",
        )
        .selectExpr(
            *metric.keys,
            "event_count",
            "window_end",
            "CASE WHEN window_end IS NULL THEN 'kept' WHEN existed THEN 'updated'"
            " ELSE 'inserted' END AS outcome",
        )
    )
