"""Course dashboards computed from the topics."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    timestamp_seconds,
    unix_seconds,
    when,
)

from coursepulse.functions.clock import MICROS_PER_SECOND, as_utc
from coursepulse.operators import playback
from coursepulse.operators.metrics import ACTIVE_USERS_IN_COURSE
from coursepulse.operators.ordering import top_n_per_group
from coursepulse.operators.reuse import add_optimizer_barrier
from coursepulse.operators.windows import LAST_HOUR, LAST_MINUTE, SlidingWindow
from coursepulse.schema import COURSE_TOPIC, VIDEO_TOPIC
from coursepulse.sources.tables import read_topic_events


def _viewing_activity(video_events: DataFrame, in_window: Column) -> DataFrame:
    """Pre-aggregate each course's latest ``arrival_time`` and its ``in_window`` play time.

    Both are computed in one pass: events outside the window collapse into a single row per course
    with a null ``event_second``.
    """
    timeline_cols = ("user_id", "partition_id", "event_second")
    play_states = add_optimizer_barrier(
        playback.with_play_state(video_events)
        .withColumns({name: when(in_window, col(name)) for name in timeline_cols})
        .groupBy("course_id", *timeline_cols)
        .agg(
            max_by("playing", "record_offset").alias("playing"),
            F.max("arrival_time").alias("arrival_time"),
        ),
        ["event_second", "playing", "arrival_time"],
    )
    play_totals = playback.compute_play_totals(
        play_states.filter("event_second IS NOT NULL"), playback.VIEWER_KEYS
    )
    return play_totals.select("course_id", "play_time").unionByName(
        play_states.select("course_id", "arrival_time"), allowMissingColumns=True
    )


def course_dashboard_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime | str = "2024-10-27T02:00:00Z"
) -> DataFrame:
    """Return each course's past-minute users and past-hour events and play time at ``as_of``.

    Inactive courses show zeros, whereas the serving tables retain their last values.
    """
    snapshot_time = as_utc(as_of)
    arrival = col("arrival_time")
    in_last_minute = arrival >= snapshot_time - timedelta(seconds=LAST_MINUTE.length)
    in_last_hour = arrival >= snapshot_time - timedelta(seconds=LAST_HOUR.length)
    course_events = read_topic_events(spark, data_dir, COURSE_TOPIC).filter(
        arrival < snapshot_time
    )
    video_events = read_topic_events(spark, data_dir, VIDEO_TOPIC).filter(
        arrival < snapshot_time
    )

    activity = (
        course_events.groupBy(
            "course_id", when(in_last_minute, col("user_id")).alias("recent_user")
        )
        .agg(
            F.max(arrival).alias("arrival_time"),
            count_if(in_last_hour).alias("event_count"),
        )
        .selectExpr("*", "bigint(recent_user IS NOT NULL) AS user_count")
    )
    metric_cols = ("user_count", "event_count", "play_time")
    return (
        activity.unionByName(
            _viewing_activity(video_events, in_last_hour), allowMissingColumns=True
        )
        .groupBy("course_id")
        .agg(
            F.max(arrival).alias("last_arrival"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols),
        )
    )


def serving_staleness(
    spark: SparkSession, data_dir: str, as_of: datetime | str = "2024-10-27T02:00:00Z"
) -> DataFrame:
    """Measure how much of each course's served active-user count is stale at ``as_of``.

    A partition retains its last row for a course that is no longer active in it. ``served_users``
    sums all rows, as a client would, while ``current_users`` sums only the latest refresh.
    """
    metric = ACTIVE_USERS_IN_COURSE
    snapshot_time = as_utc(as_of)
    last_closed_pane = (
        metric.window.pane_at(int(snapshot_time.timestamp()) * MICROS_PER_SECOND) - 1
    )
    refreshed_at = timestamp_seconds(lit((last_closed_pane + 1) * metric.window.slide))
    events = read_topic_events(spark, data_dir, metric.topic)
    events_before_refresh = events.filter(col("arrival_time") < refreshed_at)
    serving_rows = metric.latest(metric.panes(events_before_refresh), last_closed_pane)
    is_stale = col("window_end") < refreshed_at
    return serving_rows.groupBy("course_id").agg(
        F.sum("user_count").alias("served_users"),
        F.sum(when(is_stale, 0).otherwise(col("user_count"))).alias("current_users"),
        count_if(is_stale).alias("stale_rows"),
        F.min("window_end").alias("oldest_window_end"),
    )


def top_courses_by_window(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    window: SlidingWindow = LAST_HOUR,
) -> DataFrame:
    """Return each window's top courses by distinct users, with their previous-window ranks."""
    metric = replace(ACTIVE_USERS_IN_COURSE, keys=("course_id",), window=window)
    user_counts = metric.series(read_topic_events(spark, data_dir, metric.topic))
    top_courses = top_n_per_group(
        user_counts, ["window_end"], [desc("user_count"), "course_id"], top_n
    )
    previous_window = (
        Window.partitionBy("course_id")
        .orderBy(unix_seconds("window_end"))
        .rangeBetween(-window.slide, -window.slide)
    )
    return top_courses.select(
        "window_end",
        "place",
        "course_id",
        "user_count",
        F.max("place").over(previous_window).alias("previous_place"),
    )
