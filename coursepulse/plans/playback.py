"""Video playback queries that break down and extend the play-time metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, struct

from coursepulse.operators import playback, timelines
from coursepulse.operators.ordering import BlockedOrdering
from coursepulse.operators.windows import (
    LAST_HOUR,
    SlidingWindow,
    explode_windows,
    sum_ranges,
)
from coursepulse.schema import LEARNER_KEY, RECORD_ID, VIDEO_TOPIC
from coursepulse.sources.tables import read_topic_events

# Orders each learner's ticks (per-second play states) across all topic partitions.
PLAYBACK_ORDER = BlockedOrdering(LEARNER_KEY, ("event_second",))


def viewer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video record with its per-viewer sequence number and seconds to the next one."""
    return timelines.number_records(
        read_topic_events(spark, data_dir, VIDEO_TOPIC)
    ).select(
        *RECORD_ID,
        "course_id",
        "user_id",
        "event_no",
        "event_type",
        "event_second",
        "playing",
        "seconds_to_next",
    )


def viewer_played_time(
    spark: SparkSession, data_dir: str, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Compute each viewer's play time and first and last event second per arrival-time window."""
    events = window.with_pane(read_topic_events(spark, data_dir, VIDEO_TOPIC))
    return explode_windows(
        playback.compute_windowed_play_totals(events, window)
    ).select(
        window.end(),
        "course_id",
        "user_id",
        "partition_id",
        "first_second",
        "last_second",
        "play_time",
    )


def playback_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's intervals of consecutive play events, with the event that closed each.

    An open interval has a null ``closed_by`` and ends at the viewer's last event.
    """
    return timelines.play_intervals(
        read_topic_events(spark, data_dir, VIDEO_TOPIC)
    ).select(
        "course_id",
        "user_id",
        "partition_id",
        "interval_no",
        "start_second",
        "end_second",
        "play_events",
        "closed_by",
    )


def played_time_by_event_time(
    spark: SparkSession, data_dir: str, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Compute viewer count and play time per course over event-time windows.

    Late arrivals and partition changes do not split a timeline here. Windowing and ordering both
    use event time, so each gap is computed once and counted in the windows containing both ends.
    """
    events = window.with_pane(
        read_topic_events(spark, data_dir, VIDEO_TOPIC), "event_time"
    )
    # Seconds are truncated toward zero, so a second at or before the epoch can span two panes. One
    # window then contains only its later part, whose final state may differ from the full second's.
    ticks = (
        playback.with_play_state(window.with_range(events))
        .groupBy(*LEARNER_KEY, "event_second")
        .agg(
            F.min("first_window").alias("enters"),
            F.min("last_window").alias("whole_until"),
            F.max(struct(*RECORD_ID, "playing"))["playing"].alias("playing"),
            F.max(struct("last_window", *RECORD_ID, "playing")).alias("later"),
        )
    )
    # Count each viewer once per window, on their last tick. A tick is last until the next enters.
    window_ranges = (
        PLAYBACK_ORDER.with_next(playback.with_block(ticks), "event_second", "enters")
        .selectExpr("*", "next_event_second - event_second AS gap")
        .selectExpr(
            "course_id",
            """stack(3,
                     enters, least(later.last_window, next_enters - 1), 1, 0L,
                     next_enters, whole_until, 0, if(playing, gap, 0),
                     greatest(next_enters, whole_until + 1), later.last_window, 0,
                     if(later.playing, gap, 0))
               AS (first_window, last_window, viewers, seconds)""",
        )
        .filter("first_window <= last_window AND viewers + seconds > 0")
    )
    totals = sum_ranges(
        window_ranges, ["course_id"], viewer_count="viewers", play_time="seconds"
    )
    return totals.select(window.end(), "course_id", "viewer_count", "play_time")


def peak_concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent viewers per course, for capacity planning.

    ``peak_second`` is when the peak is first reached, and ``busy_seconds`` is the total time with
    at least one active viewer.
    """
    ticks = playback.to_ticks(
        read_topic_events(spark, data_dir, VIDEO_TOPIC), LEARNER_KEY, RECORD_ID
    )
    deltas = (
        PLAYBACK_ORDER.with_next(playback.with_block(ticks), "event_second")
        .selectExpr("*", "int(playing AND next_event_second IS NOT NULL) AS plays")
        .selectExpr(
            "course_id",
            "next_event_second IS NULL AS is_last",
            "stack(2, event_second, plays, next_event_second, -plays) AS (event_second, change)",
        )
        # Keep each timeline's last tick (a zero delta) so courses with no playback still appear.
        .filter("change != 0 OR (is_last AND event_second IS NOT NULL)")
        .groupBy("course_id", "event_second")
        .agg(F.sum("change").alias("change"))
    )
    ordering = BlockedOrdering(["course_id"], ["event_second"])
    concurrency = ordering.with_running(
        playback.with_block(deltas), "viewers", F.sum, col("change")
    )
    return (
        ordering.with_next(concurrency, "event_second")
        .groupBy("course_id")
        .agg(
            expr("min(struct(-viewers AS minus_viewers, event_second)) AS peak"),
            expr(
                "sum(if(viewers > 0, next_event_second - event_second, 0)) AS busy_seconds"
            ),
        )
        .selectExpr(
            "course_id",
            "-peak.minus_viewers AS peak_viewers",
            "if(busy_seconds > 0, peak.event_second, null) AS peak_second",
            "busy_seconds",
        )
    )


def approx_play_span_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate per-course percentiles of how long a video plays before the viewer's next action.

    The percentiles come from a mergeable sketch whose rank error is at most ``1 / accuracy``.
    """
    return (
        timelines.play_spans(read_topic_events(spark, data_dir, VIDEO_TOPIC))
        .groupBy("course_id")
        .agg(
            count("*").alias("span_count"),
            percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("spans"),
        )
        .selectExpr(
            "course_id",
            "span_count",
            "spans[0] AS p50_seconds",
            "spans[1] AS p90_seconds",
            "spans[2] AS p99_seconds",
        )
    )
