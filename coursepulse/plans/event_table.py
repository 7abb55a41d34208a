"""Event table deduplication, clustering and derived course metrics."""

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_union_agg,
    lit,
    unix_date,
)

from coursepulse.functions.clock import (
    SECONDS_PER_DAY,
    is_on_days,
    period_number,
    to_utc_date,
)
from coursepulse.operators.playback import compute_session_play_totals
from coursepulse.operators.sketches import estimate_users, user_sketch
from coursepulse.operators.windows import SlidingWindow, presence_ranges, sum_ranges
from coursepulse.schema import EVENT_FIELDS, LEARNER_KEY
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.tables import read_stored_events, read_timed_events


def event_table_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate events into the ``clean_events`` table, keeping each event's lowest ``uuid``.

    Restarts and resends create duplicates with new ids; ``copies`` is the row count per event.
    """
    events = (
        read_stored_events(spark, data_dir)
        .groupBy("event_time", *LEARNER_KEY, "session_id", "event_type")
        .agg(F.min("uuid").alias("uuid"), count("*").alias("copies"))
        .select("uuid", *EVENT_FIELDS, "copies")
    )
    return Warehouse(spark, output_dir).replace("clean_events", events)


def event_table_clustering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = 4_000_000,
) -> DataFrame:
    """Write the event table sorted by key to ``clustered_events`` and return per-file statistics.

    A learner lookup then reads a few row groups instead of scanning the whole table. Files are
    split by size rather than by user, so a high-volume account spans several files.
    """
    events = read_stored_events(spark, data_dir)
    sort_keys = [*LEARNER_KEY, "event_time", "uuid"]
    num_files = max(
        math.ceil(events.count() / rows_per_file), spark.sparkContext.defaultParallelism
    )
    clustered = Warehouse(spark, output_dir).replace(
        "clustered_events",
        events.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
    )
    return clustered.groupBy(expr("_metadata.file_name AS file_name")).agg(
        F.min("user_id").alias("first_user_id"),
        F.max("user_id").alias("last_user_id"),
        count("*").alias("event_count"),
    )


def daily_course_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date | str] | None = None,
) -> DataFrame:
    """Write events, users, sessions, new users and play time per course, partitioned by UTC day.

    If ``days`` is given, only those partitions are recomputed; all others are left unchanged.
    """
    group_keys = ["event_day", "course_id"]
    events = read_timed_events(spark, data_dir).withColumn(
        "event_day", to_utc_date("event_time")
    )
    user_metrics = (
        events.groupBy(*LEARNER_KEY, "event_day")
        .agg(count("*").alias("events"))
        .withColumn(
            "first_day", F.min("event_day").over(Window.partitionBy(*LEARNER_KEY))
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("user_count"),
            expr("count_if(event_day = first_day) AS new_users"),
        )
    )
    session_metrics = (
        compute_session_play_totals(
            events.filter(is_on_days("event_time", days)), "event_day"
        )
        .groupBy(*group_keys)
        .agg(
            expr("count(DISTINCT nullif(session_id, '')) AS session_count"),
            F.sum("play_time").alias("play_time"),
        )
    )
    daily_metrics = (
        user_metrics.join(session_metrics, group_keys)
        .select(
            *group_keys,
            "event_count",
            "user_count",
            "session_count",
            "new_users",
            "play_time",
        )
        .hint("rebalance", "event_day")
    )
    return Warehouse(spark, output_dir).replace_days(
        "daily_course_metrics", daily_metrics, "event_day"
    )


def event_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and exact distinct users by course and type, with subtotals and a grand total.

    ``grain`` distinguishes a subtotal from a group whose ``event_type`` is null.
    """
    return (
        read_stored_events(spark, data_dir)
        .groupBy("course_id", "event_type", "user_id")
        .agg(count("*").alias("events"))
        .cube("course_id", "event_type")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'course_type', 'course', 'type', 'all') AS grain"
            ),
            F.sum("events").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .select("grain", "course_id", "event_type", "event_count", "user_count")
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users per course and day over trailing windows of ``window_days`` days.

    A course has a row for each day on which the longest window contains at least one user.
    """
    active_days = (
        read_timed_events(spark, data_dir)
        .select(
            *LEARNER_KEY, period_number("event_time", SECONDS_PER_DAY).alias("pane")
        )
        .distinct()
    )
    ranges_per_window = (
        presence_ranges(
            active_days,
            LEARNER_KEY,
            SlidingWindow(num_days * SECONDS_PER_DAY, SECONDS_PER_DAY),
        ).withColumn("span", lit(num_days))
        for num_days in window_days
    )
    count_exprs = {
        f"users_{num_days}d": f"int(span = {num_days})" for num_days in window_days
    }
    daily_counts = sum_ranges(
        reduce(DataFrame.unionByName, ranges_per_window), ["course_id"], **count_exprs
    )
    return daily_counts.selectExpr(
        "course_id", "date_from_unix_date(int(window_no)) AS event_day", *count_exprs
    )


def approx_course_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each course's daily, trailing 7-day and cumulative users from daily HLL sketches.

    The sketches are written to the ``course_day_sketches`` table, which ``estimate_reach_between``
    can query for any other date range.
    """
    daily_sketches = (
        read_timed_events(spark, data_dir)
        .groupBy("course_id", to_utc_date("event_time").alias("event_day"))
        .agg(user_sketch().alias("day_users"))
    )
    stored_sketches = Warehouse(spark, output_dir).replace(
        "course_day_sketches", daily_sketches
    )
    course_window = Window.partitionBy("course_id").orderBy(unix_date("event_day"))
    sketch_union = hll_union_agg("day_users")
    rolling_sketches = {
        "week_users": sketch_union.over(course_window.rangeBetween(-6, 0)),
        "users_to_date": sketch_union.over(
            course_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    estimates = {
        name: estimate_users(name) for name in ("day_users", *rolling_sketches)
    }
    return stored_sketches.withColumns(rolling_sketches).withColumns(estimates)


def estimate_reach_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate each course's distinct users over a date range from ``course_day_sketches``."""
    return (
        sketches.filter(col("event_day").between(first_day, last_day))
        .groupBy("course_id")
        .agg(hll_union_agg("day_users").alias("users"))
        .withColumn("users", estimate_users("users"))
    )
