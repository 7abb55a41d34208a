"""Learner analytics: course summaries, sessions, retention, funnels and event transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from coursepulse.functions.clock import SECONDS_PER_MINUTE, period_number, to_utc_date
from coursepulse.operators.funnel import steps_reached
from coursepulse.operators.ordering import BlockedOrdering, top_n_per_group
from coursepulse.operators.playback import compute_session_play_totals
from coursepulse.schema import EVENT_FIELDS, LEARNER_KEY
from coursepulse.sources.tables import read_stored_events, read_timed_events

COURSE_STEPS = ("enroll", "play_video", "submit_answer", "complete_course")


def _longest_streak(days: Column) -> Column:
    """Return the maximum number of consecutive days in a sorted array of distinct dates."""

    def update_longest(longest: Column, index: Column) -> Column:
        is_longer = datediff(get(days, index), get(days, index - longest)) == longest
        return when(is_longer, longest + 1).otherwise(longest)

    indices = transform(days, lambda day, index: index)
    return aggregate(indices, lit(0), update_longest).cast("bigint")


def learner_course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each learner's events, sessions, top event type and active days per course."""
    events = read_stored_events(spark, data_dir).withColumn(
        "day", to_utc_date("event_time")
    )
    dimensions = ["session_id", "event_type", "day"]
    return (
        events.groupingSets(
            [[*LEARNER_KEY, dim] for dim in dimensions], *LEARNER_KEY, *dimensions
        )
        .agg(count("*").alias("events"))
        .groupBy("course_id", "user_id")
        .agg(
            expr(f"sum(events) div {len(dimensions)} AS event_count"),
            expr("count_if(session_id != '') AS session_count"),
            expr(
                "(min(struct(-events, event_type)) FILTER (WHERE event_type IS NOT NULL))"
                ".event_type AS top_event_type"
            ),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("day").alias("active_days"),
            sort_array(collect_list("day")).alias("days"),
        )
        .withColumn("longest_streak", _longest_streak(col("days")))
        .drop("days")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time range, entry, exit, counts and longest gap per user and stored session id."""
    session_keys = ["user_id", "session_id"]
    events = read_timed_events(spark, data_dir).filter("session_id != ''")
    event_struct = struct("event_time", "uuid", "event_type")
    session_stats = events.groupBy(*session_keys).agg(
        F.min(event_struct).alias("entry"),
        F.max(event_struct).alias("exit"),
        count("*").alias("event_count"),
        count_distinct("course_id").alias("course_count"),
    )
    event_times = (
        events.select(*session_keys, "event_time")
        .distinct()
        .withColumn("block", period_number("event_time", 10 * SECONDS_PER_MINUTE))
    )
    max_gaps = (
        BlockedOrdering(session_keys, ["event_time"])
        .with_next(event_times, "event_time")
        .groupBy(*session_keys)
        .agg(
            expr("max(unix_micros(next_event_time) - unix_micros(event_time)) AS pause")
        )
    )
    return session_stats.join(max_gaps, session_keys).selectExpr(
        *session_keys,
        "entry.event_time AS start_time",
        "exit.event_time AS end_time",
        "entry.event_type AS entry_type",
        "exit.event_type AS exit_type",
        "event_count",
        "course_count",
        "if(event_count > 1, coalesce(pause div 1000, 0), null) AS longest_gap_ms",
    )


def course_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention per course, with cohorts defined by learners' first active week."""
    cohort_keys = ["course_id", "cohort_week"]
    return (
        read_timed_events(spark, data_dir)
        .select(*LEARNER_KEY, trunc(to_utc_date("event_time"), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*LEARNER_KEY)))
        .groupBy(
            *cohort_keys, expr("int(datediff(`week`, cohort_week) div 7) AS week_no")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy(*cohort_keys))
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def course_funnel(
    spark: SparkSession, data_dir: str, steps: Sequence[str] = COURSE_STEPS
) -> DataFrame:
    """Compute learner counts and conversion rates per course for the ordered funnel ``steps``."""
    events = read_stored_events(spark, data_dir)
    all_courses = events.selectExpr("course_id", "0 AS steps_reached")
    step_counts = (
        expr(f"count_if(steps_reached > {step})") for step in range(len(steps))
    )
    return (
        steps_reached(events, steps)
        .drop("user_id")
        .unionByName(all_courses)
        .groupBy("course_id")
        .agg(array(*step_counts).alias("users"))
        .select("*", posexplode(lit(list(steps))).alias("step", "event_type"))
        .selectExpr(
            "course_id",
            "step + 1 AS step_no",
            "event_type",
            "users[step] AS user_count",
            "try_divide(users[step], get(users, step - 1)) AS conversion",
        )
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, probability and mean duration of event type transitions within sessions.

    A session's last event has a null ``to_type``. Duplicate events are counted once.
    """
    events = (
        read_timed_events(spark, data_dir)
        .filter("session_id != '' AND event_type IS NOT NULL")
        .select(*EVENT_FIELDS)
        .distinct()
        .withColumn("block", period_number("event_time", 10 * SECONDS_PER_MINUTE))
    )
    return (
        BlockedOrdering([*LEARNER_KEY, "session_id"], ["event_time", "event_type"])
        .with_next(events, "event_type", "event_time")
        .selectExpr(
            "event_type AS from_type",
            "next_event_type AS to_type",
            "unix_micros(next_event_time) - unix_micros(event_time) AS micros",
        )
        .groupBy("from_type", "to_type")
        .agg(count("*").alias("transition_count"), avg("micros").alias("micros"))
        .selectExpr(
            "from_type",
            "to_type",
            "transition_count",
            "transition_count / sum(transition_count) OVER (PARTITION BY from_type) AS probability",
            "micros / 1e6 AS mean_seconds",
        )
    )


def top_viewers_in_course(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each course's top learners by video play time, with their share of its total."""
    viewers = (
        compute_session_play_totals(read_timed_events(spark, data_dir))
        .filter("play_time > 0")
        .groupBy(*LEARNER_KEY)
        .agg(F.sum("play_time").alias("play_time"))
    )
    course_totals = viewers.groupBy("course_id").agg(
        F.sum("play_time").alias("course_time")
    )
    return (
        top_n_per_group(viewers, ["course_id"], [desc("play_time"), "user_id"], top_n)
        .join(course_totals, "course_id")
        .selectExpr(
            "course_id",
            "place",
            "user_id",
            "play_time",
            "play_time / course_time AS course_share",
        )
    )
