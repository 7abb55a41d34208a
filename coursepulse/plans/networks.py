"""Graph analytics on accounts and courses: shared devices, audience overlap and learner flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from coursepulse.functions.clock import SECONDS_PER_HOUR, period_number
from coursepulse.operators.graph import connected_components, page_rank
from coursepulse.operators.ordering import BlockedOrdering
from coursepulse.operators.overlap import find_similar_courses
from coursepulse.operators.reuse import checkpoint, prepare_lookup_for_join
from coursepulse.schema import LEARNER_KEY
from coursepulse.sources.tables import read_stored_events, read_timed_events


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared session ids.

    These indicate shared devices, which inflate user counts. ``group_id`` is the lowest user id in
    the component.
    """
    events = read_stored_events(spark, data_dir)
    shared_sessions = prepare_lookup_for_join(
        events.filter("session_id != ''")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("lowest"), F.max("user_id").alias("highest"))
        .filter("lowest < highest")
    )
    edges = events.join(shared_sessions, "session_id").selectExpr(
        "user_id AS a", "lowest AS b"
    )
    user_components = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = prepare_lookup_for_join(
        user_components.groupBy("component").agg(
            F.min("user_id").alias("group_id"), count("*").alias("group_size")
        )
    )
    return (
        events.select("user_id")
        .distinct()
        .join(user_components.join(groups, "component"), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def course_audience_overlap(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` most similar courses for each course, by audience overlap."""
    return find_similar_courses(read_stored_events(spark, data_dir), top_n)


def course_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank courses by PageRank over learners' course transitions, ordered by first visit."""
    first_visits = checkpoint(
        read_timed_events(spark, data_dir)
        .groupBy(*LEARNER_KEY)
        .agg(F.min("event_time").alias("entered"))
        .withColumn("block", period_number("entered", SECONDS_PER_HOUR))
    )
    edges = (
        BlockedOrdering(["user_id"], ["entered", "course_id"])
        .with_next(first_visits, "course_id")
        .filter("next_course_id IS NOT NULL")
        .groupBy(expr("course_id AS source"), expr("next_course_id AS target"))
        .agg(count("*").alias("weight"))
    )
    nodes = first_visits.selectExpr("course_id AS node").distinct()
    return page_rank(nodes, edges, damping).withColumnRenamed("node", "course_id")
