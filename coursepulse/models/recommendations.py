"""Course recommendations using item-based collaborative filtering on attendance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from coursepulse.functions.clock import as_utc
from coursepulse.operators.ordering import BlockedOrdering, top_n_per_group
from coursepulse.operators.overlap import find_similar_courses
from coursepulse.operators.reuse import checkpoint, prepare_lookup_for_join
from coursepulse.schema import LEARNER_KEY
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.tables import read_stored_events


def _get_popular_courses(attendance: DataFrame, places: int) -> DataFrame:
    """Return enough popular courses per user to leave ``places`` after excluding attended ones.

    Scores are kept small so they only act as a fallback and a tie-breaker for similar courses.
    """
    # Salt with a hash to spread the many equally sized courses across several blocks.
    course_blocks = (
        attendance.groupBy("course_id")
        .agg(count("*").alias("users"))
        .selectExpr(
            "course_id", "struct(-users, pmod(xxhash64(course_id), 64)) AS block"
        )
    )
    ranking = BlockedOrdering([], ["block", "course_id"]).with_running(
        course_blocks, "rank", F.sum, lit(1)
    )
    return (
        attendance.groupBy("user_id")
        .agg(count("*").alias("courses"))
        .selectExpr("user_id", f"explode(sequence(1L, courses + {places:d})) AS rank")
        .join(prepare_lookup_for_join(ranking.drop("block")), "rank")
        .selectExpr("user_id", "course_id", "1e-3 / rank AS score")
    )


def recommend(events: DataFrame, places: int, neighbours: int) -> DataFrame:
    """Return the top ``places`` courses that each user has not attended.

    Each attended course scores its nearest ``neighbours`` by Jaccard similarity.
    Scores are summed as decimals so the result does not depend on row order.
    """
    attendance = checkpoint(events.select(*LEARNER_KEY).distinct())
    similar_courses = find_similar_courses(attendance, neighbours).drop(
        "place", "shared_users"
    )
    similarity_scores = attendance.join(
        prepare_lookup_for_join(similar_courses), "course_id"
    ).selectExpr("user_id", "other_course_id AS course_id", "jaccard AS score")
    candidate_scores = (
        similarity_scores.unionByName(_get_popular_courses(attendance, places))
        .groupBy(*LEARNER_KEY)
        .agg(expr("double(sum(cast(score AS decimal(18, 15)))) AS score"))
        .join(attendance, list(LEARNER_KEY), "left_anti")
    )
    top_courses = top_n_per_group(
        candidate_scores, ["user_id"], [desc("score"), "course_id"], places
    )
    return top_courses.select("user_id", "place", "course_id", "score")


def course_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | str = "2024-10-12",
    places: int = 5,
    neighbours: int = 20,
) -> DataFrame:
    """Build and write the ``course_recommendations`` table from events before ``cutoff``."""
    history = read_stored_events(spark, data_dir).filter(
        col("event_time") < as_utc(cutoff)
    )
    recommendations = recommend(history, places, neighbours)
    return Warehouse(spark, output_dir).replace(
        "course_recommendations", recommendations
    )
