"""Sessionise each user's events into visits, split wherever inactivity exceeds a given gap.

Visits are stored as *partial visits*, one per course, with ``first_ms``, ``last_ms`` and
``event_count``. Existing and new partial visits merge the same way, allowing incremental updates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    timestamp_millis,
)

from coursepulse.functions.clock import floor_div
from coursepulse.schema import LEARNER_KEY

NUM_SALTS = 64
PARTIAL_VISIT_SCHEMA = "user_id bigint, course_id string, first_ms bigint, last_ms bigint, event_count bigint"


def build_partial_visits(events: DataFrame, gap_ms: int) -> DataFrame:
    """Build one partial visit per learner and ``gap_ms`` time slot; a slot never spans two visits."""
    return (
        events.selectExpr(*LEARNER_KEY, "unix_millis(event_time) AS ms")
        .groupBy(*LEARNER_KEY, floor_div("ms", gap_ms).alias("slot"))
        .agg(
            F.min("ms").alias("first_ms"),
            F.max("ms").alias("last_ms"),
            count("*").alias("event_count"),
        )
        .drop("slot")
    )


def merge_partial_visits(partial_visits: DataFrame, gap_ms: int) -> DataFrame:
    """Merge partial visits into one row per visit and course, with the bounds of the whole visit.

    The per-user sort sees only one row per slot, regardless of the user's event and course counts.
    The join key is salted by course so that a guest account's slot is spread across tasks.
    """
    salt = pmod(F.hash("course_id"), lit(NUM_SALTS))
    salted = partial_visits.withColumns(
        {"slot": floor_div("first_ms", gap_ms), "salt": salt}
    )
    slot_window = Window.partitionBy("user_id").orderBy("slot")
    reverse_slot_window = Window.partitionBy("user_id").orderBy(desc("slot"))
    is_visit_start = coalesce(
        col("opens_ms") > lag("reach_ms").over(slot_window) + gap_ms, lit(True)
    )
    is_visit_end = coalesce(
        lead("opens_ms").over(slot_window) > col("reach_ms") + gap_ms, lit(True)
    )
    visit_bounds = (
        salted.groupBy("user_id", "slot")
        .agg(
            F.min("first_ms").alias("opens_ms"),
            F.max("last_ms").alias("reach_ms"),
            collect_set("salt").alias("salts"),
        )
        .withColumn("reach_ms", F.max("reach_ms").over(slot_window))
        .withColumns({"opens": is_visit_start, "closes": is_visit_end})
        .select(
            "user_id",
            "slot",
            expr("max(if(opens, opens_ms, null))").over(slot_window).alias("first_ms"),
            expr("min(if(closes, reach_ms, null))")
            .over(reverse_slot_window)
            .alias("last_ms"),
            "salts",
        )
        .withColumn("salt", explode("salts"))
    )
    return (
        salted.drop("first_ms", "last_ms")
        .join(visit_bounds, ["user_id", "slot", "salt"])
        .groupBy(*LEARNER_KEY, "first_ms", "last_ms")
        .agg(F.sum("event_count").alias("event_count"))
    )


def aggregate_visits(merged_partial_visits: DataFrame) -> DataFrame:
    """Return one row per visit with its event and course counts."""
    return merged_partial_visits.groupBy(
        "user_id",
        timestamp_millis("first_ms").alias("visit_start"),
        timestamp_millis("last_ms").alias("visit_end"),
    ).agg(F.sum("event_count").alias("event_count"), count("*").alias("course_count"))
