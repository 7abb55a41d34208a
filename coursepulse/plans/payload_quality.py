"""Data quality checks on topics: payload fields, arrival lag, clock skew and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, when

from coursepulse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_start,
)
from coursepulse.functions.fields import is_video
from coursepulse.operators.decode import decode_valid_events, with_payload
from coursepulse.operators.ordering import BlockedOrdering, to_block_id
from coursepulse.operators.playback import VIEWER_KEYS
from coursepulse.operators.reuse import checkpoint, add_optimizer_barrier
from coursepulse.schema import (
    COURSE_TOPIC,
    EVENT_FIELDS,
    RECORD_ID,
    USER_TOPIC,
    VIDEO_TOPIC,
)
from coursepulse.sources.tables import read_table, read_topic_events, read_topics

LAG_PERCENTILES = (50, 95, 99)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag and out-of-order events per hour, to help choose a watermark delay.

    A record is out of order if its viewer has a later event at a lower offset. Percentiles are
    exact and computed from a cumulative histogram, so no task has to hold all of an hour's lags.
    """
    records = add_optimizer_barrier(
        read_topic_events(spark, data_dir, COURSE_TOPIC)
        .select(*VIEWER_KEYS, "record_offset", "arrival_time", "event_time")
        .distinct()
        .withColumn("hour_start", period_start("arrival_time", SECONDS_PER_HOUR)),
        ["event_time", "hour_start"],
    )
    histogram = (
        records.groupBy(
            "hour_start",
            expr("unix_millis(arrival_time) - unix_millis(event_time) AS lag_ms"),
        )
        .agg(count("*").alias("records"))
        .select("*", to_block_id("lag_ms"))
    )
    lag_stats = (
        BlockedOrdering(["hour_start"], ["lag_ms"])
        .with_running(histogram, "at_or_below", F.sum, col("records"), total="in_hour")
        .groupBy("hour_start")
        .agg(
            expr("sum(records) AS record_count"),
            expr("sum(if(lag_ms < 0, records, 0)) AS negative_count"),
            expr(
                f"sum(if(lag_ms > {SECONDS_PER_MINUTE * 1000}, records, 0)) AS over_minute"
            ),
            expr(
                f"sum(if(lag_ms > {SECONDS_PER_HOUR * 1000}, records, 0)) AS over_hour"
            ),
            *(
                expr(
                    f"min(if(100 * at_or_below >= {p} * in_hour, lag_ms, null)) AS p{p}_ms"
                )
                for p in LAG_PERCENTILES
            ),
            expr("max(lag_ms) AS max_ms"),
        )
    )
    records_with_block = records.select("*", to_block_id("record_offset"))
    out_of_order_counts = (
        BlockedOrdering(VIEWER_KEYS, ["record_offset"])
        .with_running(records_with_block, "latest_so_far", F.max, col("event_time"))
        .groupBy("hour_start")
        .agg(expr("count_if(latest_so_far > event_time) AS out_of_order"))
    )
    return lag_stats.join(out_of_order_counts, "hour_start", "full")


def client_clock_skew(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 5 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Find sessions with skewed event times, which can put events in the wrong hour or day.

    An event's lead is its event time minus its arrival time. ``off_events`` counts the events
    whose absolute lead exceeds the tolerance. ``skew_ms`` is the maximum lead, the best estimate
    of the clock skew, and ``jitter_ms`` is the maximum lead minus the minimum.

    The verdict is the first that applies: ``reset`` if the clock was ever over a year behind,
    ``ahead`` if the skew exceeds the tolerance, ``buffered`` if the jitter does (which suggests
    client-side buffering), and ``behind`` otherwise.
    """
    tolerance_ms = tolerance_seconds * 1000
    lead_ms = expr("unix_millis(event_time) - unix_millis(arrival_time)")
    skew_category = (
        when(col("skew_ms") - col("jitter_ms") < -365 * SECONDS_PER_DAY * 1000, "reset")
        .when(col("skew_ms") > tolerance_ms, "ahead")
        .when(col("jitter_ms") > tolerance_ms, "buffered")
        .otherwise("behind")
    )
    return (
        read_topic_events(spark, data_dir, COURSE_TOPIC)
        .filter("session_id != ''")
        .groupBy("user_id", "session_id")
        .agg(
            count("*").alias("event_count"),
            count_if(F.abs(lead_ms) > tolerance_ms).alias("off_events"),
            F.max(lead_ms).alias("skew_ms"),
            (F.max(lead_ms) - F.min(lead_ms)).alias("jitter_ms"),
        )
        .filter("off_events > 0")
        .withColumn("verdict", skew_category)
    )


def topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are missing from a topic or misrouted, with record counts per topic.

    Every event belongs in the user and course topics, and only video events in the video topic.
    """
    records = decode_valid_events(read_topics(spark, data_dir))
    return (
        records.select(*EVENT_FIELDS, "topic", *RECORD_ID)
        .distinct()
        .groupBy(*EVENT_FIELDS)
        .agg(
            count_if(col("topic") == USER_TOPIC).alias("user_records"),
            count_if(col("topic") == COURSE_TOPIC).alias("course_records"),
            count_if(col("topic") == VIDEO_TOPIC).alias("video_records"),
        )
        .filter(
            expr("user_records = 0 OR course_records = 0")
            | (is_video() != expr("video_records > 0"))
        )
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload fields by JSON type, with counts and first and last arrival.

    The payload has no declared schema, so this profile is the way to detect schema drift.
    """
    parsed = with_payload(read_table(spark, data_dir, COURSE_TOPIC)).selectExpr(
        *RECORD_ID,
        "arrival_time",
        """transform(
               map_entries(cast(payload AS map<string, variant>)),
               member -> struct(
                   member.key AS field_name,
                   CASE left(schema_of_variant(member.value), 4)
                       WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
                       WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number'
                   END AS json_type)) AS shape""",
    )
    schema_stats = checkpoint(
        add_optimizer_barrier(parsed, ["shape"])
        .filter("shape IS NOT NULL")
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("records"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
    )
    total_records = schema_stats.agg(F.sum("records")).scalar()
    return (
        schema_stats.select("*", inline("shape"))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .select(
            "field_name",
            "json_type",
            "record_count",
            (col("record_count") / total_records).alias("record_share"),
            "first_arrival",
            "last_arrival",
            (
                col("field_name").isin(*EVENT_FIELDS) & (col("json_type") == "string")
            ).alias("expected"),
        )
    )
