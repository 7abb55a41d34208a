"""Health checks on topic ingestion and partitioning: data loss, outages, load and skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from coursepulse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    period_number,
)
from coursepulse.functions.records import (
    count_distinct_offsets,
    offset_page,
    offset_word,
)
from coursepulse.operators.ordering import BlockedOrdering, to_block_id
from coursepulse.operators.windows import (
    LAST_MINUTE,
    SlidingWindow,
    explode_windows,
    presence_ranges,
)
from coursepulse.schema import COURSE_TOPIC, LEARNER_KEY, PARTITION
from coursepulse.sources.tables import read_topic_events, read_topics

SKETCH_MERGERS = 512


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that consumers never received, with the arrival times on either side.

    Records are bucketed into pages of nearby offsets. Only those missing an adjacent offset
    within their page are passed on to the ordering step.
    """
    boundary_records = (
        read_topics(spark, data_dir)
        .groupBy(*PARTITION, offset_page())
        .agg(
            expr("sort_array(collect_set(struct(record_offset, arrival_time))) AS page")
        )
        .selectExpr(*PARTITION, "page", "posexplode(page) AS (place, record)")
        .selectExpr(
            *PARTITION,
            "record.*",
            "get(page, place - 1).record_offset + 1 <=> record.record_offset AS is_preceded",
            "get(page, place + 1).record_offset - 1 <=> record.record_offset AS is_followed",
        )
        .filter("NOT (is_preceded AND is_followed)")
        .select("*", to_block_id("record_offset"))
    )
    return (
        BlockedOrdering(PARTITION, ["record_offset"])
        .with_next(boundary_records, "record_offset", "arrival_time")
        .filter("NOT is_followed AND next_record_offset - 1 > record_offset")
        .selectExpr(
            *PARTITION,
            "record_offset + 1 AS first_missing",
            "next_record_offset - 1 AS last_missing",
            "next_record_offset - record_offset - 1 AS missing_count",
            "arrival_time AS arrival_before",
            "next_arrival_time AS arrival_after",
        )
    )


def topic_silences(
    spark: SparkSession, data_dir: str, min_seconds: int = 30
) -> DataFrame:
    """Find intervals of at least ``min_seconds`` in which a topic received no records.

    These indicate producer or broker outages, during which the serving tables were not updated.
    """
    # A gap of min_seconds cannot fit inside a time bucket of that length, so only each bucket's
    # first and last arrival are needed.
    time_buckets = (
        read_topics(spark, data_dir)
        .groupBy("topic", period_number("arrival_time", min_seconds))
        .agg(
            F.min("arrival_time").alias("begin"),
            F.max("arrival_time").alias("silent_from"),
        )
        .select(
            "topic",
            "begin",
            "silent_from",
            period_number("begin", SECONDS_PER_DAY).alias("block"),
        )
    )
    return (
        BlockedOrdering(["topic"], ["begin"])
        .with_next(time_buckets, "begin")
        .selectExpr(
            "topic",
            "silent_from",
            "next_begin AS silent_until",
            "(unix_micros(next_begin) - unix_micros(silent_from)) div 1000 AS silent_ms",
        )
        .filter(col("silent_ms") >= min_seconds * 1000)
    )


def partition_health(
    spark: SparkSession, data_dir: str, batch_seconds: int = 10
) -> DataFrame:
    """Report each partition's load, redeliveries, peak batch size and most frequent key."""
    records = (
        read_topics(spark, data_dir)
        .groupBy(
            *PARTITION,
            "record_offset",
            "record_key",
            period_number("arrival_time", batch_seconds).alias("batch"),
            expr("coalesce(octet_length(record_value), 0) AS bytes"),
        )
        .agg(count("*").alias("deliveries"))
    )
    # Count records per batch and per key in a single pass. The per-key rows have a null batch.
    grouped_counts = records.groupingSets(
        [[*PARTITION, "batch"], [*PARTITION, "record_key"]],
        *PARTITION,
        "batch",
        "record_key",
    ).agg(
        count("*").alias("records"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("bytes").alias("bytes"),
    )
    per_key_filter = "FILTER (WHERE batch IS NULL)"
    partition_stats = grouped_counts.groupBy(*PARTITION).agg(
        expr(f"sum(records) {per_key_filter} AS record_count"),
        expr(f"sum(deliveries - records) {per_key_filter} AS redelivered"),
        expr(f"sum(bytes) {per_key_filter} AS value_bytes"),
        expr(f"sum(if(record_key IS NULL, records, 0)) {per_key_filter} AS null_keys"),
        expr("max(records) FILTER (WHERE batch IS NOT NULL) AS peak_batch_records"),
        expr(
            "min(struct(-records AS minus_records, record_key))"
            " FILTER (WHERE record_key IS NOT NULL) AS top"
        ),
    )
    return partition_stats.selectExpr(
        *PARTITION,
        "record_count",
        "redelivered",
        "record_count / sum(record_count) OVER (PARTITION BY topic) AS record_share",
        "value_bytes",
        "null_keys",
        "peak_batch_records",
        "top.record_key AS top_key",
        "coalesce(-top.minus_records, 0) AS top_key_records",
    )


def split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear in multiple partitions of a topic and count their partition changes.

    Per-partition metrics count such a key more than once, and its timeline is fragmented.
    """
    key_cols = ["record_key", "topic"]
    arrivals = (
        read_topics(spark, data_dir)
        .filter("record_key IS NOT NULL")
        .groupBy(*key_cols, "arrival_time", "partition_id", offset_word())
        .agg(count_distinct_offsets().alias("records"))
        .withColumn("block", period_number("arrival_time", SECONDS_PER_MINUTE))
    )
    key_partition_stats = (
        BlockedOrdering(key_cols, ["arrival_time", "partition_id", "offset_word"])
        .with_previous(arrivals, "partition_id")
        .selectExpr(
            "*",
            "if(partition_id != previous_partition_id, arrival_time, null) AS moved",
        )
        .groupBy(*key_cols, "partition_id")
        .agg(
            F.sum("records").alias("records"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
            count("moved").alias("moves"),
            F.min("moved").alias("first_move_time"),
        )
    )
    return (
        key_partition_stats.groupBy("topic", "record_key")
        .agg(
            count("*").alias("partition_count"),
            F.sum("records").alias("record_count"),
            expr(
                "min(struct(first_arrival, partition_id)).partition_id AS first_partition"
            ),
            expr(
                "max(struct(last_arrival, partition_id)).partition_id AS last_partition"
            ),
            F.sum("moves").alias("moves"),
            F.min("first_move_time").alias("first_move_time"),
        )
        .filter("partition_count > 1")
    )


def partition_overcount(
    spark: SparkSession, data_dir: str, window: SlidingWindow = LAST_MINUTE
) -> DataFrame:
    """Find windows where summing a course's per-partition user counts overcounts distinct users."""
    events = window.with_pane(read_topic_events(spark, data_dir, COURSE_TOPIC))
    window_ranges = presence_ranges(events, [*LEARNER_KEY, "partition_id"], window)
    return (
        explode_windows(window_ranges.repartition(*LEARNER_KEY, "period"))
        .groupBy(*LEARNER_KEY, "period", "window_no")
        .agg(count("*").alias("partitions"))
        .groupBy("window_no", "course_id")
        .agg(
            F.sum("partitions").alias("summed_users"),
            count("*").alias("exact_users"),
            expr("count_if(partitions > 1) AS split_users"),
        )
        .filter("split_users > 0")
        .select(window.end(), "course_id", "summed_users", "exact_users", "split_users")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find each topic's hot keys in a single pass, using a frequent-items sketch per task.

    Every key with at least ``share`` of a topic's keyed rows is reported, and none with less than
    half of that. The sketch is sized so that the count error is at most a quarter of ``share``.
    Sketches are merged in two stages, so that no single task receives all of them.
    """
    top_k = int(2 / share) + 1
    max_items_tracked = int(20 / share)
    combine_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_keys = (
        read_topics(spark, data_dir)
        .filter("record_key IS NOT NULL")
        .withColumn("merger", spark_partition_id() % SKETCH_MERGERS)
        .groupBy("topic", "merger")
        .agg(
            count("*").alias("keyed_rows"),
            expr(f"approx_top_k_accumulate(record_key, {max_items_tracked}) AS sketch"),
        )
        .groupBy("topic")
        .agg(
            F.sum("keyed_rows").alias("keyed_rows"),
            expr(f"approx_top_k_estimate({combine_expr}, {top_k}) AS top"),
        )
    )
    return (
        top_keys.selectExpr(
            "topic", "keyed_rows", "inline(top) AS (record_key, approx_rows)"
        )
        .filter(col("approx_rows") >= col("keyed_rows") * (0.75 * share))
        .drop("keyed_rows")
    )
