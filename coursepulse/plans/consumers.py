"""Consumer offset reports: restart positions, backlog, lag and rewinds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    max_by,
    timestamp_seconds,
)

from coursepulse.functions.clock import SECONDS_PER_HOUR, floor_div, period_number
from coursepulse.functions.records import count_distinct_offsets, offset_word
from coursepulse.operators.ordering import BlockedOrdering
from coursepulse.operators.positions import (
    POSITION_KEYS,
    CONSUMERS,
    resolve_start_offsets,
)
from coursepulse.operators.reuse import checkpoint, prepare_lookup_for_join
from coursepulse.schema import PARTITION
from coursepulse.sources.tables import read_table, read_topics


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restart offset and backlog per partition for each of the seven jobs."""
    records = read_topics(spark, data_dir)
    commits = read_table(spark, data_dir, "offset_commits")
    start_offsets = prepare_lookup_for_join(
        resolve_start_offsets(records, CONSUMERS, commits)
    )
    consumer_keys = ["job_name", "partition_id"]
    backlog = (
        records.join(start_offsets, list(PARTITION))
        .filter("record_offset >= start_offset")
        .groupBy(*consumer_keys, offset_word())
        .agg(
            count_distinct_offsets().alias("records"),
            F.min("arrival_time").alias("oldest"),
        )
        .groupBy(*consumer_keys)
        .agg(F.sum("records").alias("records"), F.min("oldest").alias("oldest"))
    )
    return backlog.join(start_offsets, consumer_keys, "right").selectExpr(
        *consumer_keys,
        "start_offset",
        "origin",
        "coalesce(records, 0) AS pending_records",
        "oldest AS oldest_pending",
    )


def _hour_end_positions(commits: DataFrame, last_hour: int | None) -> DataFrame:
    """Forward-fill each consumer's end-of-hour offset from its first commit to ``last_hour``."""
    next_commit_hour = lead("hour").over(
        Window.partitionBy(*POSITION_KEYS).orderBy("hour")
    )
    return (
        commits.groupBy(*POSITION_KEYS, "hour")
        .agg(max_by("next_offset", "commit_time").alias("next_offset"))
        .withColumn("until", coalesce(next_commit_hour - 1, lit(last_hour)))
        .selectExpr(
            *POSITION_KEYS, "next_offset", "explode(sequence(hour, until)) AS hour"
        )
        .withColumn("second", (col("hour") + 1) * SECONDS_PER_HOUR)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly lag and offset rewinds for each consumer.

    Lag is the partition's end offset minus the committed offset, and is null until the partition
    has a record. It is sampled at the start of each commit's second and at the end of each hour
    through the last hour of data, so a stopped consumer's lag keeps growing. ``max_lag`` is the
    highest lag in any partition, and ``end_lag`` is the end-of-hour sum across partitions. A rewind
    is a commit with a lower offset than the previous one; records in between are processed twice.
    """
    hour = floor_div("second", SECONDS_PER_HOUR)
    commits = checkpoint(
        read_table(spark, data_dir, "offset_commits")
        .groupBy(*POSITION_KEYS, "commit_time")
        .agg(F.max("next_offset").alias("next_offset"))
        .withColumn("second", period_number("commit_time", 1))
        .withColumn("hour", hour)
    )
    end_offsets = checkpoint(
        read_topics(spark, data_dir)
        .groupBy(*PARTITION, period_number("arrival_time", 1).alias("second"))
        .agg(expr("max(record_offset) + 1 AS end_offset"))
    )
    seconds = commits.select("second").union(end_offsets.select("second"))
    hourly_positions = _hour_end_positions(
        commits, last_hour=seconds.agg(F.max(hour)).first()[0]
    )
    known_end_offsets = end_offsets.withColumn("second", col("second") + 1)
    timeline = (
        BlockedOrdering(POSITION_KEYS, ["commit_time"], block="hour")
        .with_previous(commits, "next_offset")
        .unionByName(hourly_positions, allowMissingColumns=True)
        .unionByName(known_end_offsets, allowMissingColumns=True)
        .withColumn("block", hour)
    )
    return (
        BlockedOrdering(PARTITION, ["second", "job_name", "commit_time"])
        .with_running(timeline, "known_end", F.max, col("end_offset"))
        .filter("job_name IS NOT NULL")
        .withColumn("behind", expr("known_end - least(next_offset, known_end)"))
        .groupBy(
            "job_name",
            "topic",
            timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(
            count("commit_time").alias("commit_count"),
            F.max("behind").alias("max_lag"),
            expr("sum(behind) FILTER (WHERE commit_time IS NULL) AS end_lag"),
            expr("count_if(next_offset < previous_next_offset) AS rewinds"),
            expr(
                "sum(greatest(previous_next_offset - next_offset, 0)) AS rewound_offsets"
            ),
        )
    )
