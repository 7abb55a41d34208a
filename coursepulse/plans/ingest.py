"""Decode, validate and load entire topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from coursepulse.functions.clock import epoch_second, period_start
from coursepulse.functions.fields import parse_event_time
from coursepulse.functions.records import record_identity, stable_uuid
from coursepulse.operators.decode import (
    decode,
    build_quarantine_rows,
    has_valid_fields,
    with_field_text,
)
from coursepulse.operators.repair import repaired_events
from coursepulse.operators.reuse import cached, add_optimizer_barrier
from coursepulse.schema import (
    COURSE_TOPIC,
    EVENT_FIELDS,
    EVENT_TABLE,
    RECORD_ID,
    REQUIRED_FIELDS,
    USER_TOPIC,
    VIDEO_TOPIC,
)
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.tables import read_table, read_topics


def decode_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the course topic once into the ``decoded_records`` table, for all jobs to share.

    No rows are dropped. Invalid fields are set to null, and three flags indicate which jobs would
    accept the record.
    """
    decoded = decode(read_table(spark, data_dir, COURSE_TOPIC)).select(
        *RECORD_ID,
        "arrival_time",
        *EVENT_FIELDS,
        has_valid_fields(REQUIRED_FIELDS[USER_TOPIC]).alias("for_active_users"),
        has_valid_fields(REQUIRED_FIELDS[VIDEO_TOPIC]).alias("for_played_time"),
        has_valid_fields(EVENT_FIELDS).alias("is_valid"),
    )
    return Warehouse(spark, output_dir).replace("decoded_records", decoded)


def rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid records from all topics to the quarantine table, with rejection reasons."""

    def find_invalid_records(records: DataFrame, topic: str) -> DataFrame:
        fields = REQUIRED_FIELDS[topic]
        return build_quarantine_rows(decode(records, fields), fields)

    rejected = read_topics(spark, data_dir, find_invalid_records).select(
        "topic", *RECORD_ID, "reason", "field_name", "record_key", "record_value"
    )
    return Warehouse(spark, output_dir).replace("rejected_records", rejected)


def quarantine_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair recoverable rejected course records and write them to ``repaired_events``.

    This prevents data loss when a client release omits the session id or sends a numeric user id.
    """
    events = repaired_events(decode(read_table(spark, data_dir, COURSE_TOPIC)))
    deduplicated = events.select(
        *RECORD_ID, *EVENT_FIELDS, "repaired_fields"
    ).distinct()
    return Warehouse(spark, output_dir).replace("repaired_events", deduplicated)


def normalize_event_time(
    spark: SparkSession, data_dir: str, source_zone: str = "Europe/Paris"
) -> DataFrame:
    """Parse valid time strings into timestamps, interpreting local times in ``source_zone``."""
    raw_times = with_field_text(
        read_table(spark, data_dir, COURSE_TOPIC), ["event_time"]
    )
    parsed_times = raw_times.select(
        *RECORD_ID,
        col("event_time").alias("raw_time"),
        parse_event_time("event_time", source_zone).alias("event_time"),
    )
    return (
        add_optimizer_barrier(parsed_times, ["raw_time", "event_time"])
        .filter("event_time IS NOT NULL")
        .withColumn("epoch_second", epoch_second("event_time"))
    )


def strict_batch_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_seconds: int = 10,
) -> DataFrame:
    """Load the course topic in all-or-nothing batches and return the outcome of each batch.

    A batch is the records one partition receives in ``batch_seconds``. A single invalid record
    excludes the whole batch from the event table and logs its offset range in ``failed_batches``.
    ``loaded_count`` is computed from the written event table.
    """
    warehouse = Warehouse(spark, output_dir)
    batch_keys = ["partition_id", "batch_end"]
    batch_end = period_start(
        f"arrival_time + INTERVAL {batch_seconds:d} SECONDS", batch_seconds
    )
    distinct_records = (
        decode(read_table(spark, data_dir, COURSE_TOPIC))
        .select(*RECORD_ID, "arrival_time", *EVENT_FIELDS)
        .distinct()
        .withColumn("batch_end", batch_end)
        .withColumn(
            "invalid_offset",
            when(~has_valid_fields(EVENT_FIELDS), col("record_offset")),
        )
    )
    with cached(distinct_records) as records:
        batch_stats = records.groupBy(*batch_keys).agg(
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            count("*").alias("record_count"),
            count("invalid_offset").alias("invalid_count"),
            F.min("invalid_offset").alias("first_invalid_offset"),
        )
        batches = warehouse.replace("load_batches", batch_stats)
        failed_batches = warehouse.replace(
            "failed_batches", batches.filter("invalid_count > 0")
        )
        accepted_records = records.join(failed_batches, batch_keys, "left_anti").select(
            stable_uuid(record_identity()), *EVENT_FIELDS, *RECORD_ID, "batch_end"
        )
        events = warehouse.replace(EVENT_TABLE, accepted_records)
    loaded_counts = events.groupBy(*batch_keys).agg(count("*").alias("loaded_count"))
    return batches.join(loaded_counts, batch_keys, "left").fillna({"loaded_count": 0})
