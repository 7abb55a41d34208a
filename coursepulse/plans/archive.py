"""Batch jobs that restore, reconcile, replay, compact and backfill from the text archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lag,
    lit,
    pmod,
    timestamp_millis,
    xxhash64,
)

from coursepulse.functions.clock import (
    SECONDS_PER_HOUR,
    is_on_days,
    period_start,
    to_utc_date,
)
from coursepulse.functions.fields import is_video
from coursepulse.functions.records import event_identity, stable_uuid
from coursepulse.operators import playback
from coursepulse.operators.archive import (
    FILE_KEYS,
    LINE_KEYS,
    decode_archived_events,
    restore_records,
)
from coursepulse.operators.decode import decode, build_quarantine_rows, has_valid_fields
from coursepulse.operators.ordering import to_block_id
from coursepulse.operators.reuse import cached, checkpoint, prepare_lookup_for_join
from coursepulse.schema import (
    EVENT_FIELDS,
    EVENT_TABLE,
    LEARNER_KEY,
    STORED_EVENT_SCHEMA,
)
from coursepulse.sinks.tables import AppendTable
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.tables import read_stored_events, read_table


def archive_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archive into the ``restored_records`` and ``damaged_records`` tables."""
    warehouse = Warehouse(spark, output_dir)
    with cached(
        restore_records(read_table(spark, data_dir, "archive_lines"))
    ) as records:
        intact = warehouse.replace("restored_records", records.filter("intact"))
        corrupt = warehouse.replace("damaged_records", records.filter("NOT intact"))
    return intact.unionByName(corrupt)


def archive_backfill_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the event table from the archive and return the inserted events.

    The copy is seeded only once, so a rerun inserts nothing. Corrupt or invalid archived records
    are written to the ``archive_quarantine`` table.
    """
    warehouse = Warehouse(spark, output_dir)
    table = AppendTable(spark, warehouse.path(EVENT_TABLE), STORED_EVENT_SCHEMA)
    table.seed(read_stored_events(spark, data_dir))
    with cached(
        decode(restore_records(read_table(spark, data_dir, "archive_lines")))
    ) as records:
        intact = records.filter("intact")
        corrupt = records.filter("NOT intact").selectExpr(
            *LINE_KEYS, "'damaged' AS reason", "record_value"
        )
        invalid = build_quarantine_rows(intact, record_id=LINE_KEYS)
        warehouse.replace(
            "archive_quarantine", invalid.unionByName(corrupt, allowMissingColumns=True)
        )
        # Unlike an anti join, this aggregation deduplicates both sides before the shuffle.
        missing = (
            intact.filter(has_valid_fields(EVENT_FIELDS))
            .unionByName(table.read(), allowMissingColumns=True)
            .groupBy(*EVENT_FIELDS)
            .agg(
                F.min("batch_ms").alias("first_batch_ms"),
                expr("bool_or(batch_ms IS NULL) AS is_stored"),
            )
            .filter("NOT is_stored")
            .select(stable_uuid(event_identity()), *EVENT_FIELDS, "first_batch_ms")
        )
        recovered = warehouse.replace("recovered_events", missing)
    table.append(recovered, table.next_batch_id())
    return recovered


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events found in the archive only, the event table only, or both, per event-time hour.

    Each is the other's backup, so this shows which hours have missing data that can be backfilled.
    All archived events are counted, regardless of client timestamp. Events found only in the table
    are counted if they fall within the time range of the archive's batches.
    """
    lines = read_table(spark, data_dir, "archive_lines")
    bounds = lines.agg(F.min("batch_ms"), F.max("batch_ms")).first()
    time_range = (timestamp_millis(lit(bound).cast("bigint")) for bound in bounds)
    in_range = col("event_time").between(*time_range)
    hour = period_start("event_time", SECONDS_PER_HOUR)
    archived = checkpoint(
        decode_archived_events(lines).selectExpr(*EVENT_FIELDS, "true AS archived")
    )
    stored = read_stored_events(spark, data_dir).selectExpr(
        *EVENT_FIELDS, "false AS archived"
    )
    # Outside the batch time range, table rows are only needed for hours that have an archived event.
    out_of_range_hours = prepare_lookup_for_join(
        archived.filter(~in_range).select(hour.alias("stray_hour")).distinct()
    )
    return (
        stored.join(out_of_range_hours, hour == col("stray_hour"), "left")
        .filter(in_range | isnotnull("stray_hour"))
        .drop("stray_hour")
        .unionByName(archived)
        .groupBy(*EVENT_FIELDS)
        .agg(
            expr("bool_or(archived) AS in_archive"),
            expr("bool_or(NOT archived) AS in_table"),
        )
        .filter(in_range | col("in_archive"))
        .groupBy(hour.alias("hour_start"))
        .agg(
            expr("count_if(in_archive AND in_table) AS in_both"),
            expr("count_if(NOT in_table) AS only_in_archive"),
            expr("count_if(NOT in_archive) AS only_in_table"),
        )
    )


def archive_replay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts, user counts and play time per course and archive hour.

    Intended for days past topic retention. Files replace partitions, and line positions offsets.
    """
    group_keys = ["hour_start", "course_id"]
    events = checkpoint(
        decode_archived_events(read_table(spark, data_dir, "archive_lines")).select(
            period_start("timestamp_millis(batch_ms)", SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            *LINE_KEYS,
            *LEARNER_KEY,
            "event_type",
            "event_time",
        )
    )
    counts = events.groupBy(*group_keys).agg(
        count("*").alias("event_count"), count_distinct("user_id").alias("user_count")
    )
    viewer_keys = [*LEARNER_KEY, "file_no", "hour_start"]
    ticks = playback.to_ticks(
        events.filter(is_video()), viewer_keys, ["batch_ms", "line_no"]
    )
    grouped_totals = playback.compute_play_totals(ticks, viewer_keys).groupBy(
        *group_keys
    )
    return counts.join(
        grouped_totals.agg(F.sum("play_time").alias("play_time")), group_keys, "left"
    ).fillna({"play_time": 0})


def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date | str] | None = None,
    lines_per_file: int = 2_000_000,
) -> DataFrame:
    """Compact the archive's small files into a copy with a few files per day; return its manifest.

    If ``days`` is given, only those partitions are overwritten and the rest are left unchanged.
    """
    lines = (
        read_table(spark, data_dir, "archive_lines")
        .filter(is_on_days("batch_ms", days, from_millis=lit))
        .withColumn("archive_day", to_utc_date("timestamp_millis(batch_ms)"))
    )
    shard_count_sql = (
        f"least(ceil(count(*) / {lines_per_file:d}), count(DISTINCT batch_ms, file_no))"
    )
    shard_counts = prepare_lookup_for_join(
        lines.groupBy("archive_day").agg(expr(f"{shard_count_sql} AS shards"))
    )
    shard_id = pmod(xxhash64(*FILE_KEYS, to_block_id("line_no")), "shards")
    sorted_lines = (
        lines.join(shard_counts, "archive_day")
        .repartition("archive_day", shard_id)
        .sortWithinPartitions("archive_day", *LINE_KEYS)
        .drop("shards")
    )
    return _build_manifest(
        Warehouse(spark, output_dir).replace_days(
            "compacted_archive", sorted_lines, "archive_day"
        )
    )


def _build_manifest(compacted: DataFrame) -> DataFrame:
    file_stats = compacted.groupBy(
        "archive_day", *FILE_KEYS, expr("_metadata.file_name AS part")
    ).agg(
        count("*").alias("line_count"),
        expr("sum(octet_length(line_text) + 1) AS text_bytes"),
    )
    day_window = Window.partitionBy("archive_day").orderBy("batch_ms")
    daily_stats = (
        file_stats.groupBy("archive_day", "batch_ms")
        .agg(
            count_distinct("file_no").alias("source_files"),
            F.sum("line_count").alias("line_count"),
            F.sum("text_bytes").alias("text_bytes"),
        )
        .withColumn("gap_ms", col("batch_ms") - lag("batch_ms").over(day_window))
        .groupBy("archive_day")
        .agg(
            count("*").alias("batch_count"),
            *(
                F.sum(name).alias(name)
                for name in ("source_files", "line_count", "text_bytes")
            ),
            F.min("batch_ms").alias("first_batch_ms"),
            F.max("batch_ms").alias("last_batch_ms"),
            F.max("gap_ms").alias("longest_gap_ms"),
        )
    )
    file_counts = file_stats.groupBy("archive_day").agg(
        count_distinct("part").alias("output_files")
    )
    return daily_stats.join(file_counts, "archive_day")
