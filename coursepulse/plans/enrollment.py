"""Enrollment status history and data erasure for withdrawn learners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    element_at,
    expr,
    lit,
    startswith,
    substring_index,
    when,
)

from coursepulse.functions.clock import SECONDS_PER_HOUR, period_number, to_utc_date
from coursepulse.operators.archive import (
    FILE_KEYS,
    LINE_KEYS,
    assemble_record_texts,
    with_head_line,
    with_key_value,
)
from coursepulse.operators.decode import decode, has_valid_fields
from coursepulse.operators.ordering import BlockedOrdering
from coursepulse.operators.reuse import checkpoint, prepare_lookup_for_join
from coursepulse.schema import LEARNER_KEY
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.tables import read_stored_events, read_table, read_timed_events

# Listed in ascending precedence, which breaks ties between changes with the same timestamp.
STATUSES = ("none", "enroll", "complete_course", "unenroll")


def _status_periods(events: DataFrame) -> DataFrame:
    """Return each learner's periods of unchanged ``status``, ``event_time`` to ``valid_to``."""
    ordering = BlockedOrdering(LEARNER_KEY, ["event_time"])
    precedence = array_position(lit(list(STATUSES)), col("event_type"))
    changes = events.filter(col("event_type").isin(*STATUSES[1:])).withColumn(
        "rank", precedence
    )
    initial_statuses = events.groupBy(*LEARNER_KEY).agg(
        expr("min(event_time) event_time"), expr("1L rank")
    )
    resolved_statuses = checkpoint(
        initial_statuses.unionByName(changes.select(*initial_statuses.columns))
        .groupBy(*LEARNER_KEY, "event_time")
        .agg(element_at(lit(list(STATUSES)), F.max("rank").cast("int")).alias("status"))
        .withColumn("block", period_number("event_time", SECONDS_PER_HOUR))
    )
    period_starts = ordering.with_previous(resolved_statuses, "status").filter(
        "NOT status <=> previous_status"
    )
    return ordering.with_next(period_starts, "event_time").withColumnRenamed(
        "next_event_time", "valid_to"
    )


def enrollment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each learner's enrollment status history (SCD Type 2), with activity per period.

    The status is the type of the latest ``enroll``, ``complete_course`` or ``unenroll`` event, or
    ``none`` if there is none yet. Periods are ``[valid_from, valid_to)`` and begin at the learner's
    first event; the last is open-ended. Repeating the current status does not start a new period.
    """
    events = read_timed_events(spark, data_dir)
    period_expr = "struct(event_time AS valid_from, valid_to, status) AS opened"
    period_starts = _status_periods(events).selectExpr(
        *LEARNER_KEY, "event_time", period_expr, "0L AS events"
    )
    timeline = (
        events.groupBy(*LEARNER_KEY, "event_time")
        .agg(count("*").alias("events"))
        .unionByName(period_starts, allowMissingColumns=True)
        .withColumn("block", period_number("event_time", SECONDS_PER_HOUR))
    )
    history = (
        BlockedOrdering(LEARNER_KEY, ["event_time", "events"])
        .with_running(timeline, "period", F.max, col("opened"))
        .groupBy(
            "course_id",
            "user_id",
            "period.valid_from",
            "period.valid_to",
            "period.status",
        )
        .agg(
            F.sum("events").alias("event_count"),
            count_distinct(to_utc_date("event_time")).alias("active_days"),
        )
    )
    return Warehouse(spark, output_dir).replace("enrollment_history", history)


def withdrawn_learners(events: DataFrame) -> DataFrame:
    """Return the learners with an ``unenroll`` event at their latest event time."""
    last_unenroll_expr = "max(event_time) FILTER (WHERE event_type = 'unenroll')"
    withdrawal_flags = events.groupBy(*LEARNER_KEY).agg(
        expr(f"{last_unenroll_expr} = max(event_time) AS has_left")
    )
    return withdrawal_flags.filter("has_left").select(*LEARNER_KEY)


def exclude_learner_lines(lines: DataFrame, learners: DataFrame) -> DataFrame:
    """Filter out the archive lines of records that belong to ``learners``.

    Records are matched on the learner key in their payload. If a record is corrupt or has no valid
    learner key, it is matched on the key prefix of its raw text instead, e.g. ``(7:optics,``.
    """
    records = decode(with_key_value(assemble_record_texts(lines)), LEARNER_KEY)
    has_learner_key = col("intact") & has_valid_fields(LEARNER_KEY)
    record_owners = checkpoint(
        records.select(
            *LINE_KEYS,
            *(when(has_learner_key, col(name)).alias(name) for name in LEARNER_KEY),
            when(~has_learner_key, col("text")).alias("text"),
        )
    )
    key_prefixes = prepare_lookup_for_join(
        learners.selectExpr("concat('(', user_id, ':', course_id, ',') AS key")
    )
    # Course ids may contain commas, so matching up to the first comma only narrows the candidates.
    is_candidate = substring_index("text", ",", 1) == substring_index("key", ",", 1)
    excluded_records = record_owners.join(
        learners, list(LEARNER_KEY), "left_semi"
    ).unionByName(
        record_owners.join(
            key_prefixes, is_candidate & startswith("text", "key"), "left_semi"
        )
    )
    excluded_ids = prepare_lookup_for_join(
        excluded_records.selectExpr(*FILE_KEYS, "line_no AS head_line")
    )
    return (
        with_head_line(lines)
        .join(excluded_ids, excluded_ids.columns, "left_anti")
        .select(*lines.columns)
    )


def _daily_rows(spark: SparkSession, data_dir: str, is_kept: bool) -> DataFrame:
    events, lines = (
        read_table(spark, data_dir, table_name).select(
            lit(table_name), to_utc_date(time_expr), lit(is_kept)
        )
        for table_name, time_expr in [
            ("stored_events", "event_time"),
            ("archive_lines", "timestamp_millis(batch_ms)"),
        ]
    )
    return events.union(lines).toDF("store", "data_day", "is_kept")


def erase_withdrawn_learners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the event table and the archive, excluding learners who withdrew from a course.

    The output can itself be used as a ``data_dir`` and retains those users' other courses.
    Returns the number of rows kept and removed per table and day.
    """
    warehouse = Warehouse(spark, output_dir)
    events = read_stored_events(spark, data_dir)
    learners = prepare_lookup_for_join(withdrawn_learners(events))
    filtered_tables = {
        "stored_events": events.join(learners, list(LEARNER_KEY), "left_anti").select(
            *events.columns
        ),
        "archive_lines": exclude_learner_lines(
            read_table(spark, data_dir, "archive_lines"), learners
        ),
    }
    for table_name, df in filtered_tables.items():
        df.write.parquet(warehouse.path(f"{table_name}.parquet"))
    return (
        _daily_rows(spark, data_dir, is_kept=False)
        .union(_daily_rows(spark, warehouse.root, is_kept=True))
        .groupBy("store", "data_day")
        .agg(
            expr("count_if(is_kept) AS kept_rows"),
            expr("count_if(NOT is_kept) - count_if(is_kept) AS removed_rows"),
        )
    )
