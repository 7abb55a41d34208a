"""Load the course topic into the typed event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from coursepulse.functions.records import record_identity, stable_uuid
from coursepulse.schema import EVENT_FIELDS, EVENT_TABLE, RECORD_ID, STORED_EVENT_SCHEMA
from coursepulse.sinks.tables import AppendTable
from coursepulse.sources.tables import read_stored_events
from coursepulse.streaming.job import (
    Batch,
    EventJob,
    run_until_caught_up,
    takeover_settings,
)
from coursepulse.streaming.settings import Settings


class EventLoader(EventJob):
    """Appends each valid record exactly once, even if it is redelivered or reprocessed."""

    name = "event_table"

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self.table = AppendTable(
            spark,
            self.warehouse.path(EVENT_TABLE),
            f"{STORED_EVENT_SCHEMA}, partition_id bigint, record_offset bigint",
        )

    def apply(self, batch: Batch) -> None:
        events = batch.events.select(*RECORD_ID, "arrival_time", *EVENT_FIELDS)
        new_events = self.without_redeliveries(events, batch, self.table)
        row_id = (
            expr("uuid()")
            if self.settings.random_ids
            else stable_uuid(record_identity())
        )
        self.table.append(new_events.withColumn("uuid", row_id), batch.id)
        if self.settings.cassandra:
            appended = self.table.read_batches([batch.id]).drop(*RECORD_ID)
            self.settings.cassandra.upsert(EVENT_TABLE, appended)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_event_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each valid record from the course topic into the event table with a unique row id."""
    return run_until_caught_up(EventLoader, spark, data_dir, output_dir)


def stream_event_load_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume a stopped loader from its committed offsets, appending to a copy of its table.

    Returns the old and new row counts, distinct user count and latest event time per course.
    """
    loader = EventLoader(spark, takeover_settings(spark, data_dir, output_dir))
    loader.table.seed(read_stored_events(spark, data_dir))
    events = loader.run()
    return events.groupBy("course_id").agg(
        expr("count_if(record_offset IS NULL) AS old_rows"),
        count("record_offset").alias("new_rows"),
        count_distinct("user_id").alias("user_count"),
        F.max("event_time").alias("last_event_time"),
    )
