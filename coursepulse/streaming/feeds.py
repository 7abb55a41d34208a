"""Derived feeds: a deduplicated event feed, and topics re-keyed by user and course."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from coursepulse.functions.fields import is_video
from coursepulse.functions.records import digest, event_identity, record_identity
from coursepulse.schema import (
    COURSE_TOPIC,
    EVENT_SCHEMA,
    RECORD_ID,
    RECORD_SCHEMA,
    USER_TOPIC,
    VIDEO_TOPIC,
)
from coursepulse.sinks.tables import AppendTable
from coursepulse.streaming.job import Batch, EventJob, run_until_caught_up
from coursepulse.streaming.settings import Settings


class DistinctEventFeed(EventJob):
    """Appends the first occurrence of each event to ``distinct_events``.

    Duplicates can arrive arbitrarily late, so the state store keeps a digest of every event on
    disk. Spark would shuffle all duplicates of an event to one task, so each task first
    deduplicates its own Arrow batches.
    """

    name = "distinct_events"
    query_defaults = {
        **EventJob.query_defaults,
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        schema = f"{EVENT_SCHEMA}, partition_id bigint, record_offset bigint"
        self.table = AppendTable(spark, self.warehouse.path(self.name), schema)

    def stream(self) -> DataFrame:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    pc.index_in(pc.unique(batch["digest"]), batch["digest"])
                )

        # Key rejected records by record identity so that each one reaches the quarantine.
        dedup_key = when(col("accepted"), event_identity()).otherwise(record_identity())
        records = super().stream().withColumn("digest", digest(dedup_key))
        return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
            ["digest"]
        )

    def apply(self, batch: Batch) -> None:
        self.table.append(batch.events, batch.id)

    def result(self) -> DataFrame:
        return self.table.read()


class TopicRouter(EventJob):
    """Re-keys the user topic by user and course, into a feed of all events and one of video events.

    A record's ``target_partition`` is a hash of its new key, so it is deterministic.
    """

    name = "topic_router"
    topic = USER_TOPIC
    fields = ("course_id", "user_id", "event_type")
    reads = (*fields, "record_value")

    def __init__(self, spark: SparkSession, settings: Settings, partitions: int = 8):
        super().__init__(spark, settings)
        self.partitions = partitions
        schema = f"{RECORD_SCHEMA}, target_partition int, is_video boolean"
        self.feeds = {
            target: AppendTable(spark, self.warehouse.path(f"feeds/{target}"), schema)
            for target in (COURSE_TOPIC, VIDEO_TOPIC)
        }

    def apply(self, batch: Batch) -> None:
        course_feed = self.feeds[COURSE_TOPIC]
        video_feed = self.feeds[VIDEO_TOPIC]
        routed = batch.events.select(
            *RECORD_ID,
            "arrival_time",
            expr("concat(user_id, ':', course_id) AS record_key"),
            "record_value",
            is_video().alias("is_video"),
        ).selectExpr(
            "*", f"pmod(hash(record_key), {self.partitions:d}) AS target_partition"
        )
        course_feed.append(
            self.without_redeliveries(routed, batch, course_feed), batch.id
        )
        video_feed.append(
            course_feed.read_batches([batch.id]).filter("is_video"), batch.id
        )

    def result(self) -> DataFrame:
        columns = [*RECORD_ID, "record_key", "record_value", "target_partition"]
        course_records, video_records = (
            feed.read().select(lit(target).alias("target"), *columns)
            for target, feed in self.feeds.items()
        )
        return course_records.unionByName(video_records)


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the course topic's events, dropping redeliveries and resent payloads."""
    return run_until_caught_up(DistinctEventFeed, spark, data_dir, output_dir)


def stream_route_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Derive the course and video feeds from the user topic, and return their union."""
    return run_until_caught_up(
        TopicRouter, spark, data_dir, output_dir, partitions=partitions
    )
