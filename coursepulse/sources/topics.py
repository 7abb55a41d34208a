"""Streaming topic sources backed by Kafka or by Parquet captures.

All sources return the columns of ``RECORD_SCHEMA``. A backlog is split into micro-batches sized to
the cluster, so a failure reprocesses one batch rather than the whole backlog.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from coursepulse.functions.pruning import start_offset_filter
from coursepulse.operators.positions import (
    EARLIEST,
    LATEST,
    POSITION_KEYS,
    Consumer,
    get_latest_commits,
    resolve_start_offsets,
)
from coursepulse.schema import COURSE_TOPIC, RECORD_SCHEMA, USER_TOPIC, VIDEO_TOPIC
from coursepulse.sources.tables import read_table

# Names of the three topics on the platform's Kafka brokers.
KAFKA_TOPIC_NAMES = {
    USER_TOPIC: "events_by_user_id",
    COURSE_TOPIC: "events_by_user_id_course_id",
    VIDEO_TOPIC: "video_events_by_user_id_course_id",
}

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
BATCH_RECORDS_PER_CORE = 2_000_000
KAFKA_RECORDS_PER_TASK = 200_000
# A newly started application does not have all of its executors yet.
MIN_ASSUMED_CORES = 64
# By default Spark ignores files a week older than the newest, such as those restored from a backup.
ANY_FILE_AGE = "1000000d"
# Kafka's sentinels for the earliest and latest offsets, and its broker-assigned timestamp type.
KAFKA_OFFSET_SENTINELS = {EARLIEST: -2, LATEST: -1}
LOG_APPEND_TIME = 1

# Either EARLIEST, LATEST or a mapping from partition to offset.
StartingOffsets = str | Mapping[int, int]


def _estimate_cores(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, MIN_ASSUMED_CORES)


def _offsets_by_reader(
    offsets_df: DataFrame, offset_col: str, consumers: Sequence[Consumer]
) -> dict[Consumer, dict[int, int]]:
    """Collect ``offset_col`` into a partition-to-offset mapping for each consumer.

    ``offsets_df`` must have one row per consumer and partition.
    """
    filtered_df = offsets_df.filter(
        col("job_name").isin([consumer.job_name for consumer in consumers])
    )
    offsets = defaultdict(dict)
    for job_name, topic, partition, offset in filtered_df.select(
        *POSITION_KEYS, offset_col
    ).collect():
        offsets[job_name, topic][partition] = offset
    return {
        consumer: offsets[consumer.job_name, consumer.topic] for consumer in consumers
    }


class TopicSource(Protocol):
    """Interface that streaming jobs use to read topics."""

    # Whether a stream can deliver the same offset more than once.
    redelivers: ClassVar[bool]
    # Whether a batch's tasks receive each partition's records in offset order.
    in_offset_order: ClassVar[bool]

    def first_position(
        self,
        spark: SparkSession,
        consumers: Sequence[Consumer],
        commit_log: DataFrame | None,
    ) -> dict[Consumer, StartingOffsets]:
        """Resolve starting offsets for consumers with no checkpoint, using ``commit_log`` if given."""

    def stream(
        self, spark: SparkSession, topic: str, start: StartingOffsets = EARLIEST
    ) -> DataFrame:
        """Read the topic as a streaming DataFrame from offsets returned by ``first_position``."""

    def snapshot(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""


@dataclass(frozen=True)
class TopicFolder:
    """File-based topic source. New files in a topic's directory are picked up as new records."""

    data_dir: str
    max_files_per_batch: int | None = None

    redelivers: ClassVar[bool] = True
    in_offset_order: ClassVar[bool] = False

    def first_position(
        self,
        spark: SparkSession,
        consumers: Sequence[Consumer],
        commit_log: DataFrame | None,
    ) -> dict[Consumer, StartingOffsets]:
        """Resolve starting offsets, scanning each topic and the commit log once for all consumers."""
        start_offsets: dict[Consumer, StartingOffsets] = dict.fromkeys(
            consumers, EARLIEST
        )
        unresolved = [
            c for c in consumers if commit_log is not None or c.fallback != EARLIEST
        ]
        if not unresolved:
            return start_offsets
        topic_dfs = (
            self.snapshot(spark, topic).withColumn("topic", lit(topic))
            for topic in sorted({consumer.topic for consumer in unresolved})
        )
        offsets_df = resolve_start_offsets(
            reduce(DataFrame.unionByName, topic_dfs), unresolved, commit_log
        )
        return start_offsets | _offsets_by_reader(
            offsets_df, "start_offset", unresolved
        )

    def stream(
        self, spark: SparkSession, topic: str, start: StartingOffsets = EARLIEST
    ) -> DataFrame:
        records = self._all_records(spark, topic)
        return (
            records if start == EARLIEST else records.filter(start_offset_filter(start))
        )

    def snapshot(self, spark: SparkSession, topic: str) -> DataFrame:
        return read_table(spark, self.data_dir, topic)

    def _all_records(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._files(spark, topic)

    def _files(self, spark: SparkSession, topic: str, names: str = "*") -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": names,
            "maxFileAge": ANY_FILE_AGE,
        }
        if self.max_files_per_batch:
            options["maxFilesPerTrigger"] = self.max_files_per_batch
        else:
            options["maxBytesPerTrigger"] = BATCH_BYTES_PER_CORE * _estimate_cores(
                spark
            )
        # Spark can only stream a single file through a glob, so escape the directory's glob characters.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.data_dir)
        reader = spark.readStream.schema(RECORD_SCHEMA).options(**options)
        return reader.parquet(f"{escaped_dir}/{topic}[.]parquet")


@dataclass(frozen=True, kw_only=True)
class PausedTopicFolder(TopicFolder):
    """File source that withholds records arriving at or after ``pause_micros`` until ``resumed``.

    This lets jobs stop partway through a capture without copying it. Records before and after the
    pause are separate file streams, so a checkpoint taken while paused marks no files of the second
    stream as processed.
    """

    pause_micros: int
    resumed: bool = False

    def _all_records(self, spark: SparkSession, topic: str) -> DataFrame:
        is_before_pause = col("arrival_time") < timestamp_micros(lit(self.pause_micros))
        # "_*" matches no data files, since their names never start with an underscore.
        resumed_df = self._files(spark, topic, names="*" if self.resumed else "_*")
        return (
            self._files(spark, topic)
            .filter(is_before_pause)
            .unionByName(resumed_df.filter(~is_before_pause))
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topic source. Requires the ``spark-sql-kafka`` package on the classpath.

    ``options``, such as security settings, are passed to the connector unchanged.

    ``arrival_time`` is the record's timestamp if the broker assigned it. Producer clocks cannot be
    trusted to advance windows, so records with producer timestamps use the batch's processing time.
    """

    bootstrap_servers: str
    max_records_per_batch: int | None = None
    names: Mapping[str, str] = field(default_factory=KAFKA_TOPIC_NAMES.copy)
    options: Mapping[str, str] = field(default_factory=dict)
    data_source: str = "kafka"

    redelivers: ClassVar[bool] = False
    in_offset_order: ClassVar[bool] = True

    def first_position(
        self,
        spark: SparkSession,
        consumers: Sequence[Consumer],
        commit_log: DataFrame | None,
    ) -> dict[Consumer, StartingOffsets]:
        """Return committed offsets without reading the topic; Kafka rejects any that are out of range.

        The connector requires an offset for every partition, so the highest-numbered partition must
        have a commit.
        """
        if commit_log is None:
            return {consumer: consumer.fallback for consumer in consumers}
        start_offsets = {}
        committed = _offsets_by_reader(
            get_latest_commits(commit_log), "next_offset", consumers
        )
        for consumer, offsets in committed.items():
            fallback_offsets = dict.fromkeys(
                range(max(offsets, default=0)),
                KAFKA_OFFSET_SENTINELS[consumer.fallback],
            )
            start_offsets[consumer] = (fallback_offsets | offsets) or consumer.fallback
        return start_offsets

    def stream(
        self, spark: SparkSession, topic: str, start: StartingOffsets = EARLIEST
    ) -> DataFrame:
        offsets = (
            start if isinstance(start, str) else json.dumps({self.names[topic]: start})
        )
        batch_limit = (
            self.max_records_per_batch
            or BATCH_RECORDS_PER_CORE * _estimate_cores(spark)
        )
        messages = (
            spark.readStream.format(self.data_source)
            .options(startingOffsets=offsets, maxOffsetsPerTrigger=batch_limit)
            .load(**self._subscription(topic))
        )
        return self._as_records(messages, "current_timestamp()")

    def snapshot(self, spark: SparkSession, topic: str) -> DataFrame:
        """Batch-read the topic, using producer timestamps (capped at now) as fallback arrival times."""
        messages = spark.read.format(self.data_source).load(**self._subscription(topic))
        return self._as_records(messages, "least(timestamp, current_timestamp())")

    def _subscription(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.names[topic],
            # Split large Kafka partitions across multiple tasks.
            "maxRecordsPerPartition": str(KAFKA_RECORDS_PER_TASK),
            **self.options,
        }

    @staticmethod
    def _as_records(messages: DataFrame, fallback_time_expr: str) -> DataFrame:
        return messages.selectExpr(
            "offset AS record_offset",
            "bigint(partition) AS partition_id",
            f"if(timestampType = {LOG_APPEND_TIME}, timestamp, {fallback_time_expr}) AS arrival_time",
            "string(key) AS record_key",
            "string(value) AS record_value",
        )
