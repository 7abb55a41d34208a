"""Base classes for streaming jobs: starting offsets, triggers, validation and quarantine."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    lit,
    now,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators.decode import decode, build_quarantine_rows, has_valid_fields
from coursepulse.operators.positions import EARLIEST, POSITION_KEYS, Consumer
from coursepulse.operators.reuse import (
    COLUMN_BYTES,
    ROW_BYTES,
    fits_broadcast,
    prepare_lookup_for_join,
)
from coursepulse.schema import (
    COMMIT_LOG,
    COMMIT_SCHEMA,
    COURSE_TOPIC,
    EVENT_FIELDS,
    QUARANTINE_SCHEMA,
    RECORD_ID,
)
from coursepulse.session import scheduler_pool, with_defaults
from coursepulse.sinks.tables import AppendTable, MergeTable
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.commits import read_commit_log
from coursepulse.sources.tables import table_path
from coursepulse.sources.topics import StartingOffsets, TopicFolder
from coursepulse.storage import Folder
from coursepulse.streaming.arrivals import ArrivalLog, Span
from coursepulse.streaming.settings import Settings
from coursepulse.streaming.sharing import (
    DecodedBatch,
    SharedBatches,
    read_batch_files,
    decoded_batch,
)

log = logging.getLogger(__name__)


def _max_committed_offsets(commits: DataFrame) -> DataFrame:
    return commits.groupBy(*POSITION_KEYS).agg(
        F.max("next_offset").alias("next_offset"),
        F.max("commit_time").alias("commit_time"),
    )


class InvalidRecordError(ValueError):
    """Raised when a job in strict mode encounters an invalid record."""


class StreamJob(ABC):
    """A streaming query with idempotent micro-batch writes."""

    name: str
    topic: str = COURSE_TOPIC
    default_start: str = EARLIEST
    refresh_seconds: int = 10
    # Default Spark config for the job's query; values set on the session take precedence.
    query_defaults: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.warehouse = Warehouse(spark, settings.output_dir)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``process``."""

    @abstractmethod
    def process(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output."""

    def start(self) -> StreamingQuery:
        """Start the query from its checkpoint, or from its starting offsets if it has none."""
        writer = (
            self.stream()
            .writeStream.queryName(f"{self.name} into {self.warehouse.root}")
            .option("checkpointLocation", self.state_path("checkpoint"))
            .foreachBatch(self.process)
        )
        trigger_seconds = self.settings.refresh_seconds or self.refresh_seconds
        if self.settings.live:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        # A query captures the Spark config and scheduler pool in effect when it starts.
        with with_defaults(self.spark, self.query_defaults), scheduler_pool(
            self.spark, self.name
        ):
            return writer.start()

    def run(self) -> DataFrame:
        """Run until the query terminates, and return the job's output."""
        self.start().awaitTermination()
        return self.result()

    def state_path(self, name: str) -> str:
        return self.warehouse.path(f"state/{self.name}/{name}")

    def records(self, topic: str) -> DataFrame:
        """Read a topic as a stream from the job's configured starting offsets."""
        if self.settings.export_positions:
            self.commits.seed(self.first_commits())
        return self.settings.source.stream(
            self.spark, topic, self.first_position(topic)
        )

    def first_position(self, topic: str) -> StartingOffsets:
        """Return the job's starting offsets for a topic, resolved and saved on the first run."""
        save_starting_offsets([(self, topic)])
        text = self.first_position_notes.read_text(topic)
        return json.loads(
            text, object_hook=lambda offsets: {int(k): v for k, v in offsets.items()}
        )

    @cached_property
    def first_position_notes(self) -> Folder:
        return Folder(self.spark, self.state_path("first_positions"))

    def first_commits(self) -> DataFrame:
        """Return the starting offsets as commit rows; empty for ``earliest`` or ``latest``."""
        start = self.first_position(self.topic)
        offsets_json = json.dumps([] if isinstance(start, str) else list(start.items()))
        pairs = self.spark.range(1, numPartitions=1).select(
            explode(from_json(lit(offsets_json), "array<array<bigint>>")).alias("pair")
        )
        offsets = pairs.selectExpr("pair[0] AS partition_id", "pair[1] AS next_offset")
        explicit_offsets = offsets.filter("next_offset >= 0").withColumn(
            "topic", lit(self.topic)
        )
        return self._as_commits(explicit_offsets)

    @cached_property
    def commits(self) -> MergeTable:
        """The job's committed offsets per partition, written if ``export_positions`` is enabled."""
        path = self.warehouse.path(f"{COMMIT_LOG}/{self.name}")
        return MergeTable(self.spark, path, COMMIT_SCHEMA, _max_committed_offsets)

    def topic_of_row(self) -> Column:
        """Return a column with the source topic of each row in the job's stream."""
        return lit(self.topic)

    def export_positions(self, df: DataFrame, batch_id: int) -> None:
        """Commit offsets for all partitions after a batch is written. Offsets never decrease."""
        if self.settings.export_positions:
            batch_offsets = df.filter("record_offset IS NOT NULL").select(
                self.topic_of_row().alias("topic"),
                "partition_id",
                expr("record_offset + 1 AS next_offset"),
            )
            previous_commits = self.commits.changes(since=batch_id - 1, before=batch_id)
            offsets = batch_offsets.unionByName(
                previous_commits.select(*batch_offsets.columns)
            )
            self.commits.write(self._as_commits(offsets), batch_id)

    def _as_commits(self, offsets: DataFrame) -> DataFrame:
        metadata_columns = {"job_name": lit(self.name), "commit_time": now()}
        return _max_committed_offsets(offsets.withColumns(metadata_columns))


def save_starting_offsets(subscriptions: Iterable[tuple[StreamJob, str]]) -> None:
    """Resolve and save the starting offsets for each job and topic, unless already saved.

    Consecutive jobs with the same settings are resolved in a single query.
    """
    pending = (
        (job, Consumer(job.name, topic, job.settings.start or job.default_start))
        for job, topic in subscriptions
        if not (
            job.first_position_notes.has(topic)
            and job.first_position_notes.read_text(topic)
        )
    )
    for (spark, settings), group in groupby(
        pending, lambda sub: (sub[0].spark, sub[0].settings)
    ):
        jobs, consumers = zip(*group)
        commits = (
            read_commit_log(spark, settings.commit_log) if settings.commit_log else None
        )
        offsets = settings.source.first_position(spark, consumers, commits)
        for job, consumer in zip(jobs, consumers):
            job.first_position_notes.write_text(
                consumer.topic, json.dumps(offsets[consumer])
            )


@dataclass(frozen=True)
class Batch:
    """A decoded micro-batch, with its own arrival time range and that of all earlier batches."""

    id: int
    records: DataFrame
    event_count: int
    arrivals: Span
    earlier_arrivals: Span | None

    @property
    def events(self) -> DataFrame:
        return self.records.filter("accepted")

    @property
    def all_arrivals(self) -> Span:
        return self.arrivals.including(self.earlier_arrivals)

    def touching(self, state: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Filter ``state`` to rows matching ``affected_keys``, derived from this batch's events.

        The join key is a fixed-width hash, so the key count bounds the broadcast size.
        A hash collision only adds all rows of another key.
        """
        key_hash = xxhash64(*affected_keys.columns)
        hashes = affected_keys.select(key_hash.alias("_key_hash")).distinct()
        # With a semi join, Spark would optimise away the distinct and send all duplicates.
        can_broadcast = fits_broadcast(self.event_count * (ROW_BYTES + COLUMN_BYTES))
        lookup = broadcast(hashes) if can_broadcast else prepare_lookup_for_join(hashes)
        return state.join(lookup, key_hash == col("_key_hash")).drop("_key_hash")


class EventJob(StreamJob):
    """Processes records whose ``fields`` are valid and quarantines the rest."""

    fields: Sequence[str] = EVENT_FIELDS
    # The key, value and field columns that ``apply`` reads. The others are set to null in
    # accepted records before the batch is cached.
    reads: Sequence[str] = EVENT_FIELDS
    # Compressing that short-lived cache would take 1.5 times as long as decoding the batch.
    query_defaults = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    _shared: SharedBatches | None = None

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Update the job's tables with one batch."""

    def prepare(self, decoded: DataFrame) -> DataFrame:
        """Add derived columns for ``apply`` before columns outside ``reads`` are set to null."""
        return decoded

    def stream(self) -> DataFrame:
        decoded = decode(
            self.records(self.topic), self.fields, self.settings.source_zone
        )
        quarantine_only_columns = {
            name: expr(f"if(accepted, null, {name})")
            for name in ("record_key", "record_value", *self.fields)
            if name not in self.reads
        }
        flagged = self.prepare(decoded).withColumn(
            "accepted", has_valid_fields(self.fields)
        )
        return flagged.withColumns(quarantine_only_columns)

    def sharing_key(self) -> Hashable | None:
        """Return a key shared by jobs that decode the same files identically, apart from ``reads``.

        Returns None if the job overrides ``stream`` or ``prepare``, has a non-file source, or runs
        live on its own trigger interval.
        """
        settings, cls = self.settings, type(self)
        uses_base_stream = (
            cls.stream is EventJob.stream and cls.prepare is EventJob.prepare
        )
        if (
            settings.live
            or not uses_base_stream
            or not isinstance(settings.source, TopicFolder)
        ):
            return None
        start = self.first_position(self.topic)
        offsets = start if isinstance(start, str) else frozenset(start.items())
        return (
            settings.source,
            self.topic,
            offsets,
            tuple(self.fields),
            settings.source_zone,
        )

    def share_batches(self, shared: SharedBatches, reads: Sequence[str]) -> None:
        """Share decoded batches with jobs that have the same ``sharing_key``.

        ``reads`` is the union of the columns that those jobs read.
        """
        self._shared, self.reads = shared, reads

    def process(self, df: DataFrame, batch_id: int) -> None:
        with self._decoded(df, batch_id) as (df, accepted, rejected, arrivals):
            if rejected:
                self._refuse(
                    build_quarantine_rows(df.filter("NOT accepted"), self.fields),
                    batch_id,
                )
            if arrivals:
                earlier_arrivals = self._arrival_log.before(batch_id)
                self.apply(Batch(batch_id, df, accepted, arrivals, earlier_arrivals))
            self.export_positions(df, batch_id)
        self._arrival_log.note(batch_id, arrivals)
        log.info(
            "%s, batch %d: %d accepted, %d rejected",
            self.name,
            batch_id,
            accepted,
            rejected,
        )

    def rejected(self) -> DataFrame:
        """Return the job's distinct quarantined records."""
        return self._quarantine.read().distinct()

    def earlier_batches(self, span: Span, batch: Batch) -> Iterator[int]:
        """Return the ids of earlier batches whose arrivals may overlap ``span``, oldest first."""
        return self._arrival_log.batches_overlapping(span, before=batch.id)

    def without_redeliveries(
        self,
        df: DataFrame,
        batch: Batch,
        table: AppendTable,
        record_id: Sequence[str] = RECORD_ID,
    ) -> DataFrame:
        """Deduplicate ``df`` and drop records that an earlier batch already wrote to ``table``.

        A redelivery keeps its original arrival time, so only batches in that time range are read.
        """
        if not self.settings.source.redelivers:
            return df
        existing = table.read_batches(self.earlier_batches(batch.arrivals, batch))
        return df.distinct().join(existing, list(record_id), "left_anti")

    def _decoded(
        self, df: DataFrame, batch_id: int
    ) -> AbstractContextManager[DecodedBatch]:
        if self._shared:
            checkpoint = Folder(self.spark, self.state_path("checkpoint"))
            if files := read_batch_files(checkpoint, batch_id):
                return self._shared.use(files, df)
        return decoded_batch(df)

    def _refuse(self, rejections: DataFrame, batch_id: int) -> None:
        if self.settings.strict:
            first = (
                rejections.drop("record_key", "record_value")
                .orderBy(*RECORD_ID)
                .first()
            )
            raise InvalidRecordError(
                f"{self.name} refuses batch {batch_id}: {first.asDict()}"
            )
        self._quarantine.append(rejections, batch_id)

    @cached_property
    def _quarantine(self) -> AppendTable:
        path = self.warehouse.path(f"quarantine/{self.name}")
        return AppendTable(self.spark, path, QUARANTINE_SCHEMA)

    @cached_property
    def _arrival_log(self) -> ArrivalLog:
        return ArrivalLog(Folder(self.spark, self.state_path("arrivals")))


def replay_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Settings:
    """Build settings that replay captured topics from the earliest offsets until caught up."""
    return Settings(
        TopicFolder(data_dir), Warehouse(spark, output_dir).root, start=EARLIEST
    )


def takeover_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Settings:
    """Build settings that resume captured topics from committed offsets and export new offsets."""
    return Settings(
        TopicFolder(data_dir),
        Warehouse(spark, output_dir).root,
        commit_log=table_path(data_dir, "offset_commits"),
        export_positions=True,
    )


def run_until_caught_up(
    job_factory: Callable[..., StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    **job_kwargs: object,
) -> DataFrame:
    """Run a job over captured topics until it has caught up, and return its output."""
    return job_factory(
        spark, replay_settings(spark, data_dir, output_dir), **job_kwargs
    ).run()
