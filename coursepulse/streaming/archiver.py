"""Streaming job that archives the course topic as text."""

import time
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coursepulse.functions.fields import is_video
from coursepulse.operators import playback
from coursepulse.operators.archive import decode_archived_events
from coursepulse.operators.decode import decode_valid_events
from coursepulse.operators.reuse import cached, checkpoint
from coursepulse.sinks.archive import write_archive_batch
from coursepulse.sources.archive import read_archive_lines, read_archive_text
from coursepulse.storage import Folder
from coursepulse.streaming.job import StreamJob, run_until_caught_up
from coursepulse.streaming.settings import Settings


class RawArchiver(StreamJob):
    """Writes every record, valid or not, to one directory per batch, named by wall-clock time."""

    name = "raw_archive"

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self.archive = Folder(
            spark, settings.archive_dir or self.warehouse.path("archive")
        )
        self.archive.create()
        self._stamps = Folder(spark, self.state_path("stamps"))

    def stream(self) -> DataFrame:
        return self.records(self.topic).drop("arrival_time")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        in_offset_order = self.settings.source.in_offset_order
        with cached(batch_df) if self.settings.export_positions else nullcontext():
            write_archive_batch(
                batch_df, self.archive.path, self._stamp(batch_id), in_offset_order
            )
            self.export_positions(batch_df, batch_id)

    def result(self) -> DataFrame:
        return read_archive_text(self.spark, self.archive.path).drop("partition_id")

    def _stamp(self, batch_id: int) -> int:
        """Return a unique directory timestamp, persisted before the write so that retries reuse it."""
        saved_state = (
            self._stamps.read_text("latest").split()
            if self._stamps.has("latest")
            else []
        )
        if saved_state[:1] == [str(batch_id)]:
            return int(saved_state[1])
        timestamp_ms = time.time_ns() // 1_000_000
        while self.archive.has(f"{timestamp_ms}.txt"):
            timestamp_ms += 1
        self._stamps.write_text("latest", f"{batch_id} {timestamp_ms}")
        return timestamp_ms


def _course_partial_totals(
    events: DataFrame, order_cols: list[str], side: str
) -> DataFrame:
    """Return one side's partial event counts and play times, to be summed by partition and course."""
    events = checkpoint(
        events.select(*playback.VIEWER_KEYS, *order_cols, "event_type", "event_time")
    )
    ticks = playback.to_ticks(
        events.filter(is_video()), playback.VIEWER_KEYS, order_cols
    )
    keys = ["partition_id", "course_id", f"'{side}' AS side"]
    play_totals = playback.compute_play_totals(ticks, playback.VIEWER_KEYS).selectExpr(
        *keys, "0L events", "play_time"
    )
    return events.selectExpr(*keys, "1L AS events", "0L AS play_time").unionByName(
        play_totals
    )


def archive_round_trip(spark: SparkSession, settings: Settings) -> DataFrame:
    """Archive the topic, then reconcile each course's event count and play time with the archive.

    If the source delivers each partition in order, the totals differ only where the text format
    corrupts a record.
    """
    job = RawArchiver(spark, settings)
    job.run()
    topic_events = decode_valid_events(settings.source.snapshot(spark, job.topic))
    archived_events = decode_archived_events(
        read_archive_lines(spark, job.archive.path)
    )
    replayed_events = archived_events.withColumnRenamed("file_no", "partition_id")
    partial_totals = _course_partial_totals(
        topic_events, ["record_offset"], "topic"
    ).unionByName(
        _course_partial_totals(replayed_events, ["batch_ms", "line_no"], "archive")
    )
    agg_exprs = (
        expr(f"sum(if(side = '{side}', {measure}, 0)) AS {side}_{measure}")
        for measure in ("events", "play_time")
        for side in ("topic", "archive")
    )
    return partial_totals.groupBy("partition_id", "course_id").agg(*agg_exprs)


def stream_raw_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the course topic as ``(key,value)`` text, and return the archive's lines."""
    return run_until_caught_up(RawArchiver, spark, data_dir, output_dir)
