"""Reconcile video events on the course topic with the records delivered to the video topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from coursepulse.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from coursepulse.functions.fields import is_video
from coursepulse.functions.records import digest
from coursepulse.operators.matching import count_matches_within_tolerance
from coursepulse.schema import RECORD_ID, VIDEO_TOPIC
from coursepulse.sinks.tables import AppendTable, KeyedTable
from coursepulse.streaming.job import Batch, EventJob, run_until_caught_up
from coursepulse.streaming.settings import Settings


class VideoDeliveryMatch(EventJob):
    """Counts the matching video topic records for each video event on the course topic.

    Records match if they have the same payload and arrive within the tolerance. Each event is written
    immediately, even if unmatched, and upserted as matches arrive, so the result does not depend on
    the lag between the topics.
    """

    name = "video_delivery_match"
    reads = ("course_id",)

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        tolerance_seconds: int = SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, settings)
        self._tolerance = tolerance_seconds * MICROS_PER_SECOND
        base_schema = "partition_id bigint, record_offset bigint, course_id string"
        self._sightings = AppendTable(
            spark,
            self.state_path("sightings"),
            f"{base_schema}, expected boolean, key binary, time bigint",
        )
        self.table = KeyedTable(
            spark,
            self.warehouse.path(self.name),
            f"{base_schema}, match_count bigint, first_match_time timestamp",
            RECORD_ID,
        )

    def prepare(self, decoded: DataFrame) -> DataFrame:
        join_key = when(is_video(), digest("record_value"))
        return decoded.withColumns({"expected": lit(True), "key": join_key})

    def topic_of_row(self) -> Column:
        return when(col("expected"), self.topic).otherwise(VIDEO_TOPIC)

    def stream(self) -> DataFrame:
        deliveries = (
            self.records(VIDEO_TOPIC)
            .select(*RECORD_ID, "arrival_time", digest("record_value").alias("key"))
            .withColumns({"accepted": lit(True), "expected": lit(False)})
        )
        return super().stream().unionByName(deliveries, allowMissingColumns=True)

    def apply(self, batch: Batch) -> None:
        video_records = batch.events.filter("key IS NOT NULL")
        columns = [
            *RECORD_ID,
            "course_id",
            "expected",
            "key",
            "unix_micros(arrival_time) AS time",
        ]
        deduplicated = self.without_redeliveries(
            video_records.selectExpr(*columns),
            batch,
            self._sightings,
            [*RECORD_ID, "expected"],
        )
        self._sightings.append(deduplicated, batch.id)

        # The batch affects results within the tolerance; recomputing them needs twice that margin.
        affected_span = batch.arrivals.widened(self._tolerance)
        candidates = self._sightings.read_batches([batch.id])
        if earlier_ids := list(
            self.earlier_batches(affected_span.widened(self._tolerance), batch)
        ):
            history = self._sightings.read_batches(earlier_ids)
            candidates = candidates.unionByName(
                batch.touching(history, candidates.select("key"))
            )
        # The extra shuffle lets AQE split a join skewed by a heavily duplicated payload.
        matches = count_matches_within_tolerance(candidates, self._tolerance).hint(
            "rebalance"
        )
        affected_events = candidates.filter(
            col("expected") & col("time").between(*affected_span)
        )
        updates = affected_events.join(matches, ["key", "time"])
        self.table.upsert(
            updates.selectExpr(
                "*", "timestamp_micros(first_match) AS first_match_time"
            ),
            batch.id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


def stream_video_delivery_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance_seconds: int = SECONDS_PER_MINUTE,
) -> DataFrame:
    """Check that each video event on the course topic reaches the video topic within the tolerance."""
    return run_until_caught_up(
        VideoDeliveryMatch,
        spark,
        data_dir,
        output_dir,
        tolerance_seconds=tolerance_seconds,
    )
