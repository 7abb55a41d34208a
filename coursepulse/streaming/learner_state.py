"""Streaming state per learner: latest events, cumulative play time and visits.

These tables accept arbitrarily late events. Each batch rewrites only the rows of the learners it
affects. State is sorted by event hour and user, so a batch reads only the data pages near its own
hours and users.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from coursepulse.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    period_number,
)
from coursepulse.functions.pruning import compute_covering_ranges, overlaps_ranges
from coursepulse.operators import playback, visits
from coursepulse.operators.reuse import cached
from coursepulse.schema import (
    LEARNER_KEY,
    RECORD_ID,
    REQUIRED_FIELDS,
    USER_TOPIC,
    VIDEO_TOPIC,
)
from coursepulse.sinks.tables import KeyedTable, MergeTable, Transform
from coursepulse.sources.tables import read_stored_events
from coursepulse.streaming.job import Batch, EventJob, run_until_caught_up
from coursepulse.streaming.settings import Settings


def _user_state_filter(df: DataFrame) -> Column:
    """Build a predicate for pruning state that matches at least the users in ``df``."""
    return overlaps_ranges(
        "user_id", "user_id", compute_covering_ranges(df, col("user_id"))
    )


def _hour_spans(df: DataFrame, hour: Column, batch: Batch) -> list[tuple[int, int]]:
    """Return ranges in seconds covering each row's ``hour``, tightest near the batch's arrival."""
    hours = compute_covering_ranges(
        df, hour, origin=batch.arrivals.latest // (SECONDS_PER_HOUR * MICROS_PER_SECOND)
    )
    return [
        (first * SECONDS_PER_HOUR, (last + 1) * SECONDS_PER_HOUR)
        for first, last in hours
    ]


class LearnerStateMerge(EventJob):
    """Maintains each learner's event count and first and latest event, seeded from ``history``."""

    name = "learner_state"
    reads = (*LEARNER_KEY, "event_type", "event_time")

    def __init__(
        self, spark: SparkSession, settings: Settings, history: DataFrame | None = None
    ):
        super().__init__(spark, settings)
        self._history = history
        self.table = MergeTable(
            spark,
            self.warehouse.path(self.name),
            "course_id string, user_id bigint, event_count bigint, first_event_time timestamp,"
            " last_event_time timestamp, last_event_type string",
            self._merge,
        )

    def stream(self) -> DataFrame:
        if self._history is not None:
            self.table.seed(
                self._states(self._history.dropna(subset=["event_type", "event_time"]))
            )
        return super().stream()

    def apply(self, batch: Batch) -> None:
        self.table.write(self._states(batch.events), batch.id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _states(self, events: DataFrame) -> DataFrame:
        return self._merge(
            events.selectExpr(
                *LEARNER_KEY,
                "1L AS event_count",
                "event_time AS first_event_time",
                "event_time AS last_event_time",
                "event_type AS last_event_type",
            )
        )

    @staticmethod
    def _merge(states: DataFrame) -> DataFrame:
        return (
            states.groupBy(*LEARNER_KEY)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.min("first_event_time").alias("first_event_time"),
                F.max(struct("last_event_time", "last_event_type")).alias("latest"),
            )
            .select(*LEARNER_KEY, "event_count", "first_event_time", "latest.*")
        )


class ViewerPlayTotals(EventJob):
    """Maintains each viewer's total play time and playback state across batches.

    In-order events update the viewer's total incrementally. Ticks are retained so that a late event
    can split an existing gap: each batch recomputes the event-time blocks it affects, and a viewer
    with a late event has their total rebuilt by merging their intervals, one per block.
    """

    name = "viewer_play_totals"
    topic = VIDEO_TOPIC
    fields = REQUIRED_FIELDS[VIDEO_TOPIC]

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        key_ddl = "course_id string, user_id bigint"
        state_ddl = "play_time bigint, last_second bigint, playing boolean"
        self._ticks = MergeTable(
            spark,
            self.state_path("ticks"),
            f"{key_ddl}, event_second bigint, partition_id bigint, record_offset bigint,"
            " playing boolean",
            lambda ticks: playback.last_per_second(ticks, LEARNER_KEY, RECORD_ID),
            sort_by=[floor_div("event_second", SECONDS_PER_HOUR), "user_id"],
        )
        self._stretches = KeyedTable(
            spark,
            self.state_path("stretches"),
            f"{key_ddl}, block bigint, first_second bigint, {state_ddl}",
            [*LEARNER_KEY, "block"],
            sort_by=["user_id"],
        )
        path = self.warehouse.path(self.name)
        self.table = KeyedTable(
            spark, path, f"{key_ddl}, {state_ddl}", LEARNER_KEY, sort_by=["user_id"]
        )

    def apply(self, batch: Batch) -> None:
        self._ticks.write(
            playback.to_ticks(batch.events, LEARNER_KEY, RECORD_ID), batch.id
        )
        new_ticks = playback.with_block(self._ticks.changes(since=batch.id))
        if batch.earlier_arrivals is None:
            self._stretches.upsert(
                playback.merge_block_intervals(new_ticks, LEARNER_KEY), batch.id
            )
            self.table.upsert(
                playback.merge_intervals(self._stretches.read(), LEARNER_KEY), batch.id
            )
        else:
            user_filter = _user_state_filter(new_ticks)
            self._redo_blocks(new_ticks, user_filter, batch)
            self._extend_totals(new_ticks, user_filter, batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _redo_blocks(
        self, new_ticks: DataFrame, user_filter: Column, batch: Batch
    ) -> None:
        spans = _hour_spans(new_ticks, col("block"), batch)

        def filter_affected_blocks(df: DataFrame) -> DataFrame:
            pruned = df.filter(
                user_filter & overlaps_ranges("event_second", "event_second", spans)
            )
            return batch.touching(
                playback.with_block(pruned), new_ticks.select(*LEARNER_KEY, "block")
            )

        ticks = self._ticks.read(select=filter_affected_blocks)
        self._stretches.upsert(
            playback.merge_block_intervals(ticks, LEARNER_KEY), batch.id
        )

    def _extend_totals(
        self, new_ticks: DataFrame, user_filter: Column, batch: Batch
    ) -> None:
        def filter_viewers(df: DataFrame, predicate: Column) -> Transform:
            return lambda state: batch.touching(
                state.filter(predicate), df.select(*LEARNER_KEY)
            )

        old_totals = self.table.read(
            before=batch.id, select=filter_viewers(new_ticks, user_filter)
        )
        partials = playback.compute_play_totals(new_ticks, LEARNER_KEY).unionByName(
            old_totals.selectExpr(
                "*", "last_second AS first_second", "last_second AS old_end"
            ),
            allowMissingColumns=True,
        )
        window = f"OVER (PARTITION BY {', '.join(LEARNER_KEY)})"
        is_late = f"min(if(old_end IS NULL, first_second, null)) {window} <= max(old_end) {window}"
        with cached(
            partials.selectExpr("*", f"coalesce({is_late}, false) AS is_late")
        ) as flagged:
            late = flagged.filter("is_late").select(*LEARNER_KEY)
            intervals = self._stretches.read(
                select=filter_viewers(late, _user_state_filter(late))
            )
            timelines = flagged.filter("NOT is_late").unionByName(
                intervals.join(late, list(LEARNER_KEY), "left_semi"),
                allowMissingColumns=True,
            )
            self.table.upsert(
                playback.merge_intervals(timelines, LEARNER_KEY), batch.id
            )


class UserVisits(EventJob):
    """Sessionises each user's events into visits that end after ``gap_seconds`` of inactivity.

    Spark's session windows would need a watermark, which drops late events. Here a late event can
    extend a visit or merge two, and the superseded rows are deleted.
    """

    name = "user_visits"
    topic = USER_TOPIC
    reads = (*LEARNER_KEY, "event_time")

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        gap_seconds: int = 30 * SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, settings)
        self._gap_ms = gap_seconds * 1000
        self._parts = KeyedTable(
            spark,
            self.state_path("parts"),
            visits.PARTIAL_VISIT_SCHEMA,
            [*LEARNER_KEY, "first_ms"],
            sort_by=[floor_div("last_ms", SECONDS_PER_HOUR * 1000), "user_id"],
        )
        self.table = KeyedTable(
            spark,
            self.warehouse.path(self.name),
            "user_id bigint, visit_start timestamp, visit_end timestamp,"
            " event_count bigint, course_count bigint",
            ["user_id", "visit_start"],
        )

    def apply(self, batch: Batch) -> None:
        def filter_merge_candidates(partial_visits: DataFrame) -> DataFrame:
            spans = _hour_spans(
                batch.events, period_number("event_time", SECONDS_PER_HOUR), batch
            )
            padded_spans = [
                (start * 1000 - self._gap_ms, end * 1000 + self._gap_ms)
                for start, end in spans
            ]
            predicate = _user_state_filter(batch.events) & overlaps_ranges(
                "first_ms", "last_ms", padded_spans
            )
            return batch.touching(
                partial_visits.filter(predicate), batch.events.select("user_id")
            )

        with cached(
            self._parts.read(before=batch.id, select=filter_merge_candidates)
        ) as old:
            combined = visits.build_partial_visits(
                batch.events, self._gap_ms
            ).unionByName(old)
            with cached(visits.merge_partial_visits(combined, self._gap_ms)) as new:
                self.table.revise(
                    visits.aggregate_visits(old), visits.aggregate_visits(new), batch.id
                )
                self._parts.revise(old, new, batch.id)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_learner_state_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each learner's first and latest event across the event table and the course topic."""
    history = read_stored_events(spark, data_dir)
    return run_until_caught_up(
        LearnerStateMerge, spark, data_dir, output_dir, history=history
    )


def stream_viewer_play_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each viewer's cumulative play time, so that none is lost at window boundaries."""
    return run_until_caught_up(ViewerPlayTotals, spark, data_dir, output_dir)


def stream_user_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_seconds: int = 30 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Sessionise each user's events into visits, ignoring client-supplied session ids."""
    return run_until_caught_up(
        UserVisits, spark, data_dir, output_dir, gap_seconds=gap_seconds
    )
