"""Definitions of the five rolling metrics, shared by live refreshes, backfills and snapshots."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, least, lit, max_by

from coursepulse.functions.fields import PLAY_EVENTS
from coursepulse.operators import playback
from coursepulse.operators.windows import (
    LAST_HOUR,
    LAST_MINUTE,
    SlidingWindow,
    presence_ranges,
    sum_ranges,
)
from coursepulse.schema import COURSE_TOPIC, REQUIRED_FIELDS, USER_TOPIC, VIDEO_TOPIC


class Measure(ABC):
    """An aggregation over the event fields in ``reads``, with its result in ``column``."""

    column: str
    reads: Sequence[str] = ()

    @abstractmethod
    def summarise(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate events into the summaries that ``total`` consumes."""

    @abstractmethod
    def total(self, summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge any union of summaries into the final value per key."""

    @abstractmethod
    def series(
        self, events: DataFrame, keys: Sequence[str], window: SlidingWindow
    ) -> DataFrame:
        """Compute the measure per key for every ``window_no`` containing an event's ``pane``."""

    def of(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the measure per key over all ``events``."""
        return self.total(self.summarise(events, keys), keys)


class DistinctUsers(Measure):
    """Exact count of distinct users."""

    column = "user_count"
    reads = ("user_id",)

    def summarise(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        return events.select(*keys, "user_id").distinct()

    def total(self, summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
        return summaries.groupBy(*keys).agg(
            count_distinct("user_id").alias(self.column)
        )

    def series(
        self, events: DataFrame, keys: Sequence[str], window: SlidingWindow
    ) -> DataFrame:
        return sum_ranges(
            presence_ranges(events, ["user_id", *keys], window), keys, user_count="1"
        )


class EventCount(Measure):
    """Count of events, including duplicate deliveries."""

    column = "event_count"

    def summarise(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        return events.groupBy(*keys).agg(count("*").alias(self.column))

    def total(self, summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
        return summaries.groupBy(*keys).agg(F.sum(self.column).alias(self.column))

    def series(
        self, events: DataFrame, keys: Sequence[str], window: SlidingWindow
    ) -> DataFrame:
        pane_counts = self.summarise(events, [*keys, "pane"])
        return sum_ranges(window.with_range(pane_counts), keys, event_count=self.column)


@dataclass(frozen=True)
class PlayTime(Measure):
    """Total seconds between each ``play_events`` event and the same viewer's next event."""

    play_events: tuple[str, ...] = PLAY_EVENTS

    column = "play_time"
    reads = REQUIRED_FIELDS[VIDEO_TOPIC]

    @staticmethod
    def _timeline(keys: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*playback.VIEWER_KEYS, *keys]))

    def summarise(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        return playback.to_ticks(
            events, self._timeline(keys), ["record_offset"], self.play_events
        )

    def total(self, summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
        viewer_totals = playback.compute_play_totals(
            summaries, self._timeline(keys), ["record_offset"]
        )
        return viewer_totals.groupBy(*keys).agg(F.sum(self.column).alias(self.column))

    def series(
        self, events: DataFrame, keys: Sequence[str], window: SlidingWindow
    ) -> DataFrame:
        viewer_totals = playback.compute_windowed_play_totals(
            events, window, self.play_events
        )
        return sum_ranges(viewer_totals, keys, play_time=self.column)


DISTINCT_USERS = DistinctUsers()
EVENT_COUNT = EventCount()
PLAY_TIME = PlayTime()


@dataclass(frozen=True)
class Metric:
    """A measure grouped by ``keys`` over sliding windows of a topic.

    Use ``dataclasses.replace`` to override the keys or window.
    """

    name: str
    topic: str
    keys: tuple[str, ...]
    measure: Measure
    window: SlidingWindow

    def series(
        self, events: DataFrame, timestamp_column: str = "arrival_time"
    ) -> DataFrame:
        """Compute the metric for every non-empty window and include the window bounds."""
        window_values = self.measure.series(
            self.window.with_pane(events, timestamp_column), self.keys, self.window
        )
        return window_values.select(
            self.window.start(), self.window.end(), *self.keys, self.measure.column
        )

    def panes(
        self, events: DataFrame, timestamp_column: str = "arrival_time"
    ) -> DataFrame:
        """Pre-aggregate events by key and pane as input for ``latest``."""
        events_with_pane = self.window.with_pane(events, timestamp_column)
        return self.measure.summarise(events_with_pane, [*self.keys, "pane"])

    def latest(self, panes: DataFrame, current_window: int | None = None) -> DataFrame:
        """Return each key's value in its latest non-empty window, up to ``current_window``.

        For an inactive key, that window contains only its last pane. Each pane therefore only
        needs to be aggregated into the latest window that contains it.
        """
        column = self.measure.column
        last_window_no = least(
            col("pane") + (self.window.panes - 1), lit(current_window)
        )
        return (
            self.measure.total(
                panes.withColumn("window_no", last_window_no), [*self.keys, "window_no"]
            )
            .groupBy(*self.keys)
            .agg(
                F.max("window_no").alias("window_no"),
                max_by(column, "window_no").alias(column),
            )
            .select(*self.keys, self.window.end(), column)
        )


ACTIVE_USERS = Metric(
    "active_users", USER_TOPIC, ("partition_id",), DISTINCT_USERS, LAST_MINUTE
)
ACTIVE_USERS_IN_COURSE = Metric(
    "active_users_in_course",
    COURSE_TOPIC,
    ("course_id", "partition_id"),
    DISTINCT_USERS,
    LAST_MINUTE,
)
EVENT_TYPES_COUNT = Metric(
    "event_types_count",
    COURSE_TOPIC,
    ("event_type", "partition_id"),
    EVENT_COUNT,
    LAST_HOUR,
)
EVENT_TYPES_COUNT_IN_COURSE = Metric(
    "event_types_count_in_course",
    COURSE_TOPIC,
    ("course_id", "event_type", "partition_id"),
    EVENT_COUNT,
    LAST_HOUR,
)
COURSE_PLAYED_TIME = Metric(
    "course_played_time",
    VIDEO_TOPIC,
    ("course_id", "partition_id"),
    PLAY_TIME,
    LAST_HOUR,
)
METRICS = (
    ACTIVE_USERS,
    ACTIVE_USERS_IN_COURSE,
    EVENT_TYPES_COUNT,
    EVENT_TYPES_COUNT_IN_COURSE,
    COURSE_PLAYED_TIME,
)
