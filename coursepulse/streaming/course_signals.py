"""Per-course streaming metrics: active user changes and estimates, spikes and event-time counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_union_agg, lit, timestamp_seconds

from coursepulse.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    period_start,
)
from coursepulse.operators.metrics import DISTINCT_USERS, EVENT_COUNT
from coursepulse.operators.sketches import estimate_users, user_sketch
from coursepulse.operators.windows import (
    LAST_HOUR,
    LAST_MINUTE,
    merge_panes,
    presence_ranges,
    sum_ranges,
)
from coursepulse.schema import EVENT_SCHEMA, LEARNER_KEY
from coursepulse.sinks.tables import AppendTable, KeyedTable, MergeTable, Transform
from coursepulse.streaming.job import Batch, EventJob, run_until_caught_up
from coursepulse.streaming.panes import PaneJob
from coursepulse.streaming.settings import Settings

COURSE_PANE_KEY = ("course_id", "pane")


class CourseSeriesJob(PaneJob):
    """Maintains a table keyed by course and time, in which late data can update or retract rows."""

    reads = LEARNER_KEY
    schema: str
    time_column: str = "window_end"

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self.table = KeyedTable(
            spark,
            self.table_path(),
            self.schema,
            keys=["course_id", self.time_column],
            sort_by=[self.time_column],
        )

    def table_path(self) -> str:
        return self.warehouse.path(self.name)

    def between(self, first_slide: int, last_slide: int) -> Transform:
        """Return a filter for an inclusive time range, given in slide intervals since the epoch."""
        bounds = (
            lit(slide_no * self.window.slide) for slide_no in (first_slide, last_slide)
        )
        in_range = col(self.time_column).between(*map(timestamp_seconds, bounds))
        return lambda df: df.filter(in_range)

    def revise(
        self, first_slide: int, last_slide: int, df: DataFrame, batch: Batch
    ) -> None:
        """Update the table to match ``df`` within the time range, writing only the changes."""
        range_filter = self.between(first_slide, last_slide)
        self.table.revise(
            self.table.read(before=batch.id, select=range_filter),
            range_filter(df),
            batch.id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ActiveUserChanges(CourseSeriesJob):
    """Emits a row whenever a course's active user count differs from the previous window's."""

    name = "active_user_changes"
    window = LAST_MINUTE
    schema = "course_id string, window_end timestamp, user_count bigint, previous_count bigint"

    def summarise(self, events: DataFrame, batch: Batch) -> DataFrame:
        return DISTINCT_USERS.summarise(events, COURSE_PANE_KEY)

    def compact(self, summaries: DataFrame) -> DataFrame:
        return summaries.distinct()

    def refresh(self, summaries: DataFrame, windows: range, batch: Batch) -> None:
        # Duplicate each presence range, shifted by one window, to compute previous_count.
        ranges = presence_ranges(summaries, LEARNER_KEY, self.window).selectExpr(
            "course_id",
            "stack(2, first_window, last_window, 0, first_window + 1, last_window + 1, 1)"
            " AS (first_window, last_window, delayed)",
        )
        changes = (
            sum_ranges(
                ranges,
                ["course_id"],
                user_count="1 - delayed",
                previous_count="delayed",
            )
            .filter("user_count != previous_count")
            .select("*", self.window.end())
        )
        self.revise(windows[0] + 1, windows[-1] + 1, changes, batch)


class ApproxActiveUsers(CourseSeriesJob):
    """Estimates each course's distinct users over a sliding hour from per-minute HLL sketches."""

    name = "approx_active_users"
    window = LAST_HOUR
    schema = "window_end timestamp, course_id string, approx_users bigint"

    def summarise(self, events: DataFrame, batch: Batch) -> DataFrame:
        return events.groupBy(*COURSE_PANE_KEY).agg(user_sketch().alias("users"))

    def compact(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*COURSE_PANE_KEY).agg(
            hll_union_agg("users").alias("users")
        )

    def refresh(self, summaries: DataFrame, windows: range, batch: Batch) -> None:
        estimates = (
            merge_panes(summaries, ["course_id"], "users", hll_union_agg, self.window)
            .filter(f"window_no BETWEEN {windows[0]} AND {windows[-1]}")
            .select(
                self.window.end(),
                "course_id",
                estimate_users("users").alias("approx_users"),
            )
        )
        self.table.upsert(estimates, batch.id)


class SpikeAlerts(CourseSeriesJob):
    """Alerts on minutes with at least ``floor`` events and over ``factor`` times the prior hour's rate.

    Alerts are suppressed until a full hour of baseline data is available. Each alert is appended to
    ``alerts`` once, when its minute closes or when late data triggers it afterwards. ``result``
    returns the current alerts, including the open minute and all corrections.
    """

    name = "course_spike_alerts"
    window = LAST_HOUR
    schema = "course_id string, minute_start timestamp, event_count bigint, hour_count bigint"
    time_column = "minute_start"

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        floor: int = 10,
        factor: float = 3,
    ):
        super().__init__(spark, settings)
        self.floor = floor
        self.factor = factor
        self.alerts = AppendTable(spark, self.warehouse.path(self.name), self.schema)
        self._raised = MergeTable(
            spark,
            self.state_path("raised"),
            self.schema,
            lambda df: df,
            [self.time_column],
        )

    def table_path(self) -> str:
        return self.state_path("standing")

    def summarise(self, events: DataFrame, batch: Batch) -> DataFrame:
        return EVENT_COUNT.summarise(events, COURSE_PANE_KEY)

    def compact(self, summaries: DataFrame) -> DataFrame:
        return EVENT_COUNT.total(summaries, COURSE_PANE_KEY)

    def refresh(self, summaries: DataFrame, windows: range, batch: Batch) -> None:
        # Events count towards their own minute and towards the baseline for the following hour.
        ranges = summaries.selectExpr(
            "course_id",
            f"stack(2, pane, pane, event_count, 0L, pane + 1, pane + {self.window.panes}, 0L,"
            " event_count) AS (first_window, last_window, own, past)",
        )
        warmup_end = (
            batch.all_arrivals.earliest + self.window.length * MICROS_PER_SECOND
        )
        alerts = (
            sum_ranges(ranges, ["course_id"], event_count="own", hour_count="past")
            .selectExpr(
                "*",
                f"timestamp_seconds(window_no * {self.window.slide}) AS minute_start",
            )
            .filter(f"minute_start >= timestamp_micros({warmup_end})")
            .filter(col("event_count") >= self.floor)
            .filter(
                col("event_count") * self.window.panes > col("hour_count") * self.factor
            )
        )
        self.revise(windows[0], windows[-1], alerts, batch)
        # Include the minute before the affected range, since this batch may have just closed it.
        closed_filter = self.between(windows[0] - 1, self.current_window(batch) - 1)
        emitted_alerts = self._raised.read(before=batch.id, select=closed_filter)
        new_alerts = self.table.read(select=closed_filter).join(
            emitted_alerts, ["course_id", "minute_start"], "anti"
        )
        self.alerts.append(new_alerts, batch.id)
        self._raised.write(self.alerts.read_batches([batch.id]), batch.id)


class EventTimeCounts(EventJob):
    """Counts each course's events in one-minute event-time windows.

    A row is too late if it arrives ``lateness_seconds`` or more after its window ends. Lateness is
    evaluated per row rather than against a watermark, so results do not depend on batch boundaries.
    Such rows are counted separately and written to the ``too_late_events`` table.
    """

    name = "event_time_counts"

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        lateness_seconds: int = 10 * SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, settings)
        self.lateness_seconds = lateness_seconds
        self.counts = MergeTable(
            spark,
            self.warehouse.path(self.name),
            "window_end timestamp, course_id string, event_count bigint, too_late_count bigint",
            self._add_up,
        )
        self.too_late = AppendTable(
            spark,
            self.warehouse.path("too_late_events"),
            f"partition_id bigint, record_offset bigint, arrival_time timestamp, {EVENT_SCHEMA}",
        )

    def apply(self, batch: Batch) -> None:
        deadline = f"window_end + INTERVAL {self.lateness_seconds:d} SECONDS"
        events = batch.events.withColumn(
            "window_end",
            period_start("event_time + INTERVAL 1 MINUTE", SECONDS_PER_MINUTE),
        ).selectExpr(
            "*",
            f"bigint(arrival_time < {deadline}) AS event_count",
            f"bigint(arrival_time >= {deadline}) AS too_late_count",
        )
        self.too_late.append(events.filter("too_late_count = 1"), batch.id)
        self.counts.write(self._add_up(events), batch.id)

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_end", "course_id").agg(
            *(F.sum(name).alias(name) for name in ("event_count", "too_late_count"))
        )


def stream_active_user_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a change feed of each course's active user count, which drops to zero after inactivity."""
    return run_until_caught_up(ActiveUserChanges, spark, data_dir, output_dir)


def stream_approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each course's distinct users over a sliding hour without storing user IDs."""
    return run_until_caught_up(ApproxActiveUsers, spark, data_dir, output_dir)


def stream_course_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    floor: int = 10,
    factor: float = 3,
) -> DataFrame:
    """Raise an alert when a course's events per minute far exceed its rate in the previous hour."""
    return run_until_caught_up(
        SpikeAlerts, spark, data_dir, output_dir, floor=floor, factor=factor
    )


def stream_event_time_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_seconds: int = 10 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Count each course's events per event-time minute, tracking late events separately."""
    return run_until_caught_up(
        EventTimeCounts, spark, data_dir, output_dir, lateness_seconds=lateness_seconds
    )
