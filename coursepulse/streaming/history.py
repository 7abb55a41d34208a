"""An append-only history of each course's activity, for charts and downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from coursepulse.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from coursepulse.operators.metrics import EVENT_COUNT
from coursepulse.operators.windows import (
    LAST_MINUTE,
    SlidingWindow,
    presence_ranges,
    sum_ranges,
)
from coursepulse.schema import LEARNER_KEY
from coursepulse.sinks.tables import AppendTable
from coursepulse.streaming.arrivals import Span
from coursepulse.streaming.course_signals import CourseSeriesJob
from coursepulse.streaming.job import Batch, run_until_caught_up
from coursepulse.streaming.settings import Settings

LEARNER_PANE_KEY = (*LEARNER_KEY, "pane")


class ClosedWindowHistory(CourseSeriesJob):
    """Appends per-course user and event counts to ``history`` when each window closes.

    A window closes in the first batch with a record that arrived at least ``delay_seconds`` after
    the window's end. Late events in subsequent batches go to the ``late`` table, once per closed
    window they missed. ``result`` returns the history corrected for those events, independent of
    batch boundaries.
    """

    name = "closed_window_history"
    schema = (
        "window_end timestamp, course_id string, user_count bigint, event_count bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        window: SlidingWindow = LAST_MINUTE,
        delay_seconds: int = 2 * SECONDS_PER_MINUTE,
    ):
        super().__init__(spark, settings)
        self.window = window
        self.delay_seconds = delay_seconds
        self.history = AppendTable(spark, self.warehouse.path(self.name), self.schema)
        self.late = AppendTable(
            spark,
            self.warehouse.path("late_for_history"),
            "window_end timestamp, course_id string, user_id bigint, partition_id bigint,"
            " record_offset bigint, arrival_time timestamp",
        )

    def table_path(self) -> str:
        return self.state_path("corrected")

    def summarise(self, events: DataFrame, batch: Batch) -> DataFrame:
        return EVENT_COUNT.summarise(events, LEARNER_PANE_KEY)

    def compact(self, summaries: DataFrame) -> DataFrame:
        return EVENT_COUNT.total(summaries, LEARNER_PANE_KEY)

    def changed_windows(self, batch: Batch) -> range:
        """Return newly closed windows, plus closed ones from the batch's earliest record onward."""
        first = self.window.pane_at(batch.arrivals.earliest)
        return range(
            min(first, self._open_before(batch)), self._first_open(batch.all_arrivals)
        )

    def refresh(self, summaries: DataFrame, windows: range, batch: Batch) -> None:
        columns = ["course_id", "first_window", "last_window"]
        user_ranges = presence_ranges(summaries, LEARNER_KEY, self.window)
        ranges = user_ranges.selectExpr(
            *columns, "1L AS users", "0L AS events"
        ).unionByName(
            self.window.with_range(summaries).selectExpr(
                *columns, "0L users", "event_count events"
            )
        )
        counts = sum_ranges(
            ranges, ["course_id"], user_count="users", event_count="events"
        )
        self.revise(
            windows[0] + 1,
            windows[-1] + 1,
            counts.select("*", self.window.end()),
            batch,
        )

        first_open = self._open_before(batch)
        filter_newly_closed = self.between(first_open + 1, windows[-1] + 1)
        self.history.append(
            filter_newly_closed(self.table.written_in(batch.id)), batch.id
        )
        if windows[0] < first_open:
            missed = expr(
                f"sequence(pane, least(pane + {self.window.panes}, {first_open}) - 1)"
            )
            late_events = self.window.with_pane(batch.events).filter(
                col("pane") < first_open
            )
            late_by_window = late_events.withColumn("window_no", explode(missed))
            self.late.append(late_by_window.select("*", self.window.end()), batch.id)

    def _first_open(self, arrivals: Span) -> int:
        return self.window.pane_at(
            arrivals.latest - self.delay_seconds * MICROS_PER_SECOND
        )

    def _open_before(self, batch: Batch) -> int:
        """Return the first window that was open at the start of the batch."""
        if batch.earlier_arrivals:
            return self._first_open(batch.earlier_arrivals)
        return self.window.pane_at(batch.arrivals.earliest)


def stream_closed_window_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: SlidingWindow = LAST_MINUTE,
    delay_seconds: int = 2 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Append per-course user and event counts to a history table as each sliding window closes."""
    return run_until_caught_up(
        ClosedWindowHistory,
        spark,
        data_dir,
        output_dir,
        window=window,
        delay_seconds=delay_seconds,
    )
