"""Base class for jobs that maintain sliding windows over arrival time."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from coursepulse.functions.clock import MICROS_PER_SECOND
from coursepulse.operators.windows import SlidingWindow
from coursepulse.sinks.tables import MergeTable
from coursepulse.streaming.arrivals import Span
from coursepulse.streaming.job import Batch, EventJob


class PaneJob(EventJob):
    """Stores summaries (partial aggregates) per ``pane`` and refreshes changed windows each batch.

    For on-time records, a refresh reads one window's summaries, however long the job has run.
    """

    window: SlidingWindow
    _panes: MergeTable | None = None

    @property
    def refresh_seconds(self) -> int:
        return self.window.slide

    @abstractmethod
    def summarise(self, events: DataFrame, batch: Batch) -> DataFrame:
        """Aggregate a batch's events, which have a ``pane`` column, into the summaries to store."""

    @abstractmethod
    def compact(self, summaries: DataFrame) -> DataFrame:
        """Compact summaries from multiple batches without affecting later refreshes."""

    @abstractmethod
    def refresh(self, summaries: DataFrame, windows: range, batch: Batch) -> None:
        """Write the results for ``windows``; ``summaries`` also covers the preceding window."""

    def changed_windows(self, batch: Batch) -> range:
        """Return the windows that the batch advances into, plus those affected by its late rows."""
        pane_at = self.window.pane_at
        earlier = batch.earlier_arrivals or batch.arrivals
        first_window = min(
            pane_at(batch.arrivals.earliest), pane_at(earlier.latest) + 1
        )
        last_window = (
            pane_at(max(batch.arrivals.latest, earlier.earliest)) + self.window.panes
        )
        return range(first_window, min(last_window, self.current_window(batch)) + 1)

    def current_window(self, batch: Batch) -> int:
        """Return the first window ending after all records seen so far, including rejected ones."""
        return self.window.pane_at(batch.all_arrivals.latest)

    def apply(self, batch: Batch) -> None:
        summaries = self.summarise(self.window.with_pane(batch.events), batch)
        if self._panes is None:
            path = self.state_path("panes")
            self._panes = MergeTable(
                self.spark, path, summaries.schema, self.compact, ["pane"]
            )
        if batch.event_count:
            self._panes.write(summaries, batch.id)

        if not (windows := self.changed_windows(batch)):
            return
        panes = range(windows.start - self.window.panes, windows.stop)
        slide_us = self.window.slide * MICROS_PER_SECOND
        batch_ids = self.earlier_batches(
            Span(panes.start * slide_us, panes.stop * slide_us), batch
        )
        pane_changes = self._panes.changes(since=next(batch_ids, batch.id))
        self.refresh(
            pane_changes.filter(f"pane BETWEEN {panes[0]} AND {panes[-1]}"),
            windows,
            batch,
        )
