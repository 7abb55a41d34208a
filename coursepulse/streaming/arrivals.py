"""Track the range of arrival times covered by each of a job's batches.

The jobs never drop late data, so they cannot use a watermark to bound their work. Instead, this log
identifies the earlier batches that may contain rows in a given time range. For on-time records,
that is only the last few batches.
"""

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

from coursepulse.storage import Folder

# Maximum number of runs of the same length before the oldest two are merged.
RUNS_PER_LENGTH = 8


class Span(NamedTuple):
    """An inclusive range of arrival times, in epoch microseconds."""

    earliest: int
    latest: int

    def including(self, other: "Span | None") -> "Span":
        if other is None:
            return self
        return Span(min(self.earliest, other.earliest), max(self.latest, other.latest))

    def widened(self, margin: int) -> "Span":
        return Span(self.earliest - margin, self.latest + margin)

    def overlaps(self, other: "Span | None") -> bool:
        return (
            bool(other)
            and other.earliest <= self.latest
            and self.earliest <= other.latest
        )


class _BatchRun(NamedTuple):
    """``length`` consecutive batches starting at ``first``, and their span (None if all are empty)."""

    first: int
    length: int
    span: Span | None


def _merge_spans(runs: Iterable[_BatchRun]) -> Span | None:
    spans = [run.span for run in runs if run.span]
    return reduce(Span.including, spans) if spans else None


class ArrivalLog:
    """Stores each batch's arrival span, compacting older batches into progressively longer runs.

    The log is one small JSON document that grows logarithmically with the number of batches. Writes
    alternate between two files so that a retried batch can still read the previous batch's version.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def note(self, batch_id: int, batch_span: Span | None) -> None:
        runs = [*self._runs_before(batch_id), _BatchRun(batch_id, 1, batch_span)]
        end = len(runs) - 1
        while (start := end - RUNS_PER_LENGTH) >= 0 and runs[start].length == runs[
            end
        ].length:
            pair = runs[start : start + 2]
            runs[start : start + 2] = [
                _BatchRun(pair[0].first, 2 * pair[0].length, _merge_spans(pair))
            ]
            end = start
        self._folder.write_text(self._name(batch_id), json.dumps(runs))

    def before(self, batch_id: int) -> Span | None:
        """Return the combined span of all earlier batches, or None if they had no records."""
        return _merge_spans(self._runs_before(batch_id))

    def batches_overlapping(self, span: Span, before: int) -> Iterator[int]:
        """Yield the batch IDs below ``before`` that may have records in ``span``, oldest first."""
        for run in self._runs_before(before):
            if span.overlaps(run.span):
                yield from range(run.first, run.first + run.length)

    @staticmethod
    def _name(batch_id: int) -> str:
        return "odd" if batch_id % 2 else "even"

    def _runs_before(self, batch_id: int) -> list[_BatchRun]:
        entries = (
            json.loads(self._folder.read_text(self._name(batch_id - 1)))
            if batch_id
            else []
        )
        return [
            _BatchRun(first, length, span and Span(*span))
            for first, length, span in entries
        ]
