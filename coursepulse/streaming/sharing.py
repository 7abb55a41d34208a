"""Share decoded micro-batches between streaming jobs that are catching up on the same files.

Each job keeps its own query and checkpoint, which alone determine the contents of its batches. A
job whose batch has a different set of files than the other jobs reads them independently.
"""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Condition
from typing import NamedTuple

from pyspark.sql import DataFrame

from coursepulse.operators.reuse import cached
from coursepulse.storage import Folder
from coursepulse.streaming.arrivals import Span

# A batch's input files as (streaming source index, path) pairs.
BatchFiles = frozenset[tuple[int, str]]

LOG_VERSION = "v1"


class DecodedBatch(NamedTuple):
    """A batch's cached ``rows``, accepted and rejected counts, and arrival time range."""

    rows: DataFrame
    accepted: int
    rejected: int
    arrivals: Span | None


@contextmanager
def decoded_batch(rows: DataFrame) -> Iterator[DecodedBatch]:
    """Materialize and count a batch's rows, keeping them cached until the context exits."""
    with cached(rows):
        accepted, rejected, earliest, latest = rows.selectExpr(
            "count_if(accepted)",
            "count_if(NOT accepted)",
            "unix_micros(min(arrival_time))",
            "unix_micros(max(arrival_time))",
        ).first()
        arrival_span = None if earliest is None else Span(earliest, latest)
        yield DecodedBatch(rows, accepted, rejected, arrival_span)


class SharedBatches:
    """Reference-counted batch cache for jobs that decode the same files into the same rows."""

    def __init__(self) -> None:
        self._lock = Condition()
        self._open: dict[BatchFiles, DecodedBatch] = {}
        self._users: Counter[BatchFiles] = Counter()

    @contextmanager
    def use(self, files: BatchFiles, rows: DataFrame) -> Iterator[DecodedBatch]:
        """Yield the batch for ``files``, computing ``rows`` only if no other job has it cached.

        Exiting blocks until every job using the batch has released it. This keeps the jobs in
        sync, so they also share the next batch and only one batch is cached at a time.
        """
        with ExitStack() as stack:
            with self._lock:
                if files not in self._open:
                    self._open[files] = stack.enter_context(decoded_batch(rows))
                self._users[files] += 1
            stack.callback(self._leave, files)
            yield self._open[files]

    def _leave(self, files: BatchFiles) -> None:
        with self._lock:
            self._users[files] -= 1
            if not self._users[files]:
                del self._open[files], self._users[files]
                self._lock.notify_all()
            self._lock.wait_for(lambda: files not in self._open)


def read_batch_files(checkpoint: Folder, batch_id: int) -> BatchFiles | None:
    """Read a batch's input files from the checkpoint logs, which Spark writes before running it.

    Return None if the log format is not recognized.
    """
    files = set()
    try:
        previous_offsets = (
            _read_log_offsets(checkpoint, batch_id - 1) if batch_id else {}
        )
        for source, end_offset in _read_log_offsets(checkpoint, batch_id).items():
            for offset in range(previous_offsets.get(source, -1) + 1, end_offset + 1):
                name = f"sources/{source}/{offset}"
                entries = _entries(
                    checkpoint, name if checkpoint.has(name) else f"{name}.compact"
                )
                files.update(
                    (source, entry["path"])
                    for entry in entries
                    if entry["batchId"] == offset
                )
    except (KeyError, ValueError):
        return None
    return frozenset(files)


def _read_log_offsets(checkpoint: Folder, batch_id: int) -> dict[int, int]:
    """Return a batch's end log offset for each source that has received files."""
    _, *offsets = _entries(checkpoint, f"offsets/{batch_id}")
    return {
        source: offset["logOffset"] for source, offset in enumerate(offsets) if offset
    }


def _entries(checkpoint: Folder, name: str) -> Iterator[dict | None]:
    version, *lines = checkpoint.read_text(name).splitlines()
    if version != LOG_VERSION:
        raise ValueError(
            f"{checkpoint.child(name)} has the unknown version {version!r}"
        )
    return (None if line == "-" else json.loads(line) for line in lines)
