"""Settings shared by the streaming jobs."""

from dataclasses import dataclass

from coursepulse.operators.positions import EARLIEST, LATEST
from coursepulse.sinks.cassandra import CassandraKeyspace
from coursepulse.sources.topics import TopicSource


@dataclass(frozen=True)
class Settings:
    """Source and sink configuration for a streaming job.

    Attributes:
        source: The source to read topics from.
        output_dir: Shared directory for tables, quarantine, state and checkpoints. A job restarted
            with the same directory resumes from its checkpoint.
        start: Starting offsets for the first run, ``earliest`` or ``latest``. By default the
            rolling metrics skip the backlog and all other jobs read it.
        commit_log: Path to a table of committed offsets. If it has a usable commit for a job, the
            first run starts there instead, taking over from another consumer.
        export_positions: Write the jobs' committed offsets to ``offset_commits`` in ``output_dir``.
        live: Keep running on the job's trigger interval instead of stopping once caught up.
        refresh_seconds: Overrides each job's trigger interval.
        strict: Fail the batch on an invalid record instead of quarantining the record.
        source_zone: The time zone of client timestamps.
        random_ids: Give loaded events random row ids instead of ones derived from their records.
            Retrying a failed batch then leaves duplicate rows in Cassandra.
        archive_dir: Directory of the text archive. Defaults to ``archive`` in ``output_dir``.
        cassandra: A keyspace to which the serving tables and the event table are also published.
    """

    source: TopicSource
    output_dir: str
    start: str | None = None
    commit_log: str | None = None
    export_positions: bool = False
    live: bool = False
    refresh_seconds: int | None = None
    strict: bool = False
    source_zone: str = "UTC"
    random_ids: bool = False
    archive_dir: str | None = None
    cassandra: CassandraKeyspace | None = None

    def __post_init__(self) -> None:
        if self.start not in (None, EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r} or {LATEST!r}, not {self.start!r}"
            )
