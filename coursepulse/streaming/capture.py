"""Snapshot a live deployment into a data directory for the batch jobs to read."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from coursepulse.schema import COMMIT_LOG, EVENT_FIELDS, TOPICS
from coursepulse.sources.archive import read_archive_lines
from coursepulse.sources.tables import table_path
from coursepulse.streaming.archiver import RawArchiver
from coursepulse.streaming.deployment import core_jobs
from coursepulse.streaming.loader import EventLoader
from coursepulse.streaming.settings import Settings

CAPTURED_TABLES = (*TOPICS, "stored_events", "archive_lines", COMMIT_LOG)


def capture(
    spark: SparkSession,
    settings: Settings,
    data_dir: str,
    tables: Iterable[str] = CAPTURED_TABLES,
) -> None:
    """Copy the topics, event table, archive and committed offsets into ``data_dir``.

    The event table is read from Cassandra if the deployment publishes there, since it may include
    rows written by earlier loaders. Fails rather than overwriting an existing table in ``data_dir``.
    """

    def read_stored_events() -> DataFrame:
        if settings.cassandra:
            return settings.cassandra.read_events(spark)
        return EventLoader(spark, settings).result().select("uuid", *EVENT_FIELDS)

    def read_commit_logs() -> DataFrame:
        commit_logs = (
            factory(spark, settings).commits.read() for factory in core_jobs().values()
        )
        return reduce(DataFrame.unionByName, commit_logs)

    readers = {
        COMMIT_LOG: read_commit_logs,
        **{topic: partial(settings.source.snapshot, spark, topic) for topic in TOPICS},
        "stored_events": read_stored_events,
        "archive_lines": partial(
            read_archive_lines, spark, RawArchiver(spark, settings).archive.path
        ),
    }
    for table in tables:
        readers[table]().write.parquet(table_path(data_dir, table))
