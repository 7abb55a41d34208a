"""Resolve each job's starting offset for every partition of its topic."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from coursepulse.operators.metrics import METRICS
from coursepulse.schema import COURSE_TOPIC

EARLIEST = "earliest"
LATEST = "latest"
POSITION_KEYS = ["job_name", "topic", "partition_id"]


class Consumer(NamedTuple):
    """A job, its topic, and the offset reset policy to use when it has no valid commit."""

    job_name: str
    topic: str
    fallback: str


# Metrics report current activity and may skip a backlog; the event table and archive must not.
CONSUMERS = (
    *(Consumer(metric.name, metric.topic, LATEST) for metric in METRICS),
    Consumer("event_table", COURSE_TOPIC, EARLIEST),
    Consumer("raw_archive", COURSE_TOPIC, EARLIEST),
)


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer and partition, breaking ties by highest offset."""
    latest = expr("max(struct(commit_time, next_offset)) AS latest")
    latest_commits = commits.groupBy(*POSITION_KEYS).agg(latest)
    return latest_commits.select(
        *POSITION_KEYS, "latest.next_offset", "latest.commit_time"
    )


def resolve_start_offsets(
    records: DataFrame, consumers: Iterable[Consumer], commits: DataFrame | None = None
) -> DataFrame:
    """Return ``start_offset`` and its ``origin`` for each consumer and partition in ``records``.

    The latest commit is used if it is within the partition's offset range or one past its end.
    ``records`` must have a ``topic`` column.
    """
    consumer_structs = array(*(struct(*map(lit, consumer)) for consumer in consumers))
    partitions = (
        records.groupBy("topic", "partition_id")
        .agg(
            expr("min(record_offset) AS lowest"),
            expr("max(record_offset) + 1 AS beyond"),
        )
        .select("*", inline(consumer_structs).alias("job_name", "reads", "fallback"))
        .filter("reads = topic")
    )
    if commits is None:
        with_commits = partitions.selectExpr("*", "bigint(null) AS next_offset")
    else:
        with_commits = partitions.join(
            get_latest_commits(commits), POSITION_KEYS, "left"
        )
    return with_commits.selectExpr(
        "*",
        "if(next_offset BETWEEN lowest AND beyond, 'committed', fallback) AS origin",
    ).selectExpr(
        *POSITION_KEYS,
        f"CASE origin WHEN '{EARLIEST}' THEN lowest WHEN '{LATEST}' THEN beyond"
        " ELSE next_offset END AS start_offset",
        "origin",
    )
