"""Readers for commit logs, which record the offsets that consumers have processed up to."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, now, try_element_at

from coursepulse.schema import COMMIT_SCHEMA
from coursepulse.sources.topics import KAFKA_TOPIC_NAMES


def read_commit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read offset commits from all Parquet files under ``path``, such as a deployment's own log."""
    return (
        spark.read.schema(COMMIT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_group_offsets(
    spark: SparkSession,
    path: str,
    job_name: str,
    topic_names: Mapping[str, str] = KAFKA_TOPIC_NAMES,
) -> DataFrame:
    """Read a consumer group's offsets as commits for ``job_name``, with the current timestamp.

    The file must contain the ``topic,partition,offset`` lines that ``kafka-consumer-groups`` prints
    with ``--reset-offsets --all-topics --to-current --dry-run --export``. Any other line fails the
    read.
    """
    topic_lookup = create_map(
        *map(lit, chain.from_iterable(zip(topic_names.values(), topic_names)))
    )
    offsets = spark.read.csv(
        path, "topic string, partition bigint, offset bigint", mode="FAILFAST"
    )
    return offsets.select(
        lit(job_name).alias("job_name"),
        coalesce(try_element_at(topic_lookup, "topic"), "topic").alias("topic"),
        col("partition").alias("partition_id"),
        col("offset").alias("next_offset"),
        now().alias("commit_time"),
    )
