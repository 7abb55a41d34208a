"""Batch readers for a data directory, where each table is a ``<name>.parquet`` file or directory."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coursepulse.operators.decode import decode_valid_events
from coursepulse.schema import REQUIRED_FIELDS, TABLE_SCHEMAS, TOPICS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_topics(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, str], DataFrame] = lambda df, topic: df,
) -> DataFrame:
    """Apply ``transform(df, topic)`` to all three topics and union them with a ``topic`` column."""
    topic_dfs = (
        transform(read_table(spark, data_dir, topic), topic).withColumn(
            "topic", lit(topic)
        )
        for topic in TOPICS
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def read_topic_events(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read and decode a topic, keeping only events that have all of its required fields."""
    return decode_valid_events(
        read_table(spark, data_dir, topic), REQUIRED_FIELDS[topic]
    )


def read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event table."""
    return read_table(spark, data_dir, "stored_events")


def read_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored events with a non-null ``event_time``."""
    return read_stored_events(spark, data_dir).filter("event_time IS NOT NULL")


def read_events_between(
    spark: SparkSession, data_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Read stored events in ``[start, end)``. The filter is pushed down to the scan."""
    event_time = col("event_time")
    return read_stored_events(spark, data_dir).filter(
        (event_time >= start) & (event_time < end)
    )
