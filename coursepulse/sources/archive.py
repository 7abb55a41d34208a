"""Readers for the text archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from coursepulse.operators.ordering import BlockedOrdering

_PATH_COLUMN = "file_path"
_SPLIT_KEY = [_PATH_COLUMN, "file_block_start"]
_BATCH_RELATIVE_PATH = f"substring_index({_PATH_COLUMN}, '.txt/', -1)"
_BATCH_PATH_PREFIX = (
    f"substring_index(substring_index({_PATH_COLUMN}, '.txt/', -2), '.txt/', 1)"
)
_BATCH_MS = f"bigint(substring_index({_BATCH_PATH_PREFIX}, '/', -1)) AS batch_ms"
_PARTITION = rf"bigint(regexp_extract({_BATCH_RELATIVE_PATH}, r'^(?:partition_id=|part-)(-?\d+)'))"
_FILE_NAME = f"substring_index({_PATH_COLUMN}, '/', -1)"
_TASK_ID = rf"int(regexp_extract({_FILE_NAME}, r'^part-(\d+)'))"
_SPLIT_SORT_KEY = f"struct({_TASK_ID}, {_FILE_NAME}, file_block_start, first_read, {_PATH_COLUMN}) AS block"


def _read_text_with_metadata(spark: SparkSession, archive_dir: str) -> DataFrame:
    lines = spark.read.option("recursiveFileLookup", "true").text(archive_dir)
    return lines.select("value", "_metadata.*")


def read_archive_text(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read every archive line with its batch timestamp and topic partition.

    LF, CR and CRLF are all treated as line separators.
    """
    columns = _BATCH_MS, f"{_PARTITION} AS partition_id", "value AS line_text"
    return _read_text_with_metadata(spark, archive_dir).selectExpr(*columns)


def read_archive_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive as the ``archive_lines`` table, the input to the archive jobs.

    ``file_no`` is the topic partition, whose files within a batch are treated as a single file. If
    the archive has no partition directories, it is the part number in the file name. Large files
    are read in multiple input splits, and line numbers continue from one split to the next.
    """
    lines = (
        _read_text_with_metadata(spark, archive_dir)
        .selectExpr(
            *_SPLIT_KEY,
            "monotonically_increasing_id() AS read_order",
            "value AS line_text",
        )
        .repartition(*_SPLIT_KEY)
    )
    # Both sides of the join need the same columns, so Spark can reuse one scan and its shuffle.
    splits = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            F.min("read_order").alias("first_read"),
            count("line_text").alias("line_count"),
        )
        .selectExpr(
            _BATCH_MS, f"{_PARTITION} AS file_no", _SPLIT_SORT_KEY, "line_count"
        )
        .repartition("batch_ms", "file_no", "block")
    )
    split_ordering = BlockedOrdering(["batch_ms", "file_no"], ["block"])
    running_counts = split_ordering.with_running(
        splits, "last_line", F.sum, col("line_count")
    )
    # Each task has only a few splits, so use a shuffle hash join to avoid sorting the lines.
    joined = lines.join(
        running_counts.select("*", "block.*").hint("shuffle_hash"), _SPLIT_KEY
    )
    line_no_expr = "last_line - line_count + (read_order - first_read) + 1 AS line_no"
    return joined.selectExpr("batch_ms", "file_no", line_no_expr, "line_text")
