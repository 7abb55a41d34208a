"""Caching, checkpointing and broadcast helpers for reusing a DataFrame without recomputing it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from coursepulse.session import set_default_conf
from coursepulse.storage import shared_folder

BROADCAST_BYTE_LIMIT = 32 * 2**20
# Hash table overhead per row, excluding variable-length data: the entry plus one word per column.
ROW_BYTES, COLUMN_BYTES = 32, 8


def add_optimizer_barrier(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent Catalyst from inlining the expressions for ``columns`` into downstream operators.

    Catalyst would otherwise duplicate an expensive parse in each predicate, or replan it for each
    branch that reads it. A single-row generator prevents that, while filters on the other columns
    are still pushed down to the scan.
    """
    other_cols = [name for name in frame.columns if name not in columns]
    return frame.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context; lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def estimate_size_in_bytes(frame: DataFrame) -> int:
    """Estimate the in-memory size of ``frame`` as the build side of a hash join."""
    row_size = lit(ROW_BYTES + COLUMN_BYTES * len(frame.columns))
    for field in frame.schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            row_size += coalesce(octet_length(frame[field.name].cast("string")), lit(0))
    return frame.agg(F.sum(row_size)).first()[0] or 0


def fits_broadcast(byte_count: int) -> bool:
    """Return whether ``byte_count`` is within the broadcast size limit."""
    return byte_count <= BROADCAST_BYTE_LIMIT


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``frame`` is within the limit.

    A larger DataFrame is shuffled. Since the other side may have a hot key, skew join optimisation
    is then forced even at the cost of an extra shuffle, unless the session already sets that option.
    """
    if fits_broadcast(estimate_size_in_bytes(frame)):
        return broadcast(frame)
    set_default_conf(
        frame.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
    )
    return frame


def prepare_lookup_for_join(frame: DataFrame) -> DataFrame:
    """Prepare a narrow aggregate for a join with a DataFrame that may have a hot key.

    The aggregate is checkpointed, and broadcast if it is small. Otherwise the checkpoint lets AQE
    split the skewed partition, which it cannot do when a join side comes directly from an aggregation.
    """
    return broadcast_if_small(checkpoint(frame))
