"""Apply Python functions to columns as Arrow UDFs with a bounded batch size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from coursepulse.session import set_default_conf

BATCH_BYTES = 2 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already set: text uses more memory in Python."""
    set_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def map_batches(
    fn_factory: Callable[[], Callable[..., Iterable]],
    return_type: str,
    *columns: Column,
) -> Column:
    """Apply a function that maps one Arrow array per column to one ``return_type`` value per row.

    Each task creates its function with ``fn_factory``, so it can hold per-task indexes and caches.
    """
    use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or fn_factory()
            yield pa.array(batch_fn(*batch.flatten()), arrow_type)

    return process_batches(
        struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def map_rows(
    fn_factory: Callable[[], Callable], return_type: str, *columns: Column
) -> Column:
    """Like ``map_batches``, but call the function once per row with that row's values."""

    def make_batch_fn() -> Callable[..., Iterable]:
        row_fn = fn_factory()
        return lambda *arrays: map(row_fn, *(array.to_pylist() for array in arrays))

    return map_batches(make_batch_fn, return_type, *columns)
