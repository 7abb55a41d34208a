"""Text archive sink: one ``<epoch milliseconds>.txt`` directory of ``(key,value)`` lines per batch.

Each topic partition has a ``partition_id=<n>`` subdirectory. Read in part-number order, its files
contain the partition's records in offset order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from coursepulse.functions.records import format_archive_line
from coursepulse.schema import RECORD_ID
from coursepulse.sinks.warehouse import overwrite_writer


def write_archive_batch(
    records: DataFrame, archive_dir: str, batch_ms: int, in_offset_order: bool = False
) -> None:
    """Archive raw records without parsing or escaping. A hot partition is split across files.

    Set ``in_offset_order`` to skip the shuffle when the input is already ordered by offset across
    tasks, as it is when read from Kafka.
    """
    if not in_offset_order:
        records_with_id = records.withColumn("copy", monotonically_increasing_id())
        records = records_with_id.repartitionByRange(*RECORD_ID, "copy")
    lines = records.sortWithinPartitions(*RECORD_ID).select(
        "partition_id", format_archive_line()
    )
    writer = overwrite_writer(lines).partitionBy("partition_id").option("lineSep", "\n")
    writer.text(f"{archive_dir}/{batch_ms}.txt")
