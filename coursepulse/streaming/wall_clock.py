"""Processing-time jobs that keep running while their topic is idle.

Spark triggers a batch only when there is input, so these jobs add a heartbeat row to every batch.
The heartbeat is a second source, so their checkpoints are incompatible with those of the base jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from coursepulse.streaming.archiver import RawArchiver
from coursepulse.streaming.serving import MetricJob


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add one row to each batch that is null in every column except the new ``heartbeat``."""
    reader = stream_df.sparkSession.readStream.format("rate-micro-batch")
    rate_df = reader.options(rowsPerBatch=1, numPartitions=1).load()
    return stream_df.unionByName(
        rate_df.selectExpr("true AS heartbeat"), allowMissingColumns=True
    )


class WallClockMetricJob(MetricJob):
    """Counts records by processing time (the batch timestamp), so there is no late data.

    The heartbeat is neither accepted nor rejected, but advances the windows. The batch timestamp is
    checkpointed, so a replayed batch assigns its records to the same windows.
    """

    def stream(self) -> DataFrame:
        return with_heartbeat(super().stream()).withColumn(
            "arrival_time", current_timestamp()
        )


class WallClockArchiver(RawArchiver):
    """Writes a directory on every trigger, even with no records, so a gap indicates downtime."""

    def stream(self) -> DataFrame:
        return with_heartbeat(super().stream())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df.filter("heartbeat IS NULL"), batch_id)
