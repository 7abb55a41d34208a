"""A job's output directory, with one Parquet table per subdirectory."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from coursepulse.storage import shared_folder


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its entire target and adds a ``_SUCCESS`` file on commit."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


class Warehouse:
    """Named tables stored under ``root``, which defaults to a new directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{shared_folder(spark)}/coursepulse-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return it, read back from storage."""
        overwrite_writer(rows).parquet(self.path(name))
        return self._read_like(name, rows)

    def replace_days(self, name: str, rows: DataFrame, date_col: str) -> DataFrame:
        """Overwrite only the date partitions present in ``rows`` and return the full table."""
        writer = overwrite_writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(date_col).parquet(self.path(name))
        return self._read_like(name, rows).select(*rows.columns)

    def _read_like(self, name: str, rows: DataFrame) -> DataFrame:
        return self.spark.read.schema(rows.schema).parquet(self.path(name))
