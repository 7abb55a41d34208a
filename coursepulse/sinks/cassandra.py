"""Cassandra sink. Requires the Spark Cassandra connector on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursepulse.schema import EVENT_TABLE, STORED_EVENT_SCHEMA


@dataclass(frozen=True)
class CassandraKeyspace:
    """A keyspace containing the tables defined in ``cassandra.cql``.

    Every insert is an upsert by primary key, so retries are idempotent.
    """

    host: str
    name: str
    data_source: str = "org.apache.spark.sql.cassandra"

    def upsert(self, table: str, rows: DataFrame) -> None:
        """Upsert ``rows``, renaming ``partition_id`` to ``partition`` to match the table schema."""
        writer = rows.withColumnRenamed("partition_id", "partition").write.mode(
            "append"
        )
        writer.format(self.data_source).options(**self._address(table)).save()

    def read_events(self, spark: SparkSession) -> DataFrame:
        """Read the full event table with the ``stored_events`` schema."""
        reader = spark.read.format(self.data_source).options(
            **self._address(EVENT_TABLE)
        )
        return reader.load().to(StructType.fromDDL(STORED_EVENT_SCHEMA))

    def _address(self, table: str) -> dict[str, str]:
        return {
            "spark.cassandra.connection.host": self.host,
            "keyspace": self.name,
            "table": table,
        }
