"""Test the jobs' Kafka reads and Cassandra writes using fake connectors."""

import json
import uuid
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from coursepulse import cli
from coursepulse.operators.metrics import ACTIVE_USERS
from coursepulse.schema import EVENT_FIELDS, EVENT_TABLE
from coursepulse.sinks.cassandra import CassandraKeyspace
from coursepulse.sources.tables import read_stored_events
from coursepulse.sources.topics import KafkaTopics
from coursepulse.streaming.capture import capture
from coursepulse.streaming.deployment import Deployment
from coursepulse.streaming.loader import EventLoader
from coursepulse.streaming.serving import MetricJob
from coursepulse.streaming.settings import Settings
from tests.support import timestamp_at, make_payload, collect_sorted_rows

KAFKA_MESSAGE_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp, timestampType int"
BY_PRODUCER, BY_BROKER = 0, 1


@pytest.fixture(scope="module")
def brokers(spark):
    """Return a fake Kafka source. The fakes are nested so that Spark pickles them by value."""
    value = make_payload("é").encode()
    sent_at = timestamp_at(5).replace(tzinfo=UTC)

    class Brokers(DataSource, SimpleDataSourceStreamReader):
        """Emit one event and one null-value record whose key holds the source options as JSON.

        With the ``producer`` option, both use producer timestamps: now and one day ahead.
        """

        def schema(self):
            return KAFKA_MESSAGE_SCHEMA

        def simpleStreamReader(self, schema):
            return self

        def initialOffset(self):
            return {"sent": False}

        def read(self, start):
            options_json = json.dumps(dict(self.options)).encode()
            timestamps = [(sent_at, BY_BROKER)] * 2
            if "producer" in self.options:
                timestamps = [
                    (datetime.now(UTC) + timedelta(days), BY_PRODUCER)
                    for days in (0, 1)
                ]
            records = [
                (None, value, 3, 0, *timestamps[0]),
                (options_json, None, 3, 1, *timestamps[1]),
            ]
            return iter([] if start["sent"] else records), {"sent": True}

    spark.dataSource.register(Brokers)
    options = {"failOnDataLoss": "false"}
    return KafkaTopics("broker:9092", 500, options=options, data_source="Brokers")


def options_of(job):
    return json.loads(collect_sorted_rows(job.rejected(), "record_key")[0][0])


@pytest.fixture(scope="module")
def deployment(spark, brokers, tmp_path_factory):
    """Run a metric job and the event loader against the fake source and sink."""
    base_dir = tmp_path_factory.mktemp("connectors")
    sent_at = timestamp_at(5).replace(tzinfo=UTC)

    class Keyspace(DataSource, DataSourceReader, DataSourceWriter):
        """Serve one existing event and write rows as JSON, using the host as the base directory."""

        def schema(self):
            return (
                "user_id int, course_id string, uuid string, event_time timestamp,"
                " event_type string, session_id string"
            )

        def reader(self, schema):
            return self

        def read(self, partition):
            yield 7, "c1", "old", sent_at, self.options["table"], None

        def writer(self, schema, overwrite):
            assert not overwrite
            return self

        def write(self, rows):
            option_keys = ("spark.cassandra.connection.host", "keyspace", "table")
            table_dir = Path(*(self.options[key] for key in option_keys))
            table_dir.mkdir(parents=True, exist_ok=True)
            for row in rows:
                (table_dir / uuid.uuid4().hex).write_text(
                    json.dumps(row.asDict(), default=str)
                )
            return WriterCommitMessage()

    spark.dataSource.register(Keyspace)
    settings = Settings(
        brokers,
        str(base_dir / "output"),
        cassandra=CassandraKeyspace(str(base_dir), "metrics", data_source="Keyspace"),
    )
    jobs = [MetricJob(spark, settings, ACTIVE_USERS), EventLoader(spark, settings)]
    Deployment(jobs).run()
    return base_dir / "metrics", jobs


def test_each_job_sets_its_topic_and_starting_offsets(deployment):
    _, jobs = deployment
    metric_options, loader_options = map(options_of, jobs)
    assert (metric_options["subscribe"], metric_options["startingoffsets"]) == (
        "events_by_user_id",
        "latest",
    )
    assert loader_options == metric_options | {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events_by_user_id_course_id",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "500",
        "failondataloss": "false",
    }


def test_producer_clock_skew_does_not_shift_windows(spark, brokers, tmp_path):
    settings = Settings(replace(brokers, options={"producer": "true"}), str(tmp_path))
    metric_df = MetricJob(spark, settings, ACTIVE_USERS).run()
    (row,) = metric_df.selectExpr("window_end - now() AS ahead", "user_count").collect()
    assert (
        timedelta(minutes=-10) < row.ahead <= timedelta(seconds=10)
        and row.user_count == 1
    )


def test_imported_consumer_group_offsets_are_passed_to_connector(
    spark, brokers, tmp_path, monkeypatch
):
    offsets_csv = tmp_path / "group.csv"
    commit_log = str(tmp_path / "log")
    topic = "events_by_user_id_course_id"
    offsets_csv.write_text(
        f"\n{topic},3,0\n{topic},0,5000000000\n{topic},2,7\nanother_topic,9,1\n"
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["import-offsets", "event_table", str(offsets_csv), "--commit-log", commit_log]
    )
    settings = Settings(
        brokers, str(tmp_path / "output"), commit_log=commit_log, export_positions=True
    )
    loader = EventLoader(spark, settings)
    loader.run()
    assert json.loads(options_of(loader)["startingoffsets"]) == {
        topic: {"0": 5_000_000_000, "1": -2, "2": 7, "3": 0}
    }
    committed_offsets = collect_sorted_rows(
        loader.commits.read(), "partition_id", "next_offset"
    )
    assert committed_offsets == [(0, 5_000_000_000), (2, 7), (3, 2)]
    assert (
        MetricJob(spark, settings, ACTIVE_USERS).first_position("user_topic")
        == "latest"
    )


def test_rows_are_written_with_cassandra_column_names(deployment):
    keyspace_dir, _ = deployment
    (metric_row,), (event_row,) = (
        [json.loads(file.read_text()) for file in (keyspace_dir / table).iterdir()]
        for table in (ACTIVE_USERS.name, EVENT_TABLE)
    )
    assert metric_row == {"tof": 1, "partition": 3, "user_count": 1}
    assert list(event_row) == ["uuid", *EVENT_FIELDS] and event_row["course_id"] == "é"


def test_capture_reads_event_table_from_cassandra(spark, deployment, tmp_path):
    _, (job, _) = deployment
    capture(spark, job.settings, str(tmp_path), ["stored_events"])
    events_df = read_stored_events(spark, str(tmp_path))
    assert collect_sorted_rows(events_df) == [
        ("old", "c1", 7, None, EVENT_TABLE, timestamp_at(5))
    ]
