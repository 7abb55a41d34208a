"""Test the command-line interface."""

import signal
from pathlib import Path

import pytest

from coursepulse import cli
from coursepulse.catalog import get_batch_jobs, get_streaming_jobs
from coursepulse.plans.archive import archive_backfill_events, archive_restore
from coursepulse.plans.consumers import resume_positions
from coursepulse.schema import COURSE_TOPIC
from coursepulse.sinks.cassandra import CassandraKeyspace
from coursepulse.sources.tables import read_table
from coursepulse.sources.topics import KafkaTopics
from coursepulse.streaming.archiver import RawArchiver
from coursepulse.streaming.settings import Settings
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def parse_stream_settings(*args):
    return cli.build_stream_settings(cli.build_parser().parse_args(["stream", *args]))


def test_cli_args_override_env_vars_which_override_defaults(monkeypatch):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "broker:9092")
    monkeypatch.setenv("CASSANDRA_HOST", "database")
    monkeypatch.setenv("COURSEPULSE_OUTPUT_DIR", "from-environment")
    monkeypatch.setenv("COURSEPULSE_REFRESH_SECONDS", "5")
    monkeypatch.setenv("COURSEPULSE_STRICT", "true")
    assert parse_stream_settings() == Settings(
        KafkaTopics("broker:9092"),
        "from-environment",
        export_positions=True,
        live=True,
        refresh_seconds=5,
        strict=True,
        cassandra=CassandraKeyspace("database", "coursepulse"),
    )
    settings = parse_stream_settings("--output-dir", "given", "--no-strict", "--once")
    assert (settings.output_dir, settings.strict, settings.live) == (
        "given",
        False,
        False,
    )


def test_stream_starts_only_the_named_job_and_show_prints_its_table(
    odd_dir, tmp_path, capsys
):
    dir_args = ["--data-dir", odd_dir, "--output-dir", str(tmp_path)]
    cli.main(["stream", "active_users", "--once", "--start", "earliest", *dir_args])
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {"active_users", "offset_commits", "quarantine", "state"}
    cli.main(["show", "active_users", *dir_args])
    assert f"|1  |{2**32}" in capsys.readouterr().out
    cli.main(["show", *dir_args])
    overview = capsys.readouterr().out.replace(" ", "")
    assert "|active_users|4|" in overview and "|raw_archive|0|NULL|0|" in overview
    assert overview.count("|active_users|2024-10-27") == 4


def test_sigterm_shuts_down_gracefully_after_current_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_process = RawArchiver.process

    def signal_and_process(job, batch_df, batch_id):
        signal.raise_signal(signal.SIGTERM)
        original_process(job, batch_df, batch_id)

    monkeypatch.setattr(RawArchiver, "process", signal_and_process)
    cli.main(
        ["stream", "raw_archive", "--data-dir", odd_dir, "--output-dir", str(tmp_path)]
    )
    assert (tmp_path / "state/raw_archive/checkpoint/commits/0").exists()
    assert not spark.streams.active


def test_batch_jobs_run_on_captured_streaming_outputs(spark, odd_dir, tmp_path):
    dir_args = ["--data-dir", odd_dir, "--output-dir", str(tmp_path / "live")]
    capture_dir = str(tmp_path / "captured")
    cli.main(["stream", "event_table", "raw_archive", "--once", *dir_args])
    cli.main(["capture", capture_dir, *dir_args])
    records_df = read_table(spark, capture_dir, COURSE_TOPIC)
    assert_same_rows(records_df, read_table(spark, odd_dir, COURSE_TOPIC))
    assert (
        archive_restore(spark, capture_dir).filter("intact").count()
        == records_df.count()
    )
    assert collect_sorted_rows(archive_backfill_events(spark, capture_dir)) == []
    positions_df = resume_positions(spark, capture_dir).filter(
        "job_name IN ('event_table', 'raw_archive')"
    )
    assert set(collect_sorted_rows(positions_df, "origin", "pending_records")) == {
        ("committed", 0)
    }


def test_run_passes_parameters_and_writes_the_result(spark, odd_dir, tmp_path):
    dir_args = ["--data-dir", odd_dir, "--output-dir", str(tmp_path)]
    cli.main(
        ["run", "top_courses_by_window", "places=1", "window=[86400,86400]", *dir_args]
    )
    result_df = spark.read.parquet(str(tmp_path / "top_courses_by_window"))
    assert collect_sorted_rows(result_df, "place") == [(1,)]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    job_names = [
        *get_streaming_jobs(),
        *(name for name in get_batch_jobs() if not name.startswith("stream_")),
    ]
    assert [name for name in job_names if f"| `{name}` |" not in readme] == []


def test_list_prints_job_descriptions(capsys):
    cli.main(["list"])
    assert "  offset_gaps: The runs of offsets" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["run nothing", "run offset_gaps nothing=1", "stream nothing"]
)
def test_unknown_name_is_a_usage_error(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([*command.split(), "--data-dir", "in", "--output-dir", "out"])
    assert "unknown name 'nothing'" in capsys.readouterr().err
