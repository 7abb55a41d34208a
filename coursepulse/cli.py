"""The command line: start live jobs, look at their tables, or run a job once over a data folder.

An option that is not given is taken from the environment variable that its help names.
"""

import argparse
import inspect
import json
import logging
import os
import signal
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any, TypeVar

from coursepulse.catalog import get_batch_jobs, get_streaming_jobs
from coursepulse.operators.positions import EARLIEST, LATEST
from coursepulse.operators.windows import SlidingWindow
from coursepulse.session import build_session
from coursepulse.sinks.cassandra import CassandraKeyspace
from coursepulse.sinks.tables import find_superseded_folders
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.commits import read_group_offsets
from coursepulse.sources.topics import KafkaTopics, TopicFolder
from coursepulse.streaming.capture import CAPTURED_TABLES, capture
from coursepulse.streaming.deployment import Deployment, core_jobs
from coursepulse.streaming.settings import Settings

Item = TypeVar("Item")


class UsageError(ValueError):
    """Raised when the arguments refer to an unknown job or parameter."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected subcommand."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coursepulse").setLevel(logging.INFO)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands, with defaults from the current environment."""
    parser = argparse.ArgumentParser(prog="coursepulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", list_jobs)

    stream_cmd = add_command("stream", start_streams)
    stream_cmd.add_argument(
        "jobs", nargs="*", metavar="job", help="default: the seven core jobs"
    )
    _add_stream_options(stream_cmd)

    show_cmd = add_command("show", show_table)
    show_cmd.add_argument(
        "job", nargs="?", help="default: an overview of the seven core jobs"
    )
    show_cmd.add_argument("--rows", type=int, default=20, help="how many rows to print")
    _add_stream_options(show_cmd)

    capture_cmd = add_command("capture", capture_tables)
    capture_cmd.add_argument("target", help="the data folder to fill")
    capture_cmd.add_argument(
        "--tables", nargs="+", choices=CAPTURED_TABLES, default=CAPTURED_TABLES
    )
    _add_stream_options(capture_cmd)

    import_cmd = add_command("import-offsets", import_offsets)
    import_cmd.add_argument("job", help="the live job that takes over from the group")
    import_cmd.add_argument(
        "export", help="the group's lines of topic,partition,offset"
    )
    _add_option(
        import_cmd, "commit-log", "table to which the offsets are added", required=True
    )

    leftovers_cmd = add_command("leftovers", list_leftovers)
    _add_option(
        leftovers_cmd, "output-dir", "the live jobs' output folder", required=True
    )

    run_cmd = add_command("run", run_job)
    run_cmd.add_argument("job")
    run_cmd.add_argument(
        "parameters", nargs="*", metavar="name=value", help="JSON or plain text"
    )
    run_cmd.add_argument("--rows", type=int, default=20, help="how many rows to print")
    _add_option(run_cmd, "data-dir", "folder of the input tables", required=True)
    _add_option(run_cmd, "output-dir", "folder for the job's tables", required=True)
    return parser


def list_jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    print("Live jobs, for the commands stream and show:")
    for name in get_streaming_jobs():
        print(f"  {name}")
    print("Jobs on a data folder, for the command run:")
    for name, job in get_batch_jobs().items():
        print(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")


def start_streams(options: argparse.Namespace) -> None:
    """Start live jobs, each from the position that it saved in the output folder."""
    registry = get_streaming_jobs(options.wall_clock)
    factories = [
        _get_by_name(name, registry)
        for name in dict.fromkeys(options.jobs or core_jobs())
    ]
    spark = build_session()
    settings = build_stream_settings(options)
    with _graceful_shutdown() as stop_event:
        Deployment([factory(spark, settings) for factory in factories]).run(
            stop_event.is_set
        )


def show_table(options: argparse.Namespace) -> None:
    """Print what a live job has written so far."""
    spark = build_session()
    settings = build_stream_settings(options)
    if options.job:
        df = _get_by_name(options.job, get_streaming_jobs())(spark, settings).result()
    else:
        deployment = Deployment([job(spark, settings) for job in core_jobs().values()])
        deployment.report().show(truncate=False)
        df = deployment.serving_rows().orderBy("window_end", "value", ascending=False)
    df.show(options.rows, truncate=False)


def capture_tables(options: argparse.Namespace) -> None:
    """Copy a deployment's topics, event table, archive and positions into a data folder."""
    capture(
        build_session(), build_stream_settings(options), options.target, options.tables
    )


def import_offsets(options: argparse.Namespace) -> None:
    """Add a Kafka consumer group's exported offsets to a commit log, for a job to start from."""
    _get_by_name(options.job, get_streaming_jobs())
    commits_df = read_group_offsets(build_session(), options.export, options.job)
    commits_df.write.mode("append").parquet(options.commit_log)


def list_leftovers(options: argparse.Namespace) -> None:
    """Print the folders that earlier runs left and compaction has replaced; they may be deleted."""
    for path in find_superseded_folders(build_session(), options.output_dir):
        print(path)


def run_job(options: argparse.Namespace) -> None:
    """Run a job once over a data folder, write its result and print the first rows."""
    job = _get_by_name(options.job, get_batch_jobs())
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    kwargs = {}
    for assignment in options.parameters:
        name, _, raw_value = assignment.partition("=")
        kwargs[name] = _parse_value(raw_value, _get_by_name(name, job_params))
    spark = build_session()
    if "output_dir" in job_params:
        result_df = job(
            spark, options.data_dir, **kwargs | {"output_dir": options.output_dir}
        )
    else:
        df = job(spark, options.data_dir, **kwargs)
        result_df = Warehouse(spark, options.output_dir).replace(options.job, df)
    result_df.show(options.rows, truncate=False)


def build_stream_settings(options: argparse.Namespace) -> Settings:
    """Build the streaming job settings from the parsed CLI options."""
    if options.data_dir:
        source = TopicFolder(options.data_dir, options.batch_limit)
    else:
        source = KafkaTopics(
            options.kafka, options.batch_limit, options=options.kafka_options
        )
    host = options.cassandra_host
    return Settings(
        source,
        options.output_dir,
        start=options.start,
        commit_log=options.commit_log,
        export_positions=options.export_positions,
        live=not options.once,
        refresh_seconds=options.refresh_seconds,
        strict=options.strict,
        source_zone=options.source_zone,
        random_ids=options.random_ids,
        archive_dir=options.archive_dir,
        cassandra=CassandraKeyspace(host, options.keyspace) if host else None,
    )


@contextmanager
def _graceful_shutdown() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so in-flight batches can finish."""
    stop_event = threading.Event()
    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handler = signal.signal(signum, lambda *_: stop_event.set())
            stack.callback(signal.signal, signum, previous_handler)
        yield stop_event


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_option(
        parser, "output-dir", "shared folder for tables and positions", required=True
    )
    _add_option(
        parser, "kafka", "brokers", "KAFKA_BOOTSTRAP_SERVERS", default="localhost:9092"
    )
    _add_option(
        parser,
        "kafka-options",
        "connector options as JSON",
        type=json.loads,
        default={},
    )
    _add_option(
        parser, "data-dir", "read the topics from this folder instead of from Kafka"
    )
    _add_option(
        parser, "batch-limit", "most Kafka records or files per batch", type=int
    )
    _add_option(parser, "start", "position of a first run", choices=(EARLIEST, LATEST))
    _add_option(
        parser, "commit-log", "table of offsets at which a first run takes over"
    )
    _add_option(parser, "refresh-seconds", "overrides each job's schedule", type=int)
    _add_option(
        parser, "source-zone", "time zone of the clients' clocks", default="UTC"
    )
    _add_option(parser, "archive-dir", "folder of the text archive")
    _add_option(
        parser, "cassandra-host", "also publish the tables there", "CASSANDRA_HOST"
    )
    _add_option(parser, "keyspace", "Cassandra keyspace", default="coursepulse")
    _add_switch(
        parser,
        "export-positions",
        "keep a commit log for the next takeover",
        default=True,
    )
    _add_switch(parser, "once", "stop when the backlog has been read")
    _add_switch(
        parser, "strict", "fail on an invalid record instead of quarantining it"
    )
    _add_switch(
        parser, "wall-clock", "keep refreshing on the job's own clock while topics idle"
    )
    _add_switch(parser, "random-ids", "give loaded events random row ids")


def _env_var_name(option: str) -> str:
    return f"COURSEPULSE_{option.upper().replace('-', '_')}"


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    help_text: str,
    env_var: str = "",
    **kwargs: Any,
) -> None:
    env_var = env_var or _env_var_name(name)
    if os.environ.get(env_var):
        kwargs |= {"default": os.environ[env_var], "required": False}
    parser.add_argument(f"--{name}", help=f"{help_text} [{env_var}]", **kwargs)


def _add_switch(
    parser: argparse.ArgumentParser, name: str, help_text: str, default: bool = False
) -> None:
    parser.add_argument(
        f"--{name}",
        action=argparse.BooleanOptionalAction,
        default=os.environ.get(_env_var_name(name), str(default)).lower()
        in ("1", "true", "yes"),
        help=f"{help_text} [{_env_var_name(name)}]",
    )


def _get_by_name(name: str, known: Mapping[str, Item]) -> Item:
    if name not in known:
        raise UsageError(
            f"unknown name {name!r}; choose from: {', '.join(known) or 'none'}"
        )
    return known[name]


def _parse_value(text: str, parameter: inspect.Parameter) -> object:
    """JSON if the text is JSON, else the text. A window is given as ``[length, slide]``."""
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return text
    return SlidingWindow(*value) if parameter.annotation is SlidingWindow else value
