"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coursepulse.schema import TABLE_SCHEMAS

START = datetime(2024, 1, 1)
EPOCH = int(START.replace(tzinfo=UTC).timestamp())

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after the start of 2024."""
    return START + timedelta(seconds=seconds)


def make_payload(
    course="c1", user="1", kind="play_video", time=0.0, session="s1", **extra
) -> str:
    """Build a compact JSON payload; ``time`` is a literal string or seconds for ``timestamp_at``."""
    event_time = (
        time
        if isinstance(time, str)
        else timestamp_at(time).isoformat(timespec="milliseconds")
    )
    fields = {
        "course_id": course,
        "user_id": user,
        "session_id": session,
        "event_type": kind,
        "event_time": event_time,
    }
    return json.dumps(fields | extra, separators=(",", ":"), ensure_ascii=False)


def record(
    offset: int, arrival_seconds: float, value: str | None, partition=0, key="k"
) -> tuple:
    return offset, partition, timestamp_at(arrival_seconds), key, value


def _arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(",")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(_arrow_table(schema, rows))


def add_file(
    data_dir: Path, table: str, rows: Iterable[Sequence], age_days: int = 0
) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file.

    The write is atomic, and the modification time is set so streams read it after earlier files.
    """
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    staging_path = table_dir / ".draft"
    pq.write_table(_arrow_table(table, rows), staging_path)
    mtime = EPOCH + part_number - age_days * 86_400
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(table_dir / f"part-{part_number:05d}.parquet")


def add_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Add a file to every table in ``data_dir``; tables missing from ``tables`` get an empty file."""
    for table in TABLE_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


class TaskLoad(NamedTuple):
    """A task's record counts for input (files or caches) and shuffle reads."""

    scanned: int
    shuffled: int


@contextmanager
def task_loads(spark: SparkSession, event_log_dir: Path) -> Iterator[list[TaskLoad]]:
    """Yield a list that is populated on exit with a ``TaskLoad`` for each task run in the block."""
    (log_path,) = event_log_dir.glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    loads = []
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        yield loads
        listener_bus.waitUntilEmpty()
        task_events = [
            json.loads(line) for line in log_file if b'"SparkListenerTaskEnd"' in line
        ]
    for metrics in filter(None, (event.get("Task Metrics") for event in task_events)):
        input_records = metrics["Input Metrics"]["Records Read"]
        loads.append(
            TaskLoad(
                input_records, metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
        )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _as_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalized to naive UTC."""
    table = _as_table(result)
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*column_values)),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual = _as_table(actual)
    expected = _as_table(expected)
    assert actual.column_names == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(got: object, wanted: object) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-9) if both_floats else got == wanted


def assert_close_estimates(
    estimates: Sequence[int], exact_counts: Sequence[int]
) -> None:
    """Assert that 95% of distinct-count estimates are within 5% or 2, and all within 15% or 5."""
    errors = [
        (abs(estimate - exact), exact)
        for estimate, exact in zip(estimates, exact_counts, strict=True)
    ]
    assert min(estimates) >= 1
    assert all(error <= max(0.15 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )
