"""Tests for incrementally written tables and for rerunning jobs against existing output."""

import random
import shutil
from datetime import date

import pytest

from coursepulse.plans.backfill import backfill_active_users, serving_table_upsert
from coursepulse.plans.event_table import (
    daily_course_metrics,
    event_table_clustering,
    event_table_dedup,
)
from coursepulse.plans.ingest import strict_batch_load
from coursepulse.schema import COURSE_TOPIC, EVENT_TABLE, USER_TOPIC
from coursepulse.sinks import tables
from coursepulse.sinks.tables import AppendTable, KeyedTable, find_superseded_folders
from coursepulse.sources.tables import read_stored_events
from tests.support import (
    add_file,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_payload,
    record,
    collect_sorted_rows,
)

SCHEMA = "key string, value bigint"


def test_retried_append_overwrites_same_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, row in [(0, ("a", 1)), (1, ("a", 2)), (1, ("a", 3))]:
        table.append(make_df(spark, SCHEMA, [row]), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 3)]


def test_upserts_survive_retries_restarts_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    rng, expected = random.Random(4), {}
    for batch_id in [0, 1, 2, 3, 3, *range(4, 16)]:
        if batch_id <= 3:
            table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        updates = {
            key: batch_id for key in random.Random(batch_id).sample("abcdefgh", 2)
        }
        table.upsert(make_df(spark, SCHEMA, updates.items()), batch_id)
        expected |= updates
        if rng.random() < 0.3:
            assert dict(collect_sorted_rows(table.read())) == expected
    assert (
        dict(
            collect_sorted_rows(
                KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).read()
            )
        )
        == expected
    )
    assert len(list(tmp_path.iterdir())) < 16


def test_deleting_superseded_folders_after_restarts_keeps_data_and_bounds_folder_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table_dir = tmp_path / "state" / "job" / "table"
    for batch_id in range(12):
        table = KeyedTable(spark, str(table_dir), SCHEMA, ["key"])
        table.upsert(make_df(spark, SCHEMA, [(str(batch_id % 10), batch_id)]), batch_id)
    rows_before = collect_sorted_rows(table.read())
    for path in list(find_superseded_folders(spark, str(tmp_path))):
        shutil.rmtree(path)
    assert collect_sorted_rows(table.read()) == rows_before and len(rows_before) == 10
    assert len(list(table_dir.iterdir())) <= 5


def test_appended_batches_are_partitioned_by_batch_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_GROUP", 2)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.seed(make_df(spark, SCHEMA, [("seed", -1)]))
    for value in range(3):
        table.append(make_df(spark, SCHEMA, [("row", value)]), table.next_batch_id())
    written_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "value", "batch_id", "batch_group"
    )
    assert written_rows == [(-1, -1, -1), (0, 0, 0), (1, 1, 0), (2, 2, 1)]


def test_revise_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_df(spark, SCHEMA, [("same", 1), ("changed", 1), ("gone", 1)]), 0)
    new_rows = [("added", 2), ("changed", None), ("same", 1)]
    table.revise(table.read(before=1), make_df(spark, SCHEMA, new_rows), 1)
    assert collect_sorted_rows(table.read()) == new_rows
    assert collect_sorted_rows(table.written_in(1)) == new_rows[:2]


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in (0, 1):
        table.upsert(make_df(spark, SCHEMA, [("a", batch_id)]), batch_id)
    (tmp_path / "batches_1_1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 0)]


def test_repeated_or_stale_refresh_leaves_serving_table_unchanged(spark, tmp_path):
    prior_counts = [("c1", "play_video", 0, 9), ("x", "", 0, None)]
    for folder, second, copies in [("newer", 4000, 2), ("older", 10, 5)]:
        add_file(
            tmp_path / folder,
            COURSE_TOPIC,
            [record(0, second, make_payload())] * copies,
        )
        add_file(tmp_path / folder, "prior_type_counts", prior_counts)
    for folder in ("newer", "newer", "older"):
        serving_df = serving_table_upsert(
            spark, str(tmp_path / folder), str(tmp_path / "output")
        )
        assert collect_sorted_rows(serving_df) == [
            ("c1", "play_video", 0, 2, timestamp_at(7200), "updated"),
            ("x", "", 0, None, None, "kept"),
        ]


def test_backfill_overwrites_previous_series(spark, tmp_path):
    for folder, second in [("first", 1000), ("second", 0)]:
        add_file(tmp_path / folder, USER_TOPIC, [record(0, second, make_payload())])
        series_df = backfill_active_users(
            spark, str(tmp_path / folder), str(tmp_path / "output")
        )
    assert collect_sorted_rows(series_df) == [
        (timestamp_at(end - 60), timestamp_at(end), 1) for end in range(10, 70, 10)
    ]


def test_daily_rerun_overwrites_only_requested_day(spark, tmp_path):
    for run_id, days in enumerate([None, ["2024-01-02"]]):
        events = [
            (f"{run_id}{day}", "c1", 1, "s1", "", timestamp_at(86400 * day))
            for day in (0, 1)
        ]
        add_file(tmp_path, "stored_events", events)
        metrics_df = daily_course_metrics(
            spark, str(tmp_path), str(tmp_path / "output"), days
        )
    assert collect_sorted_rows(metrics_df, "event_day", "event_count", "new_users") == [
        (date(2024, 1, 1), 1, 1),
        (date(2024, 1, 2), 2, 0),
    ]


def test_deduplication_is_idempotent(spark, odd_dir, tmp_path):
    deduped_rows = collect_sorted_rows(event_table_dedup(spark, odd_dir).drop("copies"))
    add_file(tmp_path, "stored_events", deduped_rows)
    assert collect_sorted_rows(event_table_dedup(spark, str(tmp_path))) == [
        (*row, 1) for row in deduped_rows
    ]


def test_invalid_record_fails_only_its_own_batch(spark, tmp_path):
    payload = make_payload()
    records = [
        record(0, 0, payload),
        record(1, 9.9, None),
        record(2, 10, payload),
        record(0, 0, payload, 1),
    ]
    add_file(tmp_path, COURSE_TOPIC, records)
    strict_batch_load(spark, str(tmp_path), str(tmp_path))
    loaded_df = spark.read.parquet(str(tmp_path / EVENT_TABLE))
    failed_df = spark.read.parquet(str(tmp_path / "failed_batches"))
    assert collect_sorted_rows(loaded_df, "partition_id", "record_offset") == [
        (0, 2),
        (1, 0),
    ]
    assert collect_sorted_rows(
        failed_df, "partition_id", "first_offset", "last_offset"
    ) == [(0, 0, 1)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_clustering_preserves_events_and_range_partitions_by_user(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    file_stats_df = event_table_clustering(spark, data_dir, str(tmp_path))
    events_df = read_stored_events(spark, data_dir)
    assert_same_rows(spark.read.parquet(str(tmp_path / "clustered_events")), events_df)
    min_ids, max_ids, row_counts = zip(
        *collect_sorted_rows(file_stats_df.drop("file_name"))
    )
    assert all(
        max_id <= next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )
    assert 4 * max(row_counts) < sum(row_counts) == events_df.count()
