"""Test the physical plan properties that the jobs rely on to scale."""

import re
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from coursepulse.catalog import get_batch_jobs, get_streaming_jobs
from coursepulse.operators import reuse
from coursepulse.operators.archive import restore_records
from coursepulse.operators.positions import EARLIEST
from coursepulse.schema import TOPICS
from coursepulse.sources.tables import read_table
from coursepulse.sources.topics import TopicFolder
from coursepulse.streaming.deployment import Deployment
from coursepulse.streaming.settings import Settings
from tests.support import add_file, configured, make_payload, record

JOBS = get_batch_jobs()
BATCH_JOBS = [name for name in JOBS if not name.startswith("stream_")]
FORBIDDEN_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")
PAYLOAD_SCAN = re.compile(
    r"(\w+_topic)\.parquet\]\n(?:Push.*\n)?ReadSchema: .*record_value"
)
LARGE_DATA_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with configured(spark, LARGE_DATA_CONF):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def saved_plans(spark, monkeypatch):
    """Capture the plan of every DataFrame written or checkpointed during the test."""
    plans = []

    def with_plan_capture(save_method, get_df):
        def wrapper(target, *args):
            execution = get_df(target)._jdf.queryExecution()
            plans.append(
                spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            )
            return save_method(target, *args)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(df_class.checkpoint, lambda df: df)
    )
    for name in ("parquet", "text"):
        write = with_plan_capture(
            getattr(DataFrameWriter, name), lambda writer: writer._df
        )
        monkeypatch.setattr(DataFrameWriter, name, write)
    return plans


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cross_joins_row_udfs_or_repeated_payload_scans(
    spark, empty_dir, plan_of, saved_plans, name
):
    for plan in [plan_of(JOBS[name](spark, empty_dir)), *saved_plans]:
        assert not FORBIDDEN_OPERATORS.search(plan)
        payload_scans = PAYLOAD_SCAN.findall(plan)
        assert len(payload_scans) == len(set(payload_scans))


def test_no_cross_joins_or_row_udfs_across_micro_batches(spark, tmp_path, saved_plans):
    for topic, second in product(TOPICS, (4000, 0)):
        add_file(tmp_path, topic, [record(second, second, make_payload(time=second))])
    settings = Settings(
        TopicFolder(str(tmp_path), 1), str(tmp_path / "output"), EARLIEST
    )
    Deployment([job(spark, settings) for job in get_streaming_jobs().values()]).run()
    assert len(saved_plans) > 2 * len(get_streaming_jobs()) and not any(
        map(FORBIDDEN_OPERATORS.search, saved_plans)
    )


@pytest.mark.parametrize("name", ["course_activity_forecast", "dropout_risk"])
def test_models_push_down_event_time_range_filters(spark, empty_dir, saved_plans, name):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        JOBS[name](spark, empty_dir)
    (pushed_filters,) = re.findall(
        r"stored_events\.parquet\]\n(.*)", "".join(saved_plans)
    )
    assert (
        "GreaterThanOrEqual(event_time" in pushed_filters
        and "LessThan(event_time" in pushed_filters
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, empty_dir, plan_of):
    snapshot_plan = plan_of(JOBS["course_dashboard_snapshot"](spark, empty_dir))
    assert re.search(r"PushedFilters: .*LessThan\(arrival_time", snapshot_plan)
    assert "record_key" not in snapshot_plan
    assert "record_value" not in plan_of(JOBS["offset_gaps"](spark, empty_dir))


def test_archive_restore_uses_a_single_scan(spark, empty_dir, plan_of):
    plan = plan_of(restore_records(read_table(spark, empty_dir, "archive_lines")))
    assert plan.count("archive_lines.parquet]") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, empty_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        JOBS["top_viewers_in_course"](spark, empty_dir)
    )


@pytest.mark.parametrize(
    ("rows", "text_length", "expected"),
    [(10, 1, True), (30, 1, False), (10, 300, False)],
)
def test_lookup_is_broadcast_only_within_byte_limit(
    spark, plan_of, monkeypatch, rows, text_length, expected
):
    monkeypatch.setattr(reuse, "BROADCAST_BYTE_LIMIT", 1000)
    lookup_df = spark.range(rows).selectExpr(
        "id", f"repeat('x', {text_length}) AS session_id"
    )
    joined_df = spark.range(100).join(reuse.prepare_lookup_for_join(lookup_df), "id")
    assert ("BroadcastExchange" in plan_of(joined_df)) == expected
