"""Test that BlockedOrdering matches standard window functions over whole partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from coursepulse.operators.ordering import BlockedOrdering
from tests.support import assert_same_rows, make_df

ORDERING = BlockedOrdering(["key"], ["position"])


def ordered_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module", params=[1, 7, 50, 10_000])
def rows(spark, request):
    rng = random.Random(5)
    data = [
        (
            rng.choice(["hot", "hot", "", None, f"k{position}"]),
            position,
            rng.choice([None, 1, -4]),
        )
        for position in rng.sample(range(300), 200)
    ]
    df = make_df(spark, "key string, position bigint, value bigint", data)
    return df.selectExpr("*", f"position div {request.param} AS block")


def test_with_next_matches_lead(rows):
    expected_df = rows.withColumn("next_value", lead("value").over(ordered_window()))
    assert_same_rows(ORDERING.with_next(rows, "value"), expected_df)


def test_with_previous_matches_lag(rows):
    expected_df = rows.withColumn("previous_value", lag("value").over(ordered_window()))
    assert_same_rows(ORDERING.with_previous(rows, "value"), expected_df)


@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_with_running_matches_window_aggregates(rows, combine):
    expected_df = rows.withColumn(
        "so_far", combine("value").over(ordered_window())
    ).withColumn("total", combine("value").over(Window.partitionBy("key")))
    actual_df = ORDERING.with_running(
        rows, "so_far", combine, col("value"), total="total"
    )
    assert_same_rows(actual_df, expected_df)
