"""Daily active user forecasts per course.

Most courses have too little data to estimate their own trend or weekly seasonality. Both are
fitted on platform-wide daily totals, and the forecast is allocated by each course's recent share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
    when,
)

from coursepulse.functions.clock import as_utc, to_utc_date
from coursepulse.operators.reuse import checkpoint
from coursepulse.sources.tables import read_events_between

# L2 penalty on the trend and weekday coefficients, to avoid overfitting a short history.
RIDGE = 0.5


def forecast_totals(daily_totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast days 0 to ``horizon - 1`` from daily totals keyed by negative day offsets.

    Fits a ridge regression of the log totals on a linear trend and one-hot encoded weekdays.
    """
    if not daily_totals:
        return [0.0] * horizon

    def build_design_matrix(days: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(days)), days / 7, np.eye(7)[days % 7]])

    days = sorted(daily_totals)
    features = build_design_matrix(np.array(days))
    log_totals = np.log([daily_totals[day] for day in days])
    penalty = RIDGE * np.diag([0] + [1] * (features.shape[1] - 1))
    coefficients = np.linalg.solve(
        features.T @ features + penalty, features.T @ log_totals
    )
    return np.exp(build_design_matrix(np.arange(horizon)) @ coefficients).tolist()


def course_activity_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = "2024-10-19",
    history_days: int = 28,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast daily active users for each recently active course, starting at ``cutoff``.

    Predictions use only pre-cutoff events. Later events populate ``actual_users`` for evaluation.
    """
    cutoff_time = as_utc(str(cutoff)[:10])
    start_time = cutoff_time - timedelta(history_days)
    end_time = cutoff_time + timedelta(horizon_days)
    cutoff_date = lit(cutoff_time.date())
    daily_users = checkpoint(
        read_events_between(spark, data_dir, start_time, end_time)
        .withColumn("day", datediff(to_utc_date("event_time"), cutoff_date))
        .groupBy("course_id", "day")
        .agg(count_distinct("user_id").alias("users"))
    )
    daily_totals = dict(
        daily_users.filter("day < 0").groupBy("day").agg(F.sum("users")).collect()
    )

    # Weight recent days more heavily in a course's share. Integers keep the sums deterministic.
    def compute_recency_weight(day: int | Column) -> int | Column:
        return (day + history_days + 1) * (day + history_days + 1)

    total_weight = (
        sum(compute_recency_weight(day) * users for day, users in daily_totals.items())
        or 1
    )
    course_weight = F.sum(
        when(col("day") < 0, compute_recency_weight(col("day")) * col("users"))
    )
    predicted_totals = lit(forecast_totals(daily_totals, horizon_days))
    actual_user_exprs = (
        expr(f"sum(if(day = {day}, users, 0))") for day in range(horizon_days)
    )
    return (
        daily_users.groupBy("course_id")
        .agg(
            (course_weight / total_weight).alias("share"),
            array(*actual_user_exprs).alias("actual"),
        )
        .filter("share IS NOT NULL")
        .select("*", posexplode(predicted_totals).alias("day", "total"))
        .select(
            "course_id",
            date_add(cutoff_date, col("day")).alias("forecast_day"),
            expr("share * total AS predicted_users"),
            expr("actual[day] AS actual_users"),
        )
    )
