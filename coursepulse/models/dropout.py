"""Predict the risk that an active learner drops out of a course."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from coursepulse.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    as_utc,
    floor_div,
)
from coursepulse.functions.fields import PLAY_EVENT
from coursepulse.operators.reuse import checkpoint, prepare_lookup_for_join
from coursepulse.schema import LEARNER_KEY
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.tables import read_events_between

_COUNTED_EVENT_TYPES = {
    "plays": PLAY_EVENT,
    "answers": "submit_answer",
    "enrolls": "enroll",
    "unenrolls": "unenroll",
    "completions": "complete_course",
}

# Days of earlier activity to include before the observation window.
LOOK_BACK_DAYS = 7

# No feature uses data older than the lookback window, which avoids training/serving skew.
_FEATURES = {
    "days_silent": "newest",
    "log_days_silent": "ln(newest)",
    "days_known": "oldest",
    "log_active_days": "ln(days)",
    "log_earlier_days": "log1p(earlier_days)",
    "log_events": "ln(events)",
    "play_share": "plays / events",
    "answer_share": "answers / events",
    "enrolled": "sign(enrolls)",
    "unenrolled": "sign(unenrolls)",
    "completed": "sign(completions)",
    "log_courses": "ln(user_courses)",
    "log_days_elsewhere": "log1p(user_days - days)",
    "log_days_silent_anywhere": "ln(user_newest)",
}


def aggregate_daily_activity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Count events per learner and ``day`` relative to the cutoff; day -1 ends at the cutoff."""
    offset_micros = (
        f"unix_micros(event_time) - unix_micros(TIMESTAMP '{cutoff.isoformat()}')"
    )
    return events.groupBy(
        *LEARNER_KEY,
        floor_div(offset_micros, SECONDS_PER_DAY * MICROS_PER_SECOND).alias("day"),
    ).agg(
        count("*").alias("events"),
        *(
            count_if(col("event_type") == event_type).alias(name)
            for name, event_type in _COUNTED_EVENT_TYPES.items()
        ),
    )


def build_examples(
    activity: DataFrame, prediction_days: list[int], period_days: int
) -> DataFrame:
    """Build features for learners active in the ``period_days`` before each prediction day.

    The ``dropped`` label is true if the learner has no rows in ``activity`` for the next period.
    """
    # Age 1 is the last day before the prediction.
    window_filter = f"FILTER (WHERE age BETWEEN 1 AND {period_days})"
    learner_stats = checkpoint(
        activity.withColumn("predicted_on", explode(lit(prediction_days)))
        .selectExpr("*", "predicted_on - day AS age")
        .filter(col("age").between(1 - period_days, period_days + LOOK_BACK_DAYS))
        .groupBy(*LEARNER_KEY, "predicted_on")
        .agg(
            F.expr(f"min(age) {window_filter} AS newest"),
            F.expr(f"max(age) {window_filter} AS oldest"),
            F.expr(f"count(*) {window_filter} AS days"),
            *(
                F.expr(f"sum({name}) {window_filter} AS {name}")
                for name in ("events", *_COUNTED_EVENT_TYPES)
            ),
            F.expr(f"count_if(age > {period_days}) AS earlier_days"),
            F.expr("min(age) > 0 AS dropped"),
        )
        .filter("days > 0")
    )
    user_stats = learner_stats.groupBy("user_id", "predicted_on").agg(
        count("*").alias("user_courses"),
        F.sum("days").alias("user_days"),
        F.min("newest").alias("user_newest"),
    )
    features = (f"double({expr}) AS {name}" for name, expr in _FEATURES.items())
    return learner_stats.join(
        prepare_lookup_for_join(user_stats), ["user_id", "predicted_on"]
    ).selectExpr(*LEARNER_KEY, *features, "dropped")


def _training_days(period_days: int) -> list[int]:
    return [-period_days, -period_days - period_days // 2]


def train(activity: DataFrame, period_days: int) -> PipelineModel:
    """Fit on examples from at least one period before the cutoff, whose labels are known."""
    examples = build_examples(
        activity.filter("day < 0"), _training_days(period_days), period_days
    )
    # One all-zero example per class keeps the fit well-defined when there is no history.
    prior = activity.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", *(f"0d AS {name}" for name in _FEATURES)
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]
    training_data = examples.selectExpr(
        "double(dropped) AS label", *_FEATURES
    ).unionByName(prior)
    return Pipeline(stages=stages).fit(checkpoint(training_data))


def score(model: PipelineModel, activity: DataFrame, period_days: int) -> DataFrame:
    """Predict ``risk`` at the cutoff, rounded to six decimals to be independent of summation order."""
    return model.transform(build_examples(activity, [0], period_days)).select(
        "course_id",
        "user_id",
        F.round(vector_to_array("probability")[1], 6).alias("risk"),
        "dropped",
    )


def dropout_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | str = "2024-10-12",
    period_days: int = 14,
) -> DataFrame:
    """Predict next-period dropout risk for each learner active in the period before ``cutoff``.

    The model and features use only pre-cutoff events; later events only populate ``dropped`` for
    evaluation. The model is saved as ``dropout_model`` and can be loaded with
    ``PipelineModel.load`` and passed to ``score``.
    """
    cutoff = as_utc(cutoff)
    start_time = cutoff + timedelta(
        min(_training_days(period_days)) - period_days - LOOK_BACK_DAYS
    )
    events = read_events_between(
        spark, data_dir, start_time, cutoff + timedelta(period_days)
    )
    activity = checkpoint(aggregate_daily_activity(events, cutoff))
    model = train(activity, period_days)
    model.write().overwrite().save(Warehouse(spark, output_dir).path("dropout_model"))
    return score(model, activity, period_days)
