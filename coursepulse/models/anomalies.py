"""Detect anomalous sessions caused by scripted clients and stuck video players.

Each transition between consecutive events in a session may match some of the ``SIGNALS``. Real
users trigger them occasionally, at baseline rates estimated from all sessions. A session is scored
by how unlikely its signal count is under that rate, so a few rapid clicks are tolerated while
hundreds are flagged. Its longest play is scored similarly against typical play durations.
"""

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    ln,
    log10,
    struct,
    when,
)

from coursepulse.functions.clock import SECONDS_PER_MINUTE, epoch_second, period_number
from coursepulse.functions.fields import is_play_event, is_video
from coursepulse.operators.ordering import BlockedOrdering
from coursepulse.operators.reuse import checkpoint
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.tables import read_timed_events

SESSION_KEYS = ("user_id", "session_id")

# Predicates on an event transition, keyed by the anomaly that frequent matches indicate.
SIGNALS = {
    "rapid_fire": "seconds <= 1",
    "fixed_interval": "seconds > 1 AND seconds = previous_seconds",
    "stuck_player": "is_video AND event_type = next_event_type",
}

# Floor on the standard deviation, to avoid extreme scores when play durations barely vary.
MIN_LOG_PLAY_SPREAD = 0.5


def compute_session_signals(events: DataFrame) -> DataFrame:
    """Aggregate the distinct event count, play durations and signal counts for each session."""
    ordering = BlockedOrdering(SESSION_KEYS, ["event_time", "event_type"])
    distinct_events = (
        events.filter("session_id != ''")
        .select(*SESSION_KEYS, "event_time", "event_type")
        .distinct()
        .withColumn("block", period_number("event_time", 10 * SECONDS_PER_MINUTE))
    )
    with_neighbours = ordering.with_neighbours(
        distinct_events, ["event_time"], ordering.order
    )
    transitions = with_neighbours.withColumns(
        {
            "previous_seconds": epoch_second("event_time")
            - epoch_second("previous_event_time"),
            "seconds": epoch_second("next_event_time") - epoch_second("event_time"),
            "is_video": is_video(),
        }
    )
    play_seconds = coalesce(when(is_play_event(), col("seconds")), lit(0))
    return transitions.groupBy(*SESSION_KEYS).agg(
        F.count("*").alias("event_count"),
        F.sum(play_seconds).alias("play_time"),
        F.max(play_seconds).alias("longest_play"),
        *(count_if(expr(condition)).alias(name) for name, condition in SIGNALS.items()),
    )


def fit_baselines(sessions: DataFrame) -> DataFrame:
    """Return one row with each signal's baseline rate and a log-normal fit of ``longest_play``.

    Sessions are weighted equally so that a long scripted session cannot dominate the baseline.
    Rates are per transition and smoothed to lie strictly between 0 and 1.
    """
    log_play = "ln(nullif(longest_play, 0))"
    return sessions.filter("event_count > 1").selectExpr(
        *(
            f"(coalesce(sum({name} / (event_count - 1)), 0) + 0.5) / (count(*) + 1) AS {name}"
            for name in SIGNALS
        ),
        f"coalesce(avg({log_play}), 0) AS log_play_mean",
        f"greatest(stddev_pop({log_play}), {MIN_LOG_PLAY_SPREAD}d) AS log_play_spread",
    )


def _count_anomaly_score(signal: str, rate: float) -> Column:
    """Return -log10 of the Chernoff bound on the upper-tail probability of the signal count."""
    n_matches = col(signal)
    n_transitions = col("event_count") - 1

    def log_likelihood_ratio(count: Column, p: float) -> Column:
        return when(count > 0, count * log10(count / (n_transitions * p))).otherwise(0)

    score = log_likelihood_ratio(n_matches, rate) + log_likelihood_ratio(
        n_transitions - n_matches, 1 - rate
    )
    return when(n_matches > n_transitions * rate, score).otherwise(0)


def _duration_anomaly_score(baselines: Row) -> Column:
    """Return -log10 of the Chernoff bound on the upper-tail probability of ``longest_play``."""
    z_score = (ln("longest_play") - baselines.log_play_mean) / baselines.log_play_spread
    return greatest(z_score, lit(0)) ** 2 / (2 * math.log(10))


def score_sessions(sessions: DataFrame, baselines: Row, threshold: float) -> DataFrame:
    """Assign each session its highest anomaly score, with that anomaly as ``reason`` if flagged."""
    anomaly_scores = {
        name: _count_anomaly_score(name, baselines[name]) for name in SIGNALS
    }
    anomaly_scores["endless_play"] = _duration_anomaly_score(baselines)
    score_structs = (
        struct(score.alias("score"), lit(name).alias("name"))
        for name, score in anomaly_scores.items()
    )
    is_anomalous = col("strongest.score") >= threshold
    return sessions.withColumn("strongest", greatest(*score_structs)).select(
        *SESSION_KEYS,
        "event_count",
        "play_time",
        "strongest.score",
        is_anomalous.alias("unusual"),
        when(is_anomalous, col("strongest.name")).alias("reason"),
    )


def unusual_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 8.0,
) -> DataFrame:
    """Score every session in the event table and flag anomalies that distort counts and play time.

    A score of 8 corresponds to a probability of at most 1e-8. The fitted baselines are saved to the
    ``session_norms`` table.
    """
    sessions = checkpoint(compute_session_signals(read_timed_events(spark, data_dir)))
    baselines = Warehouse(spark, output_dir).replace(
        "session_norms", fit_baselines(sessions)
    )
    return score_sessions(sessions, baselines.first(), threshold)
