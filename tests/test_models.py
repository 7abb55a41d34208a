"""Test that models beat simple baselines on a holdout period, with no leakage past the cutoff."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from coursepulse.functions.clock import as_utc
from coursepulse.models import dropout
from coursepulse.models.anomalies import unusual_sessions
from coursepulse.models.forecast import course_activity_forecast, forecast_totals
from coursepulse.models.recommendations import course_recommendations
from coursepulse.models.segments import learner_segments
from coursepulse.sources.tables import read_stored_events, read_timed_events
from tests.support import add_file, assert_same_rows, timestamp_at, collect_sorted_rows

CUTOFF = datetime(2024, 10, 12)


def collect_course_events(spark, data_dir):
    return collect_sorted_rows(
        read_timed_events(spark, data_dir).select("course_id", "user_id", "event_time")
    )


def courses_by_user(rows):
    courses = defaultdict(set)
    for course, user, *_ in rows:
        courses[user].add(course)
    return courses


@pytest.mark.parametrize(
    "job, hindsight",
    [
        (dropout.dropout_risk, ["dropped"]),
        (course_recommendations, []),
        (course_activity_forecast, ["actual_users"]),
    ],
)
def test_predictions_ignore_events_after_the_cutoff(
    spark, odd_dir, tmp_path, job, hindsight
):
    pre_cutoff_rows = [
        row
        for row in collect_sorted_rows(read_timed_events(spark, odd_dir))
        if row[-1] < CUTOFF
    ]
    add_file(tmp_path, "stored_events", pre_cutoff_rows)
    with_future_df, without_future_df = (
        job(spark, str(data_dir), cutoff="2024-10-12").drop(*hindsight)
        for data_dir in (odd_dir, tmp_path)
    )
    assert_same_rows(with_future_df, without_future_df)


def test_dropout_risk_meets_auc_and_calibration_thresholds(
    spark, large_sample_dir, tmp_path
):
    predictions_df = dropout.dropout_risk(spark, large_sample_dir, str(tmp_path))
    predictions = collect_sorted_rows(predictions_df)
    period = timedelta(14)
    events = collect_course_events(spark, large_sample_dir)
    active_before = {row[:2] for row in events if CUTOFF - period <= row[2] < CUTOFF}
    active_after = {row[:2] for row in events if CUTOFF <= row[2] < CUTOFF + period}
    assert {row[:2]: row[3] for row in predictions} == {
        pair: pair not in active_after for pair in active_before
    }

    dropout_scores = [risk for *_, risk, dropped in predictions if dropped]
    retained_scores = sorted(risk for *_, risk, dropped in predictions if not dropped)
    mean_rank = mean(
        (bisect_left(retained_scores, risk) + bisect_right(retained_scores, risk)) / 2
        for risk in dropout_scores
    )
    assert mean_rank / len(retained_scores) >= 0.7
    assert (
        abs(
            mean(dropout_scores + retained_scores)
            - len(dropout_scores) / len(predictions)
        )
        <= 0.1
    )

    saved_model = PipelineModel.load(str(tmp_path / "dropout_model"))
    activity_df = dropout.aggregate_daily_activity(
        read_timed_events(spark, large_sample_dir), as_utc(CUTOFF)
    )
    assert_same_rows(
        dropout.score(saved_model, activity_df, period.days), predictions_df
    )


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    events = collect_course_events(spark, large_sample_dir)
    train_courses = courses_by_user(row for row in events if row[2] < CUTOFF)
    holdout_courses = courses_by_user(row for row in events if row[2] >= CUTOFF)
    user_counts = Counter(
        course for courses in train_courses.values() for course in courses
    )
    popular_courses = sorted(
        user_counts, key=lambda course: (-user_counts[course], course)
    )
    recommended_courses = courses_by_user(
        collect_sorted_rows(
            course_recommendations(spark, large_sample_dir), "course_id", "user_id"
        )
    )
    hits = sum(
        bool(recommended_courses[user] & holdout_courses[user])
        for user in train_courses
    )
    baseline_hits = sum(
        not holdout_courses[user].isdisjoint(
            [course for course in popular_courses if course not in seen_courses][:5]
        )
        for user, seen_courses in train_courses.items()
    )
    assert hits >= 1.2 * baseline_hits > 0


def test_recommends_up_to_five_unseen_courses_per_user(spark, odd_dir):
    train_courses = courses_by_user(
        row for row in collect_course_events(spark, odd_dir) if row[2] < CUTOFF
    )
    all_courses = set().union(*train_courses.values())
    recommendations = collect_sorted_rows(course_recommendations(spark, odd_dir))
    for user, seen_courses in train_courses.items():
        user_rows = [row for row in recommendations if row[0] == user]
        assert [row[1] for row in user_rows] == [1, 2, 3, 4, 5][
            : len(all_courses - seen_courses)
        ]
        assert len({row[2] for row in user_rows} - seen_courses) == len(user_rows)
        assert [row[3] for row in user_rows] == sorted(
            (row[3] for row in user_rows), reverse=True
        )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    events = collect_course_events(spark, large_sample_dir)
    user_days = {
        (course, event_time.date(), user) for course, user, event_time in events
    }
    daily_active_users = Counter(row[:2] for row in user_days)
    forecast = collect_sorted_rows(course_activity_forecast(spark, large_sample_dir))
    forecast_error = baseline_error = 0
    for course, day, predicted, actual in forecast:
        assert actual == daily_active_users[course, day] and 0 <= predicted < math.inf
        forecast_error += abs(predicted - actual)
        baseline_error += abs(daily_active_users[course, day - timedelta(7)] - actual)
    assert forecast_error <= 0.95 * baseline_error


def test_forecast_captures_weekly_seasonality():
    totals = {day: 50 if day % 7 == 2 else 100 for day in range(-28, 0)}
    assert forecast_totals(totals, 7) == pytest.approx(
        [100, 100, 50, 100, 100, 100, 100], rel=0.1
    )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, large_sample_dir, tmp_path
):
    users_pdf = learner_segments(spark, large_sample_dir, str(tmp_path)).toPandas()
    feature_cols = ["play_share", "answer_share", "forum_share"]
    features = users_pdf[feature_cols].to_numpy()
    centroids = users_pdf.groupby("segment")[feature_cols].mean().to_numpy()
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(users_pdf)), users_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    saved_centroids = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "segment_centres"))
    )
    assert np.array(saved_centroids)[:, 1:] == pytest.approx(centroids, abs=0.01)


def test_users_with_identical_features_share_a_segment(spark, tmp_path):
    event_types_by_user = {
        1: ["play_video", None],
        2: ["play_video", "PLAY_VIDEO"],
        3: [None],
    }
    events = [
        (f"{u}{t}", "c1", u, None, t, None)
        for u, event_types in event_types_by_user.items()
        for t in event_types
    ]
    add_file(tmp_path, "stored_events", events)
    assert collect_sorted_rows(learner_segments(spark, str(tmp_path))) == [
        (1, 0.5, 0, 0, 1),
        (2, 0.5, 0, 0, 1),
        (3, 0, 0, 0, 0),
    ]


def test_flags_injected_bot_sessions_with_low_overall_anomaly_rate(
    spark, sample_dir, tmp_path
):
    # Synthetic sessions, each with one type of bot-like behaviour.
    bot_sessions = {
        "rapid_fire": [(f"step{i}", i * 0.4) for i in range(60)],
        "fixed_interval": [(f"step{i}", i * 30) for i in range(60)],
        "stuck_player": [("play_video", i * i) for i in range(2, 62)],
        "endless_play": [("play_video", 0), ("pause_video", 500_000)],
    }
    add_file(
        tmp_path,
        "stored_events",
        collect_sorted_rows(read_stored_events(spark, sample_dir)),
    )
    for name, events in bot_sessions.items():
        rows = [
            (f"{name}{second}", "c1", -1, name, event_type, timestamp_at(second))
            for event_type, second in events
        ]
        add_file(tmp_path, "stored_events", rows)
    sessions = collect_sorted_rows(
        unusual_sessions(spark, str(tmp_path)), "user_id", "session_id", "reason"
    )
    assert sessions[: len(bot_sessions)] == [
        (-1, name, name) for name in sorted(bot_sessions)
    ]
    assert mean(reason is not None for *_, reason in sessions) < 0.03
