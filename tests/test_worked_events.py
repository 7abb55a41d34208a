"""Test event table jobs against hand-calculated results. Day 0 is Monday, 1 January 2024."""

from datetime import date, timedelta
from functools import partial

import pytest

from coursepulse.catalog import get_batch_jobs
from coursepulse.sources.tables import read_table
from tests.support import add_tables, timestamp_at, make_payload, collect_sorted_rows

JOBS = get_batch_jobs()
DAY = 86_400


def event(second, kind="play_video", user=1, session="s", course="c1"):
    return course, user, session, kind, None if second is None else timestamp_at(second)


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def make_stored_event_rows(events):
    """Build stored_events rows with ascending IDs assigned in input order."""
    return [(f"{index:03d}", *fields) for index, fields in enumerate(events)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, *events, **params):
        data_dir = add_tables(tmp_path, stored_events=make_stored_event_rows(events))
        return collect_sorted_rows(JOBS[job_name](spark, data_dir, **params))

    return run_job


def test_top_viewers_breaks_ties_by_user_and_computes_share_of_course_total(run):
    assert run(
        "top_viewers_in_course",
        *(event(0.9, user=3, session=None), event(10.1, None, user=3, session=None)),
        event(4, "stop_video", user=3, session=""),
        *(event(0, "stop_video", user=2), event(0, user=2), event(10, user=2)),
        *(event(0), event(5, "view_page")),
        event(0, course="unwatched"),
        places=2,
    ) == [("c1", 1, 2, 10, 0.4), ("c1", 2, 3, 10, 0.4)]


def test_cohorts_start_on_monday_and_omit_inactive_weeks(run):
    assert run(
        "course_cohort_retention",
        *(event(-0.001), event(0)),
        *(event(0, user=2), event(14 * DAY, user=2), event(14 * DAY, user=2)),
        *(event(7 * DAY - 1, None, user=3), event(None, user=4)),
    ) == [
        ("c1", day(-7), 0, 1, 1, 1.0),
        ("c1", day(-7), 1, 1, 1, 1.0),
        ("c1", day(0), 0, 2, 2, 1.0),
        ("c1", day(0), 2, 1, 2, 0.5),
    ]


def test_funnel_steps_require_strictly_increasing_timestamps(run):
    funnel_rows = run(
        "course_funnel",
        *(
            event(0),
            event(1, "enroll"),
            event(2, "submit_answer"),
            event(3),
            event(4, "enroll"),
        ),
        *(event(1, "enroll", user=2), event(1, user=2), event(None, user=2)),
        event(None, "enroll", course="c2"),
    )
    assert [row[3:] for row in funnel_rows] == [
        (2, None),
        (1, 0.5),
        (0, 0.0),
        *[(0, None)] * 5,
    ]


def test_rollup_distinguishes_null_event_type_from_subtotal_and_empty_string(run):
    events = (
        event(0, None),
        event(0, None),
        event(None, ""),
        event(0, None, 2, course="c2"),
    )
    assert run("event_count_rollup", *events) == [
        ("all", None, None, 4, 2),
        ("course", "c1", None, 3, 1),
        ("course", "c2", None, 1, 1),
        ("course_type", "c1", "", 1, 1),
        ("course_type", "c1", None, 2, 1),
        ("course_type", "c2", None, 1, 1),
        ("type", None, "", 1, 1),
        ("type", None, None, 3, 2),
    ]


def test_transitions_break_timestamp_ties_by_event_type(run):
    assert run(
        "event_transitions",
        *(event(0, "a"), event(0, "B"), event(1.5, "a"), event(1.5, "a")),
        *(event(1, None), event(None, "a"), event(1, "a", session="")),
    ) == [("B", "a", 1, 1.0, 0.0), ("a", "a", 1, 0.5, 1.5), ("a", None, 1, 0.5, None)]


def test_learner_summary_handles_tied_event_types_streaks_and_null_timestamps(run):
    assert run(
        "learner_course_summary",
        *(
            event(DAY - 0.001, "a"),
            event(DAY, "B", session=""),
            event(3 * DAY, None, session="t"),
        ),
        *(event(None, None), event(None, None, user=2, session=None)),
    ) == [
        ("c1", 1, 4, 2, "B", day(0), day(3), 3, 2),
        ("c1", 2, 1, 0, None, None, None, 0, 0),
    ]


def test_rolling_active_users_counts_over_7_and_28_day_windows(run):
    events = event(0), event(DAY - 1), event(2 * DAY, user=2), event(None, user=3)
    daily = [1, 0, 1, *[0] * 27]
    weekly = [1, 1, 2, 2, 2, 2, 2, 1, 1, *[0] * 21]
    monthly = [1, 1, *[2] * 26, 1, 1]
    assert run("rolling_active_users", *events) == [
        ("c1", day(offset), *counts)
        for offset, counts in enumerate(zip(daily, weekly, monthly))
    ]


def test_session_first_and_last_events_break_ties_by_row_id_and_allow_null_type(run):
    assert run(
        "session_summary",
        *(
            event(0, None),
            event(0, "a"),
            event(DAY + 0.5, "z"),
            event(DAY + 0.5, "b", course="c2"),
        ),
        *(event(5, user=2), event(None), event(1, session=""), event(1, session=None)),
    ) == [
        (1, "s", timestamp_at(0), timestamp_at(DAY + 0.5), None, "b", 4, 2, 86_400_500),
        (
            2,
            "s",
            timestamp_at(5),
            timestamp_at(5),
            "play_video",
            "play_video",
            1,
            1,
            None,
        ),
    ]


def test_enrollment_history_merges_repeated_states_and_breaks_ties_by_precedence(run):
    assert run(
        "enrollment_history",
        *(
            event(0, "none"),
            event(10),
            event(10, "enroll"),
            event(DAY, "enroll"),
            event(DAY, None),
        ),
        *(event(2 * DAY, kind) for kind in ("unenroll", "enroll", "complete_course")),
        *(event(5, kind, user=2) for kind in ("complete_course", "enroll", "enroll")),
        event(None, "unenroll", user=2),
    ) == [
        ("c1", 1, timestamp_at(0), timestamp_at(10), "none", 1, 1),
        ("c1", 1, timestamp_at(10), timestamp_at(2 * DAY), "enroll", 4, 2),
        ("c1", 1, timestamp_at(2 * DAY), None, "unenroll", 3, 1),
        ("c1", 2, timestamp_at(5), None, "complete_course", 3, 1),
    ]


def test_erasure_removes_only_withdrawn_learner_records_including_malformed(
    spark, tmp_path
):
    course_event = partial(event, course="a,b")
    withdrawn_events = [
        course_event(5, "unenroll"),
        course_event(5),
        course_event(None),
    ]
    retained_events = [
        event(0, course="a"),
        course_event(0, "unenroll", user=2),
        course_event(1, user=2),
    ]
    # The malformed lines are synthetic. Each case is (line text, whether it is retained).
    line_cases = [
        ("1:a,b,no bracket)", True),
        ('(other,{"course_id":"a,b",', False),
        ('"user_id":"001"})', False),
        (f"(1:a,b,{make_payload('a,b', user='2')})", True),
        (f"(1:a,b,{make_payload('a,b', user='2')}", False),
        ("", False),
        ("(1:a,b,null)", False),
        ("(1:a,bc,null)", True),
        ("(01:a,b,null)", True),
    ]
    lines = [
        (0, 0, 20_000 * index + 1, text) for index, (text, _) in enumerate(line_cases)
    ]
    data_dir = add_tables(
        tmp_path,
        stored_events=make_stored_event_rows(withdrawn_events + retained_events),
        archive_lines=lines,
    )
    erase = JOBS["erase_withdrawn_learners"]
    output_dir = str(tmp_path / "copy")
    assert collect_sorted_rows(erase(spark, data_dir, output_dir)) == [
        ("archive_lines", date(1970, 1, 1), 4, 5),
        ("stored_events", day(0), 3, 2),
        ("stored_events", None, 0, 1),
    ]
    retained_lines = [
        line for line, (_, is_retained) in zip(lines, line_cases) if is_retained
    ]
    assert (
        collect_sorted_rows(read_table(spark, output_dir, "archive_lines"))
        == retained_lines
    )
    assert collect_sorted_rows(erase(spark, output_dir), "removed_rows") == [(0,), (0,)]
