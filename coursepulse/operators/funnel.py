"""Funnel analysis of each learner's progress through a sequence of event types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from coursepulse.functions.clock import SECONDS_PER_HOUR, period_number
from coursepulse.schema import LEARNER_KEY


def _reached_column_name(entry_step: int, step: int) -> str:
    return f"reached_{entry_step}_{step}"


def _with_step_times(
    events: DataFrame, keys: Sequence[str], steps: Sequence[str], entries: int
) -> DataFrame:
    """Add the time each group reaches each step, using the first ``entries`` steps as entry points."""
    group_window = Window.partitionBy(*keys)
    for step, event_type in enumerate(steps):
        step_times = {}
        for entry_step in range(min(entries, step + 1)):
            matches_step = col("event_type") == event_type
            if entry_step < step:
                matches_step &= expr(
                    f"event_time > {_reached_column_name(entry_step, step - 1)}"
                )
            step_times[_reached_column_name(entry_step, step)] = F.min(
                when(matches_step, col("event_time"))
            ).over(group_window)
        events = events.withColumns(step_times)
    return events


def steps_reached(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the funnel ``steps`` that each learner completes in strictly increasing time order.

    The funnel is first evaluated per learner and hour, from every possible entry step. Only the
    few events matched in that pass can affect the result, so only those are shuffled by learner.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    columns = [*LEARNER_KEY, "event_type", "event_time"]
    candidates = (
        events.filter(col("event_type").isin(*steps) & col("event_time").isNotNull())
        .select(*columns)
        .distinct()
        .withColumn("hour", period_number("event_time", SECONDS_PER_HOUR))
    )
    step_time_columns = (
        _reached_column_name(entry_step, step)
        for step in range(len(steps))
        for entry_step in range(step + 1)
    )
    matched_events = (
        _with_step_times(candidates, [*LEARNER_KEY, "hour"], steps, entries=len(steps))
        .filter(f"event_time IN ({', '.join(step_time_columns)})")
        .select(*columns)
    )
    step_count_expr = " + ".join(
        f"int({_reached_column_name(0, step)} IS NOT NULL)"
        for step in range(len(steps))
    )
    return (
        _with_step_times(matched_events, LEARNER_KEY, steps, entries=1)
        .groupBy(*LEARNER_KEY)
        .agg(expr(f"max({step_count_expr}) AS steps_reached"))
    )
