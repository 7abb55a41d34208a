"""Video play time: the seconds from each play event to the same viewer's next event.

Only the last event in a second determines the play state, so timelines are first reduced to one row
per second (a *tick*). Ticks are merged into one *interval* per block of event time
(``first_second``, ``last_second``, final ``playing`` state and total ``play_time``), and those are
merged across the timeline. This spreads a viewer with any number of events over many small sorts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, max_by, struct

from coursepulse.functions.clock import SECONDS_PER_HOUR, epoch_second, floor_div
from coursepulse.functions.fields import PLAY_EVENTS, is_play_event
from coursepulse.operators.windows import (
    SlidingWindow,
    align_ranges,
    split_ranges_by_tile,
)
from coursepulse.schema import LEARNER_KEY

# The live metric keeps a separate timeline for each partition that a learner's records land in.
VIEWER_KEYS = (*LEARNER_KEY, "partition_id")


def with_play_state(
    events: DataFrame, play_events: Sequence[str] = PLAY_EVENTS
) -> DataFrame:
    """Add ``event_second`` and a ``playing`` flag for the play state after each event."""
    state_cols = {
        "event_second": epoch_second("event_time"),
        "playing": is_play_event(play_events),
    }
    return events.withColumns(state_cols)


def last_per_second(
    df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Keep the last play state per key and second; the result can be re-aggregated with new rows."""
    by_second = df.groupBy(*keys, "event_second")
    if len(tie_breakers) == 1:
        # Without a struct in the aggregation buffer, Spark can use hash instead of sort aggregation.
        (order_col,) = tie_breakers
        return by_second.agg(
            F.max(order_col).alias(order_col),
            max_by("playing", order_col).alias("playing"),
        )
    last_event = F.max(struct(*tie_breakers, "playing")).alias("last")
    return by_second.agg(last_event).select(*keys, "event_second", "last.*")


def to_ticks(
    events: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    play_events: Sequence[str] = PLAY_EVENTS,
) -> DataFrame:
    """Return one row per key and event second, with the state after that second's last event."""
    return last_per_second(with_play_state(events, play_events), keys, tie_breakers)


def with_block(ticks: DataFrame) -> DataFrame:
    """Add ``block``, the event-time hour used to distribute timelines across tasks."""
    return ticks.withColumn("block", floor_div("event_second", SECONDS_PER_HOUR))


def _to_intervals(ticks: DataFrame) -> DataFrame:
    return with_block(ticks).selectExpr(
        "*",
        "event_second AS first_second",
        "event_second AS last_second",
        "0L AS play_time",
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's intervals into one. The intervals must not overlap."""
    ordered_window = Window.partitionBy(*keys).orderBy("first_second", *tie_breakers)
    return (
        intervals.withColumn("resumes", lead("first_second").over(ordered_window))
        .groupBy(*keys)
        .agg(
            expr("min(first_second) AS first_second"),
            expr("max(last_second) AS last_second"),
            expr("bool_or(playing AND resumes IS NULL) AS playing"),
            expr(
                "sum(play_time + if(playing, coalesce(resumes - last_second, 0), 0)) AS play_time"
            ),
        )
    )


def merge_block_intervals(
    ticks: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return one interval per key and ``block``; ``tie_breakers`` order ticks within a second."""
    return merge_intervals(_to_intervals(ticks), [*keys, "block"], tie_breakers)


def compute_play_totals(
    ticks: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Compute total play time as one interval per key that covers its whole timeline."""
    return merge_intervals(merge_block_intervals(ticks, keys, tie_breakers), keys)


def compute_session_play_totals(
    stored_events: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute play time per learner and session from the event table, breaking ties by ``uuid``."""
    keys = [*LEARNER_KEY, "session_id", *extra_keys]
    return compute_play_totals(
        to_ticks(stored_events, keys, ["event_time", "uuid"]), keys
    )


def compute_windowed_play_totals(
    events: DataFrame, window: SlidingWindow, play_events: Sequence[str] = PLAY_EVENTS
) -> DataFrame:
    """Return one interval per viewer and range of windows in which that viewer has the same events.

    Events are assigned to windows by ``pane`` but ordered in the timeline by event time. The two
    orders may differ, so an event can have a different successor in each window.
    """
    ticks = to_ticks(events, [*VIEWER_KEYS, "pane"], ["record_offset"], play_events)
    ranges = split_ranges_by_tile(window.with_range(_to_intervals(ticks)))
    range_keys = ["tile", "first_window", "last_window"]
    block_keys = [*VIEWER_KEYS, "block"]
    blocks = merge_intervals(
        align_ranges(ranges, block_keys), [*block_keys, *range_keys], ["record_offset"]
    )
    return merge_intervals(
        align_ranges(blocks, VIEWER_KEYS), [*VIEWER_KEYS, *range_keys]
    )
