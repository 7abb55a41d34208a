"""Sliding window aggregation without duplicating each row per window.

Time is divided into *panes* one slide long, numbered from the epoch, and a window is identified by
its last pane. Each row belongs to a *range* of windows, ``first_window`` to ``last_window``. These
operators work on ranges and explode them into individual windows only for output. Work is
partitioned into *tiles* of consecutive windows, so no task has to hold a key's full history.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lead, sequence

from coursepulse.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    period_number,
)

# Chosen so that a tile's positions, plus one past the end, fit in a bigint bitmask.
WINDOWS_PER_TILE = 60


@dataclass(frozen=True)
class SlidingWindow:
    """Windows ``[end - length, end)`` that end at every epoch multiple of ``slide`` seconds."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(f"length must be a positive multiple of the slide: {self}")

    @property
    def panes(self) -> int:
        return self.length // self.slide

    def pane_at(self, epoch_micros: int) -> int:
        return epoch_micros // (self.slide * MICROS_PER_SECOND)

    def with_pane(
        self, df: DataFrame, timestamp_col: str = "arrival_time"
    ) -> DataFrame:
        return df.withColumn("pane", period_number(timestamp_col, self.slide))

    def with_range(self, df: DataFrame) -> DataFrame:
        """Add the range of windows that contain each row's ``pane``."""
        return df.selectExpr(
            "*", "pane AS first_window", f"pane + {self.panes - 1} AS last_window"
        )

    def start(self) -> Column:
        """Return the ``window_start`` timestamp derived from ``window_no``."""
        return F.expr(
            f"timestamp_seconds((window_no + 1) * {self.slide} - {self.length}) AS window_start"
        )

    def end(self) -> Column:
        """Return the ``window_end`` timestamp derived from ``window_no``."""
        return F.expr(
            f"timestamp_seconds((window_no + 1) * {self.slide}) AS window_end"
        )


LAST_MINUTE = SlidingWindow(length=SECONDS_PER_MINUTE, slide=10)
LAST_HOUR = SlidingWindow(length=SECONDS_PER_HOUR, slide=SECONDS_PER_MINUTE)


def explode_windows(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per window, identified by ``window_no``."""
    return ranges.selectExpr(
        "*", "explode(sequence(first_window, last_window)) AS window_no"
    )


def presence_ranges(
    df: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Return disjoint ranges per key that cover every window in which the key has a row.

    Summing these ranges gives exact distinct counts. Within a ``period`` of one window length, a
    key is present until its last row from the previous period expires, and again from its first
    new row. One minimum and one maximum therefore suffice, regardless of its row count.
    """
    num_panes = window.panes
    return (
        df.select(*keys, "pane", floor_div("pane", num_panes).alias("own_period"))
        .selectExpr(
            *keys,
            f"stack(2, own_period, pane, null, own_period + 1, null, pane + {num_panes - 1})"
            " AS (period, enters, stays)",
        )
        .groupBy(*keys, "period")
        .agg(F.min("enters").alias("enters"), F.max("stays").alias("stays"))
        .selectExpr(
            *keys,
            "period",
            f"""stack(2, period * {num_panes}, if(stays >= enters, enters - 1, stays),
                         enters, period * {num_panes} + {num_panes - 1}) AS (first_window, last_window)""",
        )
        .filter("first_window <= last_window")
    )


def split_ranges_by_tile(ranges: DataFrame) -> DataFrame:
    """Split each range at ``tile`` boundaries."""
    tiles = sequence(
        floor_div("first_window", WINDOWS_PER_TILE),
        floor_div("last_window", WINDOWS_PER_TILE),
    )
    return ranges.withColumn("tile", explode(tiles)).withColumns(
        {
            "first_window": F.expr(
                f"greatest(first_window, tile * {WINDOWS_PER_TILE})"
            ),
            "last_window": F.expr(
                f"least(last_window, tile * {WINDOWS_PER_TILE} + {WINDOWS_PER_TILE - 1})"
            ),
        }
    )


def sum_ranges(ranges: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """For each key and covered ``window_no``, sum ``measures`` over the ranges that cover it.

    Each range emits a positive delta at its start and a negative delta after its end. The deltas
    are pre-aggregated before the shuffle, and their running total gives the value of each window.
    """
    measures = {**measures, "_ranges": "1"}
    deltas = (
        split_ranges_by_tile(ranges)
        .selectExpr(
            "*", "stack(2, first_window, 1, last_window + 1, -1) AS (_step, _sign)"
        )
        .groupBy(*keys, "tile", "_step")
        .agg(
            *(
                F.expr(f"sum(_sign * ({expr})) AS {name}")
                for name, expr in measures.items()
            )
        )
    )
    tile_window_sql = f"PARTITION BY {', '.join([*keys, 'tile'])} ORDER BY _step"
    running_totals = deltas.selectExpr(
        *keys,
        "_step AS first_window",
        f"lead(_step) OVER ({tile_window_sql}) - 1 AS last_window",
        *(
            f"sum({name}) OVER ({tile_window_sql} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in measures
        ),
    )
    return explode_windows(running_totals.filter("_ranges > 0")).drop(
        "first_window", "last_window", "_ranges"
    )


def align_ranges(tiled_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split tiled ranges so that any two with the same key are either identical or disjoint.

    All windows in a resulting range contain the same rows for that key, so an order-dependent
    result can be computed once per range instead of once per window.
    """
    first = f"int(first_window - tile * {WINDOWS_PER_TILE})"
    last = f"int(last_window - tile * {WINDOWS_PER_TILE})"
    # Bit i of _borders is set if one of the key's ranges starts at position i or ends at i - 1.
    boundary_mask = F.expr(f"bit_or(shiftleft(1L, {first}) | shiftleft(2L, {last}))")
    boundary_rank = "bit_count(_borders & ~shiftleft(-1L, {}))".format
    boundary_index_sql = f"explode(sequence({boundary_rank(first)}, {boundary_rank(f'{last} + 1')} - 1)) AS _nth"
    with_mask = tiled_ranges.withColumn(
        "_borders", boundary_mask.over(Window.partitionBy(*keys, "tile"))
    )
    segments = with_mask.selectExpr("*", boundary_index_sql, "0 AS _at")
    # Binary search for the position of the n-th boundary.
    for step in (32, 16, 8, 4, 2, 1):
        next_pos = f"_at + {step}"
        segments = segments.withColumn(
            "_at", F.expr(f"if({boundary_rank(next_pos)} <= _nth, {next_pos}, _at)")
        )
    return (
        segments.selectExpr("*", "shiftright(_borders, _at + 1) AS _later")
        .withColumns(
            {
                "first_window": F.expr(f"tile * {WINDOWS_PER_TILE} + _at"),
                "last_window": F.expr(
                    f"tile * {WINDOWS_PER_TILE} + _at + bit_count((_later & -_later) - 1)"
                ),
            }
        )
        .drop("_borders", "_nth", "_at", "_later")
    )


def merge_panes(
    panes: DataFrame,
    keys: Sequence[str],
    column: str,
    merge_fn: Callable[[str], Column],
    window: SlidingWindow,
) -> DataFrame:
    """Merge partial aggregates per key and pane into one aggregate per key and ``window_no``.

    Intended for non-invertible aggregates such as sketches. With periods of one window length, a
    window is a suffix of one period plus a prefix of the next, so it merges two running aggregates.
    """
    num_panes = window.panes
    directed_panes = panes.withColumn(
        "own_period", floor_div("pane", num_panes)
    ).selectExpr(
        *keys,
        column,
        f"stack(2, own_period, 1, pane, own_period + 1, -1, pane + {num_panes - 1})"
        " AS (period, direction, edge)",
    )
    ordered_window = Window.partitionBy(*keys, "period", "direction").orderBy(
        F.expr("direction * edge")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranges = (
        directed_panes.repartition(*keys, "period")
        .withColumns(
            {
                column: merge_fn(column).over(running_window),
                "next_edge": lead("edge").over(ordered_window),
            }
        )
        .selectExpr(
            "*",
            f"if(direction = 1, edge, coalesce(next_edge + 1, period * {num_panes})) AS first_window",
            f"if(direction = 1, coalesce(next_edge, (period + 1) * {num_panes}) - 1, edge) last_window",
        )
        .filter("first_window <= last_window")
    )
    return (
        explode_windows(ranges)
        .groupBy(*keys, "period", "window_no")
        .agg(merge_fn(column).alias(column))
        .drop("period")
    )
