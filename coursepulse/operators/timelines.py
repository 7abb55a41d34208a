"""Record-level viewer timelines, ordered by event second and then by offset.

Timelines are skewed in two ways: a guest account spans many seconds, and a stuck player emits many
records in one second. Each second's records are therefore grouped into *pages* of nearby offsets,
which also deduplicates them. Only small per-page summaries are then sorted; the records do not move.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from coursepulse.functions.records import offset_page
from coursepulse.operators.decode import has_valid_fields
from coursepulse.operators.ordering import BlockedOrdering, to_block_id
from coursepulse.operators.playback import VIEWER_KEYS, with_block, with_play_state
from coursepulse.operators.reuse import add_optimizer_barrier

PAGE_KEYS = [*VIEWER_KEYS, "event_second", "offset_page"]
PAGE_ORDER = BlockedOrdering(VIEWER_KEYS, ("event_second", "offset_page"))


def _group_into_pages(events: DataFrame) -> DataFrame:
    record = struct("record_offset", "event_type", "playing")
    return (
        with_play_state(events)
        .groupBy(*VIEWER_KEYS, "event_second", offset_page())
        .agg(sort_array(collect_set(record)).alias("records"))
        # A join would infer this filter on one side only, which would prevent shuffle reuse.
        .filter(has_valid_fields(VIEWER_KEYS))
    )


def _summarise_pages(pages: DataFrame, *summary_exprs: str) -> DataFrame:
    """Replace each page's ``records`` with ``summary_exprs`` and add its ``block``."""
    return with_block(pages.selectExpr(*PAGE_KEYS, *summary_exprs))


def number_records(events: DataFrame) -> DataFrame:
    """Deduplicate records and add ``event_no`` and ``seconds_to_next`` (null for a viewer's last)."""
    pages = _group_into_pages(events)
    page_sizes = _summarise_pages(pages, "size(records) AS size")
    running_counts = PAGE_ORDER.with_running(page_sizes, "last_no", F.sum, col("size"))
    return (
        pages.join(
            PAGE_ORDER.with_next(running_counts, "event_second"), PAGE_KEYS, "left"
        )
        .selectExpr("*", "posexplode(records) AS (place, record)")
        .selectExpr(
            *VIEWER_KEYS,
            "event_second",
            "record.*",
            "last_no - size + place + 1 AS event_no",
            "if(place + 1 < size, 0, next_event_second - event_second) AS seconds_to_next",
        )
    )


def play_spans(events: DataFrame) -> DataFrame:
    """Return one row per play event that has a next record, with the ``seconds`` between them."""
    page_summaries = _summarise_pages(
        _group_into_pages(events),
        "size(filter(records.playing, (plays, i) -> plays AND i + 1 < size(records))) AS instant",
        "element_at(records, -1).playing AS ends_playing",
    )
    last_span_sql = "if(ends_playing, next_event_second - event_second, null)"
    spans = expr(f"array_append(array_repeat(0L, instant), {last_span_sql})")
    return (
        PAGE_ORDER.with_next(page_summaries, "event_second")
        .select(*VIEWER_KEYS, explode(spans).alias("seconds"))
        .filter("seconds IS NOT NULL")
    )


def play_intervals(events: DataFrame) -> DataFrame:
    """Return each run of consecutive play events, numbered per viewer, with its closing event type."""
    pages = _group_into_pages(events)
    stop_counts = _summarise_pages(
        pages, "size(array_remove(records.playing, true)) AS stops"
    )
    running_counts = PAGE_ORDER.with_running(
        stop_counts, "stops_so_far", F.sum, col("stops")
    )
    reverse_offset_window = Window.partitionBy(*PAGE_KEYS).orderBy(
        desc("record_offset")
    )
    # Gaps and islands: a run and its closing record have the same number of preceding stop events.
    earlier_stops = col("stops_so_far") - count_if(~col("playing")).over(
        reverse_offset_window
    )
    runs = (
        pages.join(running_counts, PAGE_KEYS, "left")
        .select(*PAGE_KEYS, "stops_so_far", inline("records"))
        .withColumn("earlier_stops", earlier_stops)
        .groupBy(*VIEWER_KEYS, "earlier_stops")
        .agg(
            F.min("event_second").alias("start_second"),
            F.max("event_second").alias("end_second"),
            count_if("playing").alias("play_events"),
            expr("max(if(playing, null, event_type)) AS closed_by"),
        )
        .filter("play_events > 0")
        .select("*", to_block_id("earlier_stops"))
    )
    return BlockedOrdering(VIEWER_KEYS, ["earlier_stops"]).with_running(
        add_optimizer_barrier(runs, runs.columns), "interval_no", F.sum, lit(1)
    )
