"""Count deliveries within a time tolerance of each expected record, without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def count_matches_within_tolerance(df: DataFrame, tolerance: int) -> DataFrame:
    """Count delivered rows within ``tolerance`` of each ``key`` and ``time`` marked ``expected``.

    Returns ``match_count`` and the earliest matching time, ``first_match``. A range join would be
    quadratic for a heavily duplicated payload. Instead, time is bucketed into tiles as wide as the
    range. Each range is then a suffix of one tile plus a prefix of the next, and both can be
    computed as running aggregates.
    """
    tile_width = 2 * tolerance + 1
    counts_by_time = df.groupBy("key", "time", "expected").agg(
        count("*").alias("records")
    )
    # Scan each tile forward to a range's upper bound and backward to a range's lower bound.
    scan_rows = (
        counts_by_time.selectExpr("*", "explode(array(1, -1)) AS direction")
        .selectExpr("*", f"time + if(expected, direction * {tolerance}L, 0) AS edge")
        .selectExpr("*", f"edge - pmod(edge, {tile_width}) AS tile")
        # A range aligned with a single tile is fully covered by the forward scan.
        .filter("NOT (expected AND direction = -1 AND edge = tile)")
    )
    running_window = (
        Window.partitionBy("key", "tile", "direction")
        .orderBy(expr("direction * edge"), "expected")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        scan_rows.select(
            "key",
            "time",
            "expected",
            expr("sum(if(expected, 0, records))")
            .over(running_window)
            .alias("match_count"),
            expr("min(if(expected, null, time))")
            .over(running_window)
            .alias("first_match"),
        )
        .filter("expected")
        .groupBy("key", "time")
        .agg(
            F.sum("match_count").alias("match_count"),
            F.min("first_match").alias("first_match"),
        )
    )
