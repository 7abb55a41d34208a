"""Filters built from simple comparisons with literals, for Parquet predicate pushdown."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, log2, signum

MIN_LONG = -(2**63)
RANGES_PER_DOUBLING = 8


def _build_binary_search_expr(key: str, cases: Sequence[tuple[int, str]]) -> str:
    """Build a SQL binary search for the condition of the last case with lower bound <= ``key``."""
    if len(cases) == 1:
        return cases[0][1]
    mid = len(cases) // 2
    left = _build_binary_search_expr(key, cases[:mid])
    right = _build_binary_search_expr(key, cases[mid:])
    return (
        f"({key} < {cases[mid][0]} AND {left} OR {key} >= {cases[mid][0]} AND {right})"
    )


def start_offset_filter(start_offsets: Mapping[int, int]) -> Column:
    """Match records at or after their partition's start offset; unlisted partitions match fully."""
    cases = {MIN_LONG: "true"}
    for partition, offset in sorted(start_offsets.items()):
        cases |= {partition: f"record_offset >= {offset:d}", partition + 1: "true"}
    return expr(_build_binary_search_expr("partition_id", list(cases.items())))


def compute_covering_ranges(
    df: DataFrame, column: Column, origin: int = 0
) -> list[tuple[int, int]]:
    """Return at most about a thousand sorted, closed ranges that cover all values of ``column``.

    Buckets are log-scaled: values near ``origin`` get a range each, and ranges widen with distance.
    """
    distance = column - origin
    bucket = signum(distance) * ceil(RANGES_PER_DOUBLING * log2(F.abs(distance) + 1))
    ranges = df.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return sorted((low, high) for _, low, high in ranges)


def overlaps_ranges(
    start_col: str, end_col: str, ranges: Sequence[tuple[int, int]]
) -> Column:
    """Check whether ``[start_col, end_col]`` overlaps any of the closed ``ranges``.

    Both the lower and the upper bounds of ``ranges`` must be in ascending order.
    """
    case_starts = [MIN_LONG, *(high + 1 for _, high in ranges)]
    conditions = [*(f"{end_col} >= {low:d}" for low, _ in ranges), "false"]
    return expr(
        _build_binary_search_expr(start_col, list(zip(case_starts, conditions)))
    )
