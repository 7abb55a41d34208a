"""Native Spark expressions for text spans, using zero-based, end-exclusive code point offsets.

Spark's regex functions do not return match positions, and ``substring`` scans from the start of the
text. These expressions run in near-linear time even on long texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

PAGE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-negative integer array with a Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(numbers: Column) -> Column:
        steps = sequence(lit(0), F.length(F.bin(size(numbers))) - 1)
        return aggregate(steps, numbers, scan_step)

    return let(values.cast("array<int>"), scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping, non-empty matches."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = zip_with(matches, running(lengths, lambda a, b: a + b), build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def find_gaps(text: Column, spans: Column) -> Column:
    """Return the ``start`` and ``value`` of the gap before each span and after the last one.

    Spans must be sorted and may overlap; a gap covered by other spans is empty.
    """
    max_ends = running(transform(spans, lambda span: span["end"]), greatest)
    starts = concat(array(lit(0)), max_ends)
    ends = concat(transform(spans, lambda span: span["start"]), array(F.length(text)))

    def extract_gap(pages: Column, start: Column, end: Column) -> Column:
        length = greatest(end - start, lit(0))
        gap_pages = F.slice(
            pages, (start / PAGE).cast("int") + 1, (length / PAGE).cast("int") + 2
        )
        value = substring(array_join(gap_pages, ""), start % PAGE + 1, length)
        return struct(start.alias("start"), value.alias("value"))

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{PAGE}}}+"), 0),
        lambda pages: zip_with(
            starts, ends, lambda start, end: extract_gap(pages, start, end)
        ),
    )
