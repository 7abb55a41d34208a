"""Column expressions that identify, count and format records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    md5,
    overlay,
    sha2,
    shiftright,
    struct,
    substring,
    to_json,
    unhex,
    unix_micros,
)

from coursepulse.schema import EVENT_FIELDS, RECORD_ID


def digest(text: Column | str) -> Column:
    """Return a SHA-256 hash truncated to 16 bytes, for comparing texts of any length."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def event_identity() -> Column:
    """Return a deduplication key that two rows share only if they hold the same event."""
    return to_json(struct(*EVENT_FIELDS), {"timeZone": "UTC"})


def record_identity() -> Column:
    """Return a record's deduplication key, unique even if a recreated topic reuses offsets."""
    return concat_ws(":", *RECORD_ID, unix_micros("arrival_time"))


def stable_uuid(key: Column) -> Column:
    """Derive a deterministic UUID-formatted row id from ``key``, so retries produce the same id."""
    row_id = md5(key)
    for position in (9, 14, 19, 24):
        row_id = overlay(row_id, lit("-"), position, 0)
    return row_id.alias("uuid")


def offset_page() -> Column:
    """Return the record's bucket of 1,024 offsets, which is small enough to collect into a list."""
    return shiftright("record_offset", 10).alias("offset_page")


def offset_word() -> Column:
    """Return the record's bucket of 64 offsets; group by it to use ``count_distinct_offsets``."""
    return shiftright("record_offset", 6).alias("offset_word")


def count_distinct_offsets() -> Column:
    """Return an aggregate that counts distinct offsets within one partition and ``offset_word``.

    It uses a bitmap with one bit per offset, avoiding the extra shuffle of ``COUNT(DISTINCT)``.
    """
    return expr("bit_count(bit_or(shiftleft(1L, int(record_offset & 63))))")


def format_archive_line() -> Column:
    """Format a record as ``(key,value)``, unescaped, with nulls written as ``null``."""
    return expr(
        "concat('(', coalesce(record_key, 'null'), ',', coalesce(record_value, 'null'), ')')"
    )
