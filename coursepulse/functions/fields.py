"""Parsers that convert payload strings to typed values, and predicates on event types.

Arguments are column names. Parsers return null for invalid input.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, to_utc_timestamp

PLAY_EVENT = "play_video"
PLAY_EVENTS = (PLAY_EVENT,)

# ISO-8601 date and time. Group 1 is the local timestamp, truncated to milliseconds.
_EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[Tt]\d\d:\d\d(?::\d\d(?:\.\d{1,3})?)?)(?:(?<=\.\d{3})\d{1,6})?"
    r"(?:(?:[Zz]|[+-]\d\d:\d\d(?::\d\d)?)(?:\[[^\]]+\])?)?\z"
)


def parse_user_id(column: str) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits; a plain cast allows spaces."""
    return expr(
        rf"if({column} rlike r'^[+-]?[0-9]+\z', bigint(try_cast({column} AS int)), null)"
    )


def parse_event_time(column: str, zone: str = "UTC") -> Column:
    """Parse ``column`` as a local timestamp in ``zone`` and convert it to UTC.

    An offset or zone name in the input is accepted and ignored. An ambiguous local time resolves
    to the earlier instant, and one in a DST gap is shifted forward by the length of the gap.
    """
    local_time = f"regexp_extract({column}, r'{_EVENT_TIME_PATTERN}', 1)"
    # Casting to timestamp_ntz makes the value count as UTC regardless of the session time zone.
    timestamp_ntz = (
        f"try_cast(replace(left({local_time}, 19), 't', 'T') AS timestamp_ntz)"
    )
    millis = f"int(rpad(substr({local_time}, 21), 3, '0'))"
    timestamp = expr(
        f"timestamp_millis(1000 * unix_timestamp({timestamp_ntz}) + {millis})"
    )
    return timestamp if zone == "UTC" else to_utc_timestamp(timestamp, zone)


def is_play_event(play_events: Sequence[str] = PLAY_EVENTS) -> Column:
    """Check whether the event starts or continues playback; any other type, or null, stops it."""
    return col("event_type").isin(*play_events).eqNullSafe(True)


def is_video() -> Column:
    """Match events for the video topic: the type contains "video", ignoring ASCII case."""
    return col("event_type").rlike("(?i)video")
