"""Time arithmetic in UTC, independent of the session time zone.

Arguments are column names or SQL expressions.
"""

from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, lit, timestamp_millis

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def floor_div(dividend: str, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return expr(f"(({dividend}) - pmod({dividend}, {divisor})) div {divisor}")


def period_number(timestamp: str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` from the epoch to ``timestamp``."""
    return floor_div(f"unix_micros({timestamp})", seconds * MICROS_PER_SECOND)


def period_start(timestamp: str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the epoch."""
    micros = f"unix_micros({timestamp})"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {seconds * MICROS_PER_SECOND}))"
    )


def epoch_second(timestamp: str) -> Column:
    """Return epoch seconds: epoch milliseconds divided by 1000, truncated toward zero."""
    return expr(f"unix_millis({timestamp}) div 1000")


def to_utc_date(timestamp: str) -> Column:
    """Return the date of ``timestamp`` in UTC."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def as_utc(timestamp: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime; naive values are assumed to be UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def is_on_days(
    time_col: str,
    days: Iterable[date | str] | None,
    from_millis: Callable[[Column], Column] = timestamp_millis,
) -> Column:
    """Check whether ``time_col`` falls on one of the UTC ``days``; ``None`` matches every row.

    The raw column is compared with each day's bounds to allow predicate pushdown.
    """
    predicate = lit(days is None)
    for day in days or ():
        midnight = int(as_utc(str(day)).timestamp())
        start, end = (
            from_millis(lit(1000 * second))
            for second in (midnight, midnight + SECONDS_PER_DAY)
        )
        predicate |= (col(time_col) >= start) & (col(time_col) < end)
    return predicate
