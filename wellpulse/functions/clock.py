"""Time arithmetic on the UTC epoch, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400


def micros_to_timestamp(micros: int) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.timestamp_micros(F.lit(micros))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to ``ts``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def floor_period_index(ts: Column | str, period_s: int) -> Column:
    """Return the index of the last period boundary at or before ``ts``."""
    return F.floor(F.unix_seconds(ts) / period_s)


def ceil_period_index(ts: Column | str, period_s: int) -> Column:
    """Return the index of the first period boundary at or after ``ts``."""
    return floor_period_index(F.timestamp_micros(F.unix_micros(ts) - 1), period_s) + 1


def floor_period_index_sql(micros_expr: str, period_s: int) -> str:
    """Build the SQL equivalent of ``floor_period_index`` for an epoch-microsecond expression."""
    period_micros = f"{period_s * MICROS_PER_SECOND}L"
    return (
        f"(({micros_expr} - pmod({micros_expr}, {period_micros})) div {period_micros})"
    )


def period_start(period_index: Column, period_s: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(period_index * period_s)


def floor_time(ts: Column | str, period_s: int) -> Column:
    """Round ``ts`` down to a multiple of ``period_s`` seconds."""
    return period_start(floor_period_index(ts, period_s), period_s)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(floor_period_index(ts, DAY_S).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in integer microseconds, which sum exactly, unlike float seconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in seconds, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND
