"""Time ranges, stored as plain integers so that their filters are pushed down to the file scan."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import MICROS_PER_SECOND, micros_to_timestamp

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the epoch, treating naive datetimes as UTC."""
    return (timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - EPOCH) // timedelta(
        microseconds=1
    )


MIN_MICROS = to_micros(datetime.min)
MAX_MICROS = to_micros(datetime.max)


@dataclass(frozen=True)
class Span:
    """A time range from ``first`` to ``last`` inclusive, in microseconds since the epoch."""

    first: int = MIN_MICROS
    last: int = MAX_MICROS

    @property
    def is_empty(self) -> bool:
        return self.first > self.last

    def covers(self, column: str) -> Column:
        """Build a predicate that checks whether the timestamp ``column`` is within the span."""
        condition = F.lit(True)
        if self.first > MIN_MICROS:
            condition &= F.col(column) >= micros_to_timestamp(self.first)
        if self.last < MAX_MICROS:
            condition &= F.col(column) <= micros_to_timestamp(self.last)
        return condition

    def reaching_back(self, seconds: int) -> "Span":
        """Return the span extended to start ``seconds`` earlier."""
        return Span(
            max(self.first - seconds * MICROS_PER_SECOND, MIN_MICROS), self.last
        )

    def preceding(self, seconds: int) -> "Span":
        """Return the span covering the ``seconds`` immediately before this one."""
        return Span(self.reaching_back(seconds).first, self.first - 1)

    def hull(self, other: "Span") -> "Span":
        """Return the smallest span that contains both spans."""
        return Span(min(self.first, other.first), max(self.last, other.last))

    def overlap(self, other: "Span") -> "Span":
        """Return the intersection of the two spans."""
        return Span(max(self.first, other.first), min(self.last, other.last))

    def steps(self, step_s: int) -> tuple[int, int]:
        """Return the indices of the first and last multiple of ``step_s`` seconds within the span."""
        step_micros = step_s * MICROS_PER_SECOND
        return -(-self.first // step_micros), self.last // step_micros


UNBOUNDED_SPAN = Span()
EMPTY_SPAN = Span(MAX_MICROS, MIN_MICROS)


def day_span(day: date) -> Span:
    """Return the span covering a full UTC day."""
    return Span(
        *(
            to_micros(datetime.combine(day, time_of_day))
            for time_of_day in (time.min, time.max)
        )
    )


def time_span(df: DataFrame, column: str = "ts") -> Span:
    """Return the span from the minimum to the maximum of a timestamp column. Runs a small aggregation."""
    first, last = df.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return EMPTY_SPAN if first is None else Span(first, last)
