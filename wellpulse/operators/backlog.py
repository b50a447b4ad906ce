"""Track the time ranges to recompute after new or late-arriving data."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import MICROS_PER_SECOND
from wellpulse.operators.spans import Span
from wellpulse.session import truncate_lineage


@dataclass(frozen=True)
class Backlog:
    """The time range to recompute: from ``fresh`` for all keys, and earlier for ``late`` keys.

    Times are in microseconds. ``late`` holds the ``_key`` and ``_start`` of each key with late
    data, ``earliest`` is the minimum ``_start``, and ``key`` is the expression for a row's key.
    """

    fresh: int
    earliest: int | None = None
    late: DataFrame | None = None
    key: Column | None = None

    @classmethod
    def after(
        cls, fresh: int, new_rows: DataFrame, column: str, key: Column
    ) -> "Backlog":
        """Start each key's backlog at ``fresh``, or its minimum ``column`` in ``new_rows`` if earlier."""
        late_rows = new_rows.filter(Span(last=fresh - 1).covers(column))
        late_keys = late_rows.groupBy(key.alias("_key")).agg(
            F.unix_micros(F.min(column)).alias("_start")
        )
        late_keys = truncate_lineage(late_keys)
        earliest = late_keys.agg(F.min("_start")).first()[0]
        return cls(fresh) if earliest is None else cls(fresh, earliest, late_keys, key)

    @property
    def span(self) -> Span:
        """The time range that covers the backlog of every key."""
        return Span(first=self.fresh if self.late is None else self.earliest)

    def reaching_back(self, seconds: int) -> "Backlog":
        """Return a backlog that starts ``seconds`` earlier for every key."""
        fresh = Span(first=self.fresh).reaching_back(seconds).first
        if self.late is None:
            return Backlog(fresh)
        late_keys = self.late.withColumn(
            "_start", F.col("_start") - seconds * MICROS_PER_SECOND
        )
        return replace(
            self,
            fresh=fresh,
            earliest=self.earliest - seconds * MICROS_PER_SECOND,
            late=late_keys,
        )

    def covered(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose timestamp ``column`` is in their key's backlog."""
        df = df.filter(self.span.covers(column))
        if self.late is None:
            return df
        return self._with_lead(df, column).filter("_lead >= 0").drop("_lead")

    def preceding(self, df: DataFrame, column: str, seconds: int) -> DataFrame:
        """Return the rows whose timestamp ``column`` is in the ``seconds`` before their key's backlog."""
        if self.late is None:
            return df.filter(self.span.preceding(seconds).covers(column))
        is_in_lookback = F.col("_lead").between(-seconds * MICROS_PER_SECOND, -1)
        return self._with_lead(df, column).filter(is_in_lookback).drop("_lead")

    def _with_lead(self, df: DataFrame, column: str) -> DataFrame:
        offset_micros = F.unix_micros(column) - F.coalesce("_start", F.lit(self.fresh))
        joined = df.withColumn("_key", self.key).join(self.late, "_key", "left")
        return joined.select(*df.columns, offset_micros.alias("_lead"))
