"""Windowed request aggregates. All measures are additive, so partial aggregates can be merged."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import MICROS_PER_SECOND, MINUTE_S
from wellpulse.operators.ranges import STEP_S, WINDOW_S
from wellpulse.plans.instrumentation import BUCKET_COLUMNS, bucket_conditions
from wellpulse.plans.requests import is_error, is_server_error
from wellpulse.sources.store import DayPartitioner, Table


@dataclass(frozen=True)
class Rollup:
    """Totals grouped by ``labels`` over ``[window_start, window_end)``, sliding by ``slide_s``.

    ``amounts`` returns the per-request expression to sum for each column in ``totals``.
    """

    name: str
    window_s: int
    slide_s: int
    labels: tuple[str, ...]
    totals: tuple[str, ...]
    amounts: Callable[[], list[Column]]

    @property
    def keys(self) -> list[str]:
        return ["window_start", "window_end", *self.labels]

    @property
    def table(self) -> Table:
        columns = [
            "window_start timestamp, window_end timestamp",
            *(f"{label} string" for label in self.labels),
            *(f"{total} bigint" for total in (*self.totals, "batch_id")),
        ]
        layout = {"partition": DayPartitioner("window_end"), "sort_by": ["window_end"]}
        return Table(self.name, ", ".join(columns), self.keys, **layout, revisable=True)

    def of(self, requests_df: DataFrame) -> DataFrame:
        """Aggregate a batch or stream of already deduplicated requests by window and labels."""
        window = F.window("ts", f"{self.window_s} seconds", f"{self.slide_s} seconds")
        sums = [
            F.sum(x.cast("long")).alias(name)
            for name, x in zip(self.totals, self.amounts())
        ]
        window_bounds = ["window.start AS window_start", "window.end AS window_end"]
        totals_df = requests_df.groupBy(window, *self.labels).agg(*sums)
        return totals_df.selectExpr(*window_bounds, *self.labels, *self.totals)

    def added(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates of disjoint sets of requests by window and labels."""
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.totals)
        )


COUNTERS = Rollup(
    name="request_counters",
    window_s=MINUTE_S,
    slide_s=MINUTE_S,
    labels=("method", "endpoint", "status_code"),
    totals=("requests", "errors"),
    amounts=lambda: [F.lit(1), is_error()],
)
HISTOGRAMS = Rollup(
    name="latency_histograms",
    window_s=WINDOW_S,
    slide_s=WINDOW_S,
    labels=("method", "endpoint"),
    totals=("requests", "latency_us", *BUCKET_COLUMNS),
    amounts=lambda: [F.lit(1), F.col("latency_us"), *bucket_conditions().values()],
)
TRAFFIC = Rollup(
    name="sliding_traffic",
    window_s=WINDOW_S,
    slide_s=STEP_S,
    labels=("endpoint",),
    totals=("requests", "server_errors"),
    amounts=lambda: [F.lit(1), is_server_error()],
)
ROLLUPS = {rollup.name: rollup for rollup in (COUNTERS, HISTOGRAMS, TRAFFIC)}


def format_histograms(totals_df: DataFrame) -> DataFrame:
    """Format ``HISTOGRAMS`` totals with the cumulative bucket counts in one array column."""
    return totals_df.select(
        "window_start",
        *HISTOGRAMS.labels,
        F.array(*BUCKET_COLUMNS).alias("bucket_counts"),
        "requests",
        (F.col("latency_us") / MICROS_PER_SECOND).alias("latency_sum_s"),
    )


def compute_traffic_rates(totals_df: DataFrame) -> DataFrame:
    """Compute requests per second and the server error ratio from ``TRAFFIC`` totals."""
    return totals_df.select(
        *TRAFFIC.labels,
        "window_end",
        "requests",
        (F.col("requests") / TRAFFIC.window_s).alias("rps"),
        (F.col("server_errors") / F.col("requests")).alias("error_ratio"),
    )
