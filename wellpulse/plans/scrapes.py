"""Parse raw scrape responses into metric samples and target health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions import exposition
from wellpulse.functions.clock import HOUR_S, floor_period_index, period_start
from wellpulse.operators.rows import explode_range, deduplicate_by_key
from wellpulse.operators.sequences import with_window_columns
from wellpulse.operators.series import (
    EXTRA_LABELS,
    OPTIONAL_LABELS,
    SERIES,
    get_label_value,
)
from wellpulse.plans.instrumentation import API_JOB, REQUESTS_TOTAL, SCRAPE_INTERVAL_S
from wellpulse.plans.requests import FORECAST_ROUTE, WELLS_ROUTE

STATIC_LABELS = ("service", "env", "component")


def succeeded() -> Column:
    """Check whether a scrape returned HTTP 200 with a non-null body, which may be empty."""
    return F.col("http_status").eqNullSafe(200) & F.col("body").isNotNull()


def max_sample_count() -> Column:
    """Return an upper bound on a scrape's sample count: one per line, plus ``up``."""
    return F.size(F.split(F.coalesce("body", F.lit("")), "\n")) + 1


def parse_samples(scrapes: DataFrame, targets: DataFrame) -> DataFrame:
    """Parse valid lines into samples with the target's static labels, adding ``up`` as line 0."""
    line = F.col("line")
    labelled = scrapes.join(
        targets.select("instance", *STATIC_LABELS), "instance", "left"
    )
    return (
        _content_lines(labelled)
        .filter(exposition.is_sample_line(line))
        .select(
            "scrape_id",
            "line_no",
            exposition.parse_sample_metric(line).alias("metric"),
            exposition.parse_sample_labels(line).alias("labels"),
            exposition.parse_sample_value(line).alias("value"),
            "job",
            "instance",
            "ts",
            *STATIC_LABELS,
        )
    )


def to_series(samples: DataFrame) -> DataFrame:
    """Convert ``parse_samples`` output to the schema for panels and rules, keeping target labels.

    Known labels are promoted to columns. Other labels, additional values of a repeated label and
    non-numeric bucket bounds stay in ``EXTRA_LABELS``, so no sample is dropped and distinct series
    are not merged. Conflicting values for the same series and timestamp resolve to the maximum.
    """
    label_values = {name: get_label_value("labels", name) for name in OPTIONAL_LABELS}
    bound = F.col("le").try_cast("double")
    label_cols = {name: F.col(name) for name in label_values} | {
        "le": F.when(bound.isNotNull(), F.col("le"))
    }
    promoted = F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in label_cols.items())
    )
    return (
        samples.withColumns(label_values)
        .withColumns({"le": bound, EXTRA_LABELS: F.array_except("labels", promoted)})
        .groupBy(*SERIES, EXTRA_LABELS, *STATIC_LABELS, "ts")
        .agg(F.max("value").alias("value"))
    )


def malformed_lines(scrapes: DataFrame) -> DataFrame:
    """Return unparseable lines from successful scrapes, ignoring comments and empty lines."""
    malformed = _content_lines(scrapes).filter(
        ~exposition.is_sample_line(F.col("line"))
    )
    return malformed.select("scrape_id", "line_no", "job", "instance", "ts", "line")


def _content_lines(scrapes: DataFrame) -> DataFrame:
    text = F.when(succeeded(), F.concat(F.lit("up 1\n"), "body")).otherwise("up 0")
    lines = scrapes.select(
        "*", F.posexplode(F.split(text, "\n")).alias("line_no", "line")
    )
    return lines.filter((F.col("line") != "") & ~F.col("line").startswith("#"))


def request_total_changes(scrapes: DataFrame) -> DataFrame:
    """Compute each business route's request total per API scrape and its delta between scrapes.

    The delta is unadjusted: a restart or a truncated response makes it negative. Response bodies
    are reduced to totals map-side to avoid shuffling them.
    """

    def sum_route_requests(route: str) -> Column:
        def add_sample(acc: Column, line: Column) -> Column:
            is_match = line.contains(f'endpoint="{route}"') & exposition.ends_in_number(
                line
            )
            return acc + F.when(
                is_match, exposition.parse_sample_value(line)
            ).otherwise(0.0)

        total = F.aggregate("counters", F.lit(0.0), add_sample)
        return F.struct(F.lit(route).alias("endpoint"), total.alias("total"))

    counters = F.filter(
        F.split("body", "\n"), lambda line: line.startswith(REQUESTS_TOTAL + "{")
    )
    totals = deduplicate_by_key(
        scrapes.filter((F.col("job") == API_JOB) & succeeded()).withColumn(
            "counters", counters
        ),
        "scrape_id",
        "instance",
        "ts",
        F.inline(
            F.array(sum_route_requests(FORECAST_ROUTE), sum_route_requests(WELLS_ROUTE))
        ),
    )
    hour = floor_period_index("ts", HOUR_S)
    order_cols = ["ts", "scrape_id"]
    return with_window_columns(
        totals, ["instance", "endpoint"], hour, order_cols, previous=["total"]
    ).selectExpr(
        "scrape_id",
        "endpoint",
        "instance",
        "ts",
        "total",
        "total - previous.total AS delta",
    )


def up_per_slot(scrapes: DataFrame) -> DataFrame:
    """Return each target's up status for every scrape interval from its first to last scrape."""
    target_cols = ["job", "instance"]
    slot = floor_period_index("ts", SCRAPE_INTERVAL_S).alias("tried")
    attempted_slots = (
        deduplicate_by_key(
            scrapes,
            "scrape_id",
            *target_cols,
            slot,
            succeeded().cast("int").alias("up"),
        )
        .groupBy(*target_cols, "tried")
        .agg(F.count("*").alias("attempts"), F.max("up").alias("up"))
    )
    hour = F.floor(F.col("tried") / (HOUR_S // SCRAPE_INTERVAL_S))
    all_slots = explode_range(
        with_window_columns(
            attempted_slots, target_cols, hour, ["tried"], following=[]
        ),
        F.col("tried"),
        F.coalesce(F.col("following.tried") - 1, "tried"),
        "slot",
    )
    return all_slots.select(
        *target_cols,
        period_start(F.col("slot"), SCRAPE_INTERVAL_S).alias("slot"),
        F.expr("if(slot = tried, attempts, 0) AS attempts"),
        F.expr("if(slot = tried, up, 0) AS up"),
    )
