"""Process forecast service requests and write the responses to tables and JSON exports.

API keys are validated first and then dropped, so they never appear in any output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.operators.rows import (
    deduplicate_by_key,
    union_by_name,
    estimate_explode_partitions,
)
from wellpulse.plans import forecasts, serving
from wellpulse.session import truncate_lineage
from wellpulse.sources.merges import (
    filter_new_rows,
    append_new,
    write_revisions,
    taking_in,
)
from wellpulse.sources.store import DayPartitioner, Store, Table

REQUEST_KEY = ("request_id",)
_RAW_REQUEST_SCHEMA = """request_id bigint, ts timestamp, caller_id bigint, id_well string,
    date_start string, date_end string, status int, reason string"""
_RESPONSE_SCHEMA = (
    "request_id bigint, id_well string, data array<struct<date: string, prod: double>>"
)

CALLS = Table(
    "calls",
    f"{_RAW_REQUEST_SCHEMA}, first_day date, last_day date",
    REQUEST_KEY,
    DayPartitioner("ts"),
    ["ts"],
)
QUARANTINE = Table(
    "rejected_calls", _RAW_REQUEST_SCHEMA, REQUEST_KEY, DayPartitioner("ts")
)
FORECASTS = Table(
    "daily_forecasts",
    "request_id bigint, ts timestamp, id_well string, date date, prod double",
    (*REQUEST_KEY, "date"),
    DayPartitioner("ts"),
)
RESPONSES = Table(
    "responses", _RESPONSE_SCHEMA, REQUEST_KEY, format="json", revisable=True
)
REJECTIONS = Table(
    "rejections",
    "request_id bigint, caller_id bigint, id_well string, status int, reason string",
    REQUEST_KEY,
    format="json",
    revisable=True,
)
LISTINGS = Table(
    "well_listings",
    "request_id bigint, status int, query_date date, listing array<struct<id_well: string>>",
    REQUEST_KEY,
    format="json",
    revisable=True,
)
SERVED_RESPONSES = Table(
    "served_responses",
    f"{_RESPONSE_SCHEMA}, missing_days int",
    REQUEST_KEY,
    format="json",
    revisable=True,
)
SERVED_RUNS = Table(
    "served_runs",
    """request_id bigint, ts timestamp, caller_id bigint, run_id bigint, model_version string,
    training_set string""",
    REQUEST_KEY,
    revisable=True,
)


def process_forecast_requests(store: Store, requests: DataFrame, api_key: str) -> None:
    """Append daily forecasts for unprocessed requests and quarantine the rejected ones."""
    validated = forecasts.validate_requests(requests, api_key, "forecast").select(
        CALLS.columns
    )
    with taking_in(store, CALLS, validated) as new_requests:
        append_new(store, QUARANTINE, new_requests.filter(~forecasts.is_accepted()))
        daily_rows = forecasts.daily_forecasts(
            new_requests,
            estimate_explode_partitions(new_requests, forecasts.days_asked()),
        )
        store.append(
            FORECASTS,
            filter_new_rows(store, FORECASTS, daily_rows, like=new_requests),
            rebalance=False,
        )


def summarize_responses(store: Store) -> DataFrame:
    """Return each stored request's status, forecast row count and total forecast production."""
    requests = store.read(CALLS).select("request_id", "status")
    return (
        union_by_name([requests, store.read(FORECASTS).select("request_id", "prod")])
        .groupBy("request_id")
        .agg(
            F.max("status").alias("status"),
            F.count("prod").alias("day_count"),
            F.coalesce(F.sum("prod"), F.lit(0.0)).alias("prod_total"),
        )
    )


def export_responses(store: Store, requests: DataFrame, api_key: str) -> None:
    """Refresh the exports with one JSON line per nested response and one per rejection."""
    validated = _validate_and_deduplicate_requests(requests, api_key)
    accepted = validated.filter(forecasts.is_accepted())
    repartitioned = accepted.repartition(
        estimate_explode_partitions(accepted, forecasts.days_asked())
    )
    write_revisions(store, RESPONSES, forecasts.nested_responses(repartitioned))
    write_revisions(store, REJECTIONS, validated.filter(~forecasts.is_accepted()))


def read_exported_responses(store: Store) -> DataFrame:
    """Read the exported responses and rejections as one row per request."""
    accepted = store.read(RESPONSES).withColumn(
        "status", F.lit(forecasts.STATUSES["ok"])
    )
    responses = union_by_name([accepted, store.read(REJECTIONS)])
    return responses.select("request_id", "status", "id_well", "data")


def export_listings(
    store: Store,
    requests: DataFrame,
    api_key: str,
    wells: tuple[str, ...] = forecasts.LISTED_WELLS,
) -> None:
    """Export responses to well listing requests. Fails on an empty listing or a missing well ID."""
    responses = forecasts.well_listings(
        forecasts.validate_requests(requests, api_key, "wells"), wells
    )
    has_missing_id = F.exists(
        "listing", lambda entry: F.coalesce(entry.id_well, F.lit("")) == ""
    )
    validated_listing = F.when(
        forecasts.is_accepted() & ((F.size("listing") == 0) | has_missing_id),
        F.raise_error(
            "A listing must have at least one well, and every well an id_well"
        ),
    ).otherwise(F.col("listing"))
    write_revisions(store, LISTINGS, responses.withColumn("listing", validated_listing))


def serve_issued_forecasts(
    store: Store, requests: DataFrame, runs: DataFrame, api_key: str
) -> None:
    """Export each response from the run effective on the request date, and record the run used."""
    validated = _validate_and_deduplicate_requests(requests, api_key)
    requests_with_run = serving.with_effective_run(
        validated.filter(forecasts.is_accepted()), runs
    )
    requests_with_run = truncate_lineage(requests_with_run)
    write_revisions(store, SERVED_RUNS, requests_with_run)
    write_revisions(store, SERVED_RESPONSES, serving.responses(requests_with_run, runs))
    write_revisions(store, REJECTIONS, validated.filter(~forecasts.is_accepted()))


def served_responses(store: Store) -> DataFrame:
    """Read the output of ``serve_issued_forecasts`` as one row per request."""
    accepted = store.read(SERVED_RESPONSES).join(
        store.read(SERVED_RUNS).drop("ts"), "request_id"
    )
    accepted = accepted.withColumn("status", F.lit(forecasts.STATUSES["ok"]))
    lineage_cols = ["run_id", "model_version", "training_set"]
    return union_by_name([accepted, store.read(REJECTIONS)]).select(
        "request_id",
        "caller_id",
        "id_well",
        "status",
        *lineage_cols,
        "data",
        "missing_days",
    )


def _validate_and_deduplicate_requests(requests: DataFrame, api_key: str) -> DataFrame:
    value_cols = (
        "ts",
        "caller_id",
        "id_well",
        "status",
        "reason",
        "first_day",
        "last_day",
    )
    return truncate_lineage(
        deduplicate_by_key(
            forecasts.validate_requests(requests, api_key, "forecast"),
            *REQUEST_KEY,
            *value_cols,
        )
    )
