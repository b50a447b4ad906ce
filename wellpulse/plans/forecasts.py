"""Forecast service request handling: API key authentication, validation and the linear forecast."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.clock import utc_day
from wellpulse.functions.text import parse_iso_date
from wellpulse.operators.rows import explode_range, deduplicate_by_key

# Fixed responses: every well has the same daily trend, and every date the same list of wells.
FIRST_DAY_VOLUME = 100.0
DAILY_GAIN = 2.5
LISTED_WELLS = ("WELL-001", "WELL-002", "WELL-003")

# Validation outcomes and their HTTP status codes, in the order they are checked.
STATUSES = {
    "missing_key": 403,
    "wrong_key": 403,
    "missing_parameter": 422,
    "bad_date": 422,
    "inverted_range": 400,
    "ok": 200,
}

JOIN_BLOCK_DAYS = 32


def validate_requests(requests: DataFrame, api_key: str, *resources: str) -> DataFrame:
    """Validate requests to ``resources``, adding ``reason`` and ``status`` and dropping the API key.

    Raw dates are preserved and also parsed into ``first_day``, ``last_day`` and ``query_date``.
    Values are not trimmed or case-folded, and any well ID is accepted. Supports streaming input
    and does not deduplicate.
    """
    # Comparing digests keeps the valid key out of query plans and event logs.
    digest = hashlib.sha256(api_key.encode()).hexdigest()

    def resource_condition(forecast_sql: str, wells_sql: str) -> Column:
        return F.expr(f"if(resource = 'forecast', {forecast_sql}, {wells_sql})")

    missing_params = "id_well IS NULL OR date_start IS NULL OR date_end IS NULL"
    invalid_dates = "first_day IS NULL OR last_day IS NULL"
    reason = (
        F.when(F.col("api_key").isNull(), "missing_key")
        .when(F.sha2("api_key", 256) != digest, "wrong_key")
        .when(
            resource_condition(missing_params, "date_query IS NULL"),
            "missing_parameter",
        )
        .when(resource_condition(invalid_dates, "query_date IS NULL"), "bad_date")
        .when(resource_condition("last_day < first_day", "false"), "inverted_range")
        .otherwise("ok")
    )
    statuses = F.map_from_arrays(F.lit(list(STATUSES)), F.lit(list(STATUSES.values())))
    date_cols = {
        "first_day": "date_start",
        "last_day": "date_end",
        "query_date": "date_query",
    }
    return (
        requests.filter(F.col("resource").isin(*resources))
        .withColumns(
            {parsed: parse_iso_date(F.col(raw)) for parsed, raw in date_cols.items()}
        )
        .withColumn("reason", reason)
        .withColumn("status", statuses[F.col("reason")])
        .drop("api_key")
    )


def is_accepted() -> Column:
    """Return a predicate matching requests that passed validation."""
    return F.col("status") == STATUSES["ok"]


def forecast_volume(day_offset: Column) -> Column:
    """Return the forecast volume ``day_offset`` days after the start of the requested range."""
    return FIRST_DAY_VOLUME + DAILY_GAIN * day_offset


def days_asked() -> Column:
    """Return the inclusive length of the requested range in days, or null for rejected requests."""
    return F.when(is_accepted(), _days_since_start("last_day") + 1)


def daily_forecasts(
    requests: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Explode accepted requests into one row per day, across ``num_partitions`` if given."""
    days = explode_range(
        requests.filter(is_accepted()),
        F.lit(0),
        _days_since_start("last_day"),
        "days_in",
        num_partitions,
    )
    return days.select(
        "request_id",
        "ts",
        "id_well",
        F.date_add("first_day", "days_in").alias("date"),
        forecast_volume(F.col("days_in")).alias("prod"),
    )


def nested_responses(requests: DataFrame) -> DataFrame:
    """Nest each accepted request's daily forecasts in a ``data`` array, without a shuffle."""

    def build_point(day_offset: Column) -> Column:
        date = F.date_add("first_day", day_offset).cast("string")
        return F.struct(date.alias("date"), forecast_volume(day_offset).alias("prod"))

    data = F.transform(F.sequence(F.lit(0), _days_since_start("last_day")), build_point)
    return requests.filter(is_accepted()).select(
        "request_id", "id_well", data.alias("data")
    )


def well_listings(
    requests: DataFrame, well_ids: tuple[str, ...] = LISTED_WELLS
) -> DataFrame:
    """Build responses to well list requests. The date must be valid but doesn't affect the list."""
    listing = F.transform(
        F.lit(list(well_ids)).cast("array<string>"),
        lambda well: F.struct(well.alias("id_well")),
    )
    query_date = F.when(is_accepted(), F.col("query_date")).alias("query_date")
    responses = deduplicate_by_key(requests, "request_id", "status", query_date)
    return responses.withColumn("listing", F.when(is_accepted(), listing))


def outcomes_by_day(requests: DataFrame) -> DataFrame:
    """Count requests and distinct callers per UTC day, resource and outcome."""
    keys = ["day", "resource", "reason", "status"]
    return (
        deduplicate_by_key(
            requests.withColumn("day", utc_day("ts")), "request_id", "caller_id", *keys
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("caller_id").alias("callers"),
        )
    )


def demand_by_field(requests: DataFrame, wells: DataFrame) -> DataFrame:
    """Aggregate accepted requests by asset and field, grouping unregistered wells separately."""
    days = days_asked().alias("days")
    demand = (
        deduplicate_by_key(
            requests.filter(is_accepted()), "request_id", "id_well", "caller_id", days
        )
        .groupBy("id_well", "caller_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("days").alias("days"),
            F.max("days").alias("longest"),
        )
    )
    well_lookup = wells.select("id_well", "asset", "field", F.lit(True).alias("listed"))
    return (
        demand.join(well_lookup, "id_well", "left")
        .groupBy(F.col("listed").isNotNull().alias("registered"), "asset", "field")
        .agg(
            F.sum("n").alias("requests"),
            F.count_distinct("id_well").alias("well_count"),
            F.count_distinct("caller_id").alias("callers"),
            F.sum("days").alias("days_asked"),
            F.max("longest").alias("longest_days"),
        )
    )


def served_error(requests: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the MAPE and bias of served forecasts per well, over days with positive production.

    Requests for the same well and range get the same response, so each range is scored once and
    weighted by request count. The range join is binned by date to reduce skew from popular wells.
    """

    def block_index(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / JOIN_BLOCK_DAYS)

    range_keys = ["id_well", "first_day", "last_day"]
    ranges = (
        deduplicate_by_key(requests.filter(is_accepted()), "request_id", *range_keys)
        .groupBy(*range_keys)
        .count()
    )
    producing_days = actuals.filter("prod > 0").withColumn(
        "block", block_index("prod_date")
    )
    error = forecast_volume(_days_since_start("prod_date")) - F.col("prod")
    return (
        explode_range(
            ranges, block_index("first_day"), block_index("last_day"), "block"
        )
        .join(producing_days, ["id_well", "block"])
        .filter("prod_date BETWEEN first_day AND last_day")
        .groupBy(*range_keys, "count")
        .agg(
            F.count("*").alias("days"),
            F.sum(100 * F.abs(error) / F.col("prod")).alias("percent"),
            F.sum(error).alias("error"),
        )
        .groupBy("id_well")
        .agg(
            F.expr("sum(count) AS requests"),
            F.expr("sum(count * days) AS scored"),
            F.expr("sum(count * percent) / sum(count * days) AS mape"),
            F.expr("sum(count * error) / sum(count * days) AS bias"),
        )
    )


def _days_since_start(date_col: str) -> Column:
    return F.datediff(date_col, "first_day")
