"""Queries for forecast service requests."""

from pyspark.sql import DataFrame, SparkSession

from wellpulse.jobs import forecasts as jobs
from wellpulse.plans import forecasts
from wellpulse.plans.production import get_latest_actuals
from wellpulse.sources.inputs import (
    API_REQUESTS,
    FORECAST_RUNS,
    WELLS,
    read_production_inputs,
)
from wellpulse.sources.store import create_scratch_store

# Placeholder API key for sample deployments. Production deployments pass their own.
SAMPLE_KEY = "sample-key"


def forecast_batch_job(
    spark: SparkSession, data_dir: str, api_key: str = SAMPLE_KEY
) -> DataFrame:
    """Store and return the daily linear forecast for each accepted request."""
    store = create_scratch_store(spark, "forecasts")
    jobs.process_forecast_requests(store, API_REQUESTS.read(spark, data_dir), api_key)
    return store.read(jobs.FORECASTS).drop("ts")


def forecast_response_export(
    spark: SparkSession, data_dir: str, api_key: str = SAMPLE_KEY
) -> DataFrame:
    """Export each forecast request's status and nested response as JSON and read them back."""
    store = create_scratch_store(spark, "responses")
    jobs.export_responses(store, API_REQUESTS.read(spark, data_dir), api_key)
    return jobs.read_exported_responses(store)


def issued_forecast_serving_job(
    spark: SparkSession, data_dir: str, api_key: str = SAMPLE_KEY
) -> DataFrame:
    """Serve each forecast request from the model run effective on its date, including lineage."""
    store = create_scratch_store(spark, "served")
    runs = FORECAST_RUNS.read(spark, data_dir)
    jobs.serve_issued_forecasts(
        store, API_REQUESTS.read(spark, data_dir), runs, api_key
    )
    return jobs.served_responses(store)


def wells_listing_job(
    spark: SparkSession, data_dir: str, api_key: str = SAMPLE_KEY
) -> DataFrame:
    """Export the response to each well listing request as JSON and read it back."""
    store = create_scratch_store(spark, "listings")
    jobs.export_listings(store, API_REQUESTS.read(spark, data_dir), api_key)
    return store.read(jobs.LISTINGS)


def request_rejection_report(
    spark: SparkSession, data_dir: str, api_key: str = SAMPLE_KEY
) -> DataFrame:
    """Report API key authentication and validation outcomes by day, resource and reason."""
    requests = API_REQUESTS.read(spark, data_dir)
    return forecasts.outcomes_by_day(
        forecasts.validate_requests(requests, api_key, "forecast", "wells")
    )


def served_forecast_error(
    spark: SparkSession, data_dir: str, api_key: str = SAMPLE_KEY
) -> DataFrame:
    """Compute the error and bias of served linear forecasts against actuals, per well."""
    actuals = get_latest_actuals(*read_production_inputs(spark, data_dir))
    return forecasts.served_error(
        _load_forecast_calls(spark, data_dir, api_key), actuals
    )


def forecast_demand_by_field(
    spark: SparkSession, data_dir: str, api_key: str = SAMPLE_KEY
) -> DataFrame:
    """Aggregate forecast requests by asset and field, including requests for unknown wells."""
    return forecasts.demand_by_field(
        _load_forecast_calls(spark, data_dir, api_key), WELLS.read(spark, data_dir)
    )


def _load_forecast_calls(spark: SparkSession, data_dir: str, api_key: str) -> DataFrame:
    return forecasts.validate_requests(
        API_REQUESTS.read(spark, data_dir), api_key, "forecast"
    )
