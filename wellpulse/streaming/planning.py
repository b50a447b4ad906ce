"""Streaming jobs for forecast requests and production readings, reusing the batch merge logic."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wellpulse.jobs.forecasts import process_forecast_requests
from wellpulse.jobs.production import merge_readings
from wellpulse.sources.store import Store
from wellpulse.streaming.runner import run_into_store


def answer(
    requests: DataFrame,
    api_key: str,
    output_dir: str,
    trigger_interval_s: int | None = None,
) -> Store:
    """Append each forecast request's daily rows, or its rejection, exactly once."""

    def process_batch(store: Store, batch: DataFrame, _: int) -> None:
        process_forecast_requests(store, batch, api_key)

    return run_into_store(
        requests.filter("resource = 'forecast'"),
        output_dir,
        process_batch,
        trigger_interval_s,
    )


def track_production(
    readings: DataFrame,
    read_wells: Callable[[], DataFrame],
    source: str,
    output_dir: str,
    trigger_interval_s: int | None = None,
) -> Store:
    """Upsert readings into the production table, including arbitrarily late corrections.

    The well registry is reloaded for every micro-batch, so new wells do not require a restart.
    """

    def process_batch(store: Store, batch: DataFrame, _: int) -> None:
        merge_readings(store, batch, read_wells(), source)

    return run_into_store(readings, output_dir, process_batch, trigger_interval_s)
