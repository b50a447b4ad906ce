"""Queries for production history and the models trained on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellpulse.jobs import models
from wellpulse.jobs import production as jobs
from wellpulse.plans import production, runs
from wellpulse.sources.inputs import FORECAST_RUNS, read_production_inputs
from wellpulse.sources.store import create_scratch_store

# Default train/test cutoff. Models are evaluated on the days after this date.
BACKTEST_CUTOFF = date(2026, 2, 15)


def production_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings and return their status: current, superseded or quarantined with a reason."""
    store = create_scratch_store(spark, "production")
    jobs.ingest(store, *read_production_inputs(spark, data_dir), source=data_dir)
    return jobs.get_reading_statuses(store)


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly production by well, field, asset and overall."""
    readings, wells = read_production_inputs(spark, data_dir)
    return production.monthly_totals(
        production.get_latest_actuals(readings, wells), wells
    )


def production_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily production with its 30-day mean, total and prior-year value."""
    readings, wells = read_production_inputs(spark, data_dir)
    return production.asset_trends(
        production.get_latest_actuals(readings, wells), wells
    )


def well_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each well's last 90 days of production."""
    return production.linear_trends(
        production.get_latest_actuals(*read_production_inputs(spark, data_dir))
    )


def production_model_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest the decline model on the 30 days after ``cutoff``.

    The result includes the last-value baseline and actuals.
    """
    store = create_scratch_store(spark, "backtest")
    models.backtest(store, *read_production_inputs(spark, data_dir), cutoff)
    return store.read(models.BACKTEST).drop(*runs.PROVENANCE)


def forecast_uncertainty_bands(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Return low, middle and high volume estimates and actuals for the 30 days after ``cutoff``."""
    store = create_scratch_store(spark, "bands")
    models.estimate_bands(store, *read_production_inputs(spark, data_dir), cutoff)
    return store.read(models.BANDS).drop(*runs.PROVENANCE)


def base_forecast_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue a new run for each well and return its totals per horizon with lineage columns."""
    existing_runs = FORECAST_RUNS.read(spark, data_dir)
    store = create_scratch_store(spark, "base-forecast")
    models.issue_forecasts(
        store, *read_production_inputs(spark, data_dir), existing_runs
    )
    lineage_cols = ["issued_on", *runs.PROVENANCE, "parent_run_id", "basis"]
    return runs.horizon_totals(store.read(models.ISSUED_RUNS), lineage_cols)
