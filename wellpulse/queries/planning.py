"""Queries for issued forecasts, their lineage, and the what-if scenarios built on them."""

from pyspark.sql import DataFrame, SparkSession

from wellpulse.jobs import scenarios as scenario_jobs
from wellpulse.jobs.production import (
    INPUT_AUDIT,
    PUBLISHED_FORECASTS,
    audit_inputs,
    publish,
)
from wellpulse.plans import runs, scenarios
from wellpulse.plans.production import get_latest_actuals
from wellpulse.sources.inputs import (
    FORECAST_RUNS,
    SCENARIO_EDITS,
    WELLS,
    read_production_inputs,
)
from wellpulse.sources.store import create_scratch_store


def current_forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each well's latest daily forecast with its provenance."""
    store = create_scratch_store(spark, "published")
    publish(store, FORECAST_RUNS.read(spark, data_dir))
    return store.read(PUBLISHED_FORECASTS)


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest forecasts per month by well, field, asset and overall."""
    return runs.monthly_forecast(
        FORECAST_RUNS.read(spark, data_dir), WELLS.read(spark, data_dir)
    )


def horizon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each well's latest forecast by short, medium and long horizon."""
    return runs.horizon_totals(runs.current(FORECAST_RUNS.read(spark, data_dir)))


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy KPI: MAPE of issued forecasts compared with a last-value baseline."""
    actuals = get_latest_actuals(*read_production_inputs(spark, data_dir))
    return runs.forecast_accuracy(FORECAST_RUNS.read(spark, data_dir), actuals)


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the governance KPI: the share of runs with a model version and training set."""
    return runs.traceability(FORECAST_RUNS.read(spark, data_dir))


def model_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's provenance and forecast totals with its well's previous run."""
    return runs.compare_consecutive_runs(FORECAST_RUNS.read(spark, data_dir))


def forecast_input_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run's input history for later changes and flag runs that need reissuing."""
    store = create_scratch_store(spark, "input-audit")
    audit_inputs(
        store,
        FORECAST_RUNS.read(spark, data_dir),
        *read_production_inputs(spark, data_dir)
    )
    return store.read(INPUT_AUDIT)


def run_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root ancestor of each run, flagging broken and cyclic lineage."""
    return runs.origins(FORECAST_RUNS.read(spark, data_dir))


def training_set_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs and wells that depend on each training set, directly or transitively."""
    return runs.training_set_dependents(FORECAST_RUNS.read(spark, data_dir))


def scenario_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edits into the store and return the current assumptions per scenario and well."""
    store = create_scratch_store(spark, "assumptions")
    scenario_jobs.merge_edits(store, SCENARIO_EDITS.read(spark, data_dir))
    return scenario_jobs.assumptions(store)


def assumption_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored assumption audit trail: author, changes and validity of each version."""
    store = create_scratch_store(spark, "assumption-history")
    scenario_jobs.merge_history(store, SCENARIO_EDITS.read(spark, data_dir))
    return scenario_jobs.read_audit_trail(store)


def scenario_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scenario with the base forecast, splitting losses into turn-on and downtime."""
    edits = SCENARIO_EDITS.read(spark, data_dir)
    return scenarios.comparison(edits, FORECAST_RUNS.read(spark, data_dir))


def scenario_daily_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's daily base volume, scenario volume and cumulative loss."""
    edits = SCENARIO_EDITS.read(spark, data_dir)
    return scenarios.daily_curves(edits, FORECAST_RUNS.read(spark, data_dir))


def scenario_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adoption KPI: the mean number of scenarios edited per engineer each month."""
    return scenarios.monthly_adoption(SCENARIO_EDITS.read(spark, data_dir))
