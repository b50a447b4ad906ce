"""Forecast run registry: latest runs, accuracy metrics and lineage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.numbers import is_finite
from wellpulse.operators.ancestry import find_roots, aggregate_inherited_tags
from wellpulse.operators.rows import latest_per_key, union_by_name
from wellpulse.operators.sequences import with_window_columns
from wellpulse.plans.production import roll_up_hierarchy

# Inclusive horizon upper bounds, in days after issue, and the traceability target.
SHORT_TERM_DAYS = 30
MEDIUM_TERM_DAYS = 180
TRACED_TARGET_PCT = 85

RUN_ORDER = ("issued_on", "run_id")
PROVENANCE = ("model_version", "training_set")


def current(runs: DataFrame) -> DataFrame:
    """Return the latest run for each well, even if it has no points."""
    return latest_per_key(runs, ["id_well"], RUN_ORDER)


def points(runs: DataFrame) -> DataFrame:
    """Explode points into ``date`` and ``prod``, dropping null dates and non-finite volumes."""
    exploded = runs.select("*", F.inline("points")).drop("points")
    return exploded.filter(F.col("date").isNotNull() & is_finite(F.col("prod")))


def horizon(days_ahead: Column) -> Column:
    """Classify days after issue as 'short', 'medium' or 'long'; null if zero or negative."""
    return (
        F.when(days_ahead > MEDIUM_TERM_DAYS, "long")
        .when(days_ahead > SHORT_TERM_DAYS, "medium")
        .when(days_ahead > 0, "short")
    )


def daily_volumes(runs: DataFrame) -> DataFrame:
    """Sum forecast volumes by run and date, keeping the run's provenance columns."""
    group_cols = ["run_id", "date", "id_well", "issued_on", *PROVENANCE]
    return points(runs).groupBy(*group_cols).agg(F.sum("prod").alias("prod"))


def monthly_forecast(runs: DataFrame, wells: DataFrame) -> DataFrame:
    """Roll up the latest forecasts per month by well, field, asset and overall."""
    per_well = (
        points(current(runs))
        .groupBy(F.trunc("date", "month").alias("month"), "id_well")
        .agg(F.sum("prod").alias("prod_total"))
    )
    return roll_up_hierarchy(per_well, wells, ["prod_total"])


def horizon_totals(runs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate each run by forecast horizon, keeping ``extra_cols`` in the output."""
    return (
        _future_points(runs)
        .groupBy("id_well", "horizon", "run_id", *extra_cols)
        .agg(
            F.count("*").alias("point_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("prod").alias("prod_total"),
            F.avg("prod").alias("prod_mean"),
        )
    )


def percent_error(estimate_col: str, actual_col: str) -> Column:
    """Aggregate the mean absolute percentage error (MAPE) over rows with a positive actual."""
    error = 100 * F.abs(F.col(estimate_col) - F.col(actual_col)) / F.col(actual_col)
    return F.avg(F.when(F.col(actual_col) > 0, error))


def forecast_accuracy(runs: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare forecast MAPE with a last-value baseline, per model version and horizon."""
    daily_actuals = actuals.selectExpr("id_well", "prod_date AS date", "prod AS actual")
    issue_dates = runs.selectExpr("id_well", "issued_on AS date").distinct()
    well_window = Window.partitionBy("id_well").orderBy(
        "date", F.asc_nulls_last("actual")
    )
    baselines = (
        union_by_name([daily_actuals, issue_dates])
        .withColumn("baseline", F.last("actual", ignorenulls=True).over(well_window))
        .filter("actual IS NULL AND baseline IS NOT NULL")
        .selectExpr("id_well", "date AS issued_on", "baseline")
    )
    return (
        _future_points(runs.join(baselines, ["id_well", "issued_on"]))
        .join(daily_actuals.filter("actual > 0"), ["id_well", "date"])
        .groupBy("model_version", "horizon")
        .agg(
            F.count("*").alias("scored"),
            percent_error("prod", "actual").alias("mape"),
            percent_error("baseline", "actual").alias("baseline_mape"),
        )
        .withColumn("skill", 1 - F.try_divide("mape", "baseline_mape"))
    )


def traceability(runs: DataFrame) -> DataFrame:
    """Compute the share of runs with a model version and training set, per month and overall."""
    has_version = _is_not_blank("model_version")
    has_training_set = _is_not_blank("training_set")
    conditions = {
        "runs": F.lit(True),
        "traced": has_version & has_training_set,
        "no_version": ~has_version,
        "no_training_set": ~has_training_set,
    }
    monthly = runs.groupBy(F.trunc("issued_on", "month").alias("month")).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    overall = monthly.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in conditions)
    )
    return union_by_name([monthly, overall]).selectExpr(
        "*",
        "try_divide(traced, runs) AS coverage",
        f"100 * traced >= {TRACED_TARGET_PCT} * runs AS meets_target",
    )


def compare_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Compare each run with its well's previous run on provenance and totals over shared dates."""
    metadata = runs.select("id_well", *RUN_ORDER, *PROVENANCE)
    run_pairs = (
        with_window_columns(
            metadata, ["id_well"], F.col("issued_on"), RUN_ORDER, previous=PROVENANCE
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "run_id",
            "id_well",
            "previous.run_id AS previous_run_id",
            "NOT model_version <=> previous.model_version AS version_changed",
            "NOT training_set <=> previous.training_set AS training_changed",
        )
    )
    pair_members = run_pairs.selectExpr(
        "run_id", "explode(array(run_id, previous_run_id)) AS side"
    )
    overlap_totals = (
        points(pair_members.join(runs.selectExpr("run_id AS side", "points"), "side"))
        .groupBy("run_id", "date")
        .agg(
            F.expr("sum(if(side != run_id, prod, NULL)) AS previous"),
            F.expr("sum(if(side = run_id, prod, NULL)) AS new"),
        )
        .filter("previous IS NOT NULL AND new IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("shared_days"),
            F.sum("previous").alias("previous_total"),
            F.sum("new").alias("new_total"),
        )
    )
    return run_pairs.join(overlap_totals, "run_id", "left").fillna(
        0, overlap_totals.columns
    )


def origins(runs: DataFrame) -> DataFrame:
    """Find the root ancestor of each run, flagging broken and cyclic lineage."""
    roots = find_roots(runs.selectExpr("run_id AS id", "parent_run_id AS parent"))
    return roots.selectExpr("id AS run_id", "status", "root AS root_run_id", "depth")


def training_set_dependents(runs: DataFrame) -> DataFrame:
    """Count the runs and wells that depend on each training set, directly or transitively."""
    nodes = runs.select(
        F.col("run_id").alias("id"),
        F.col("parent_run_id").alias("parent"),
        F.when(_is_not_blank("training_set"), F.col("training_set")).alias("tag"),
        F.col("id_well").alias("kind"),
        F.col("issued_on").alias("latest"),
    )
    direct_counts = nodes.groupBy("tag").agg(F.count("*").alias("direct_runs"))
    wells_by_tag = aggregate_inherited_tags(nodes).groupBy("tag")
    affected_counts = wells_by_tag.agg(
        F.sum("n").alias("affected_runs"),
        F.count("*").alias("affected_wells"),
        F.max("latest").alias("latest_issue"),
    )
    return direct_counts.join(affected_counts, "tag").withColumnRenamed(
        "tag", "training_set"
    )


def _future_points(runs: DataFrame) -> DataFrame:
    classified = points(runs).withColumn(
        "horizon", horizon(F.datediff("date", "issued_on"))
    )
    return classified.filter("date > issued_on")


def _is_not_blank(column: str) -> Column:
    return F.coalesce(F.trim(column), F.lit("")) != ""
