"""Production model: per-well decline curves with empirical prediction intervals.

A well's rate is its volume normalized to 24 operating hours. The log rate is fitted by weighted
linear regression, with recent days weighted most. Short histories give unreliable slopes, so
each slope is shrunk towards a fleet prior conditioned on the well's pressure trend.

The fit needs only per-well sufficient statistics, so training is one aggregation over the history.
"""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.numbers import is_finite
from wellpulse.operators.rows import explode_range, estimate_explode_partitions
from wellpulse.session import truncate_lineage

MODEL_VERSION = "weighted-decline-1"

HALF_LIFE_DAYS = 60
# Sum of squared day deviations at which a well's own slope and the fleet prior have equal
# weight. This corresponds to about five weeks of readings.
SLOPE_PRIOR_WEIGHT = 4_000.0
# Limits that keep forecasts finite for any input. They are saved with each model.
MAX_DAILY_CHANGE = 0.05
MAX_RATE = 1e100
# Decline curves flatten over time: the decline rate halves after this many days.
FLATTENING_DAYS = 1_500
# Rounding makes the stored curves independent of floating-point summation order.
DECIMALS = 9

BAND_PERCENTILES = (10, 50, 90)
HOLDOUT_DAYS = 30
STAGE_DAYS = 10
# Prior weights, as pseudo-counts of days. Each stage's ratios are shrunk towards the pooled ratios,
# which are in turn shrunk towards a wide prior. With no history, only that prior applies.
STAGE_PRIOR_DAYS = 200
POOLED_PRIOR_DAYS = 2
PRIOR_RATIOS = (0.5, 1.0, 1.5)


def fit_curves(actuals: DataFrame) -> DataFrame:
    """Fit a decline curve for every well in ``actuals``.

    ``rate`` is the fitted rate on ``last_date``, the well's latest day, or 0 if it never produced.
    ``slope`` is the daily change in log rate. ``uptime`` is the fraction of time the well was
    operating, and ``last_volume`` is the naive (last value) baseline forecast.
    A curve is ``limited`` if it was clamped by ``MAX_DAILY_CHANGE`` or ``MAX_RATE``.
    """
    well_stats = truncate_lineage(_aggregate_regression_stats(actuals))
    well_slope = F.try_divide("xy", "xx")
    well_pressure_slope = F.try_divide("xp", "xx_p")
    has_enough_history = F.least("xx", "xx_p") >= SLOPE_PRIOR_WEIGHT
    fleet_stats = well_stats.agg(
        F.try_divide(F.sum("xy"), F.sum("xx")),
        F.try_divide(F.sum("xp"), F.sum("xx_p")),
        F.regr_slope(
            F.when(has_enough_history, well_slope),
            F.round(well_pressure_slope, DECIMALS),
        ),
    ).first()
    fleet_slope, fleet_pressure_slope, pressure_coef = (
        value or 0.0 for value in fleet_stats
    )

    def shrink_slope(
        products_col: str, squares_col: str, prior: Column | float
    ) -> Column:
        sum_squares, sum_products = (
            F.coalesce(name, F.lit(0.0)) for name in (squares_col, products_col)
        )
        return (sum_products + SLOPE_PRIOR_WEIGHT * prior) / (
            sum_squares + SLOPE_PRIOR_WEIGHT
        )

    prior_slope = fleet_slope + pressure_coef * (
        shrink_slope("xp", "xx_p", fleet_pressure_slope) - fleet_pressure_slope
    )
    limit = F.lit(MAX_DAILY_CHANGE)
    slope = F.greatest(-limit, F.least(limit, shrink_slope("xy", "xx", prior_slope)))
    rate = F.exp(F.round(F.col("mean_y") - F.col("slope") * F.col("mean_x"), DECIMALS))
    return well_stats.withColumn("slope", F.round(slope, DECIMALS)).select(
        "id_well",
        "first_date",
        "last_date",
        F.least(F.coalesce(rate, F.lit(0.0)), F.lit(MAX_RATE)).alias("rate"),
        "slope",
        F.round("uptime", DECIMALS).alias("uptime"),
        "last_volume",
        ((F.abs("slope") >= limit) | (rate > MAX_RATE))
        .eqNullSafe(True)
        .alias("limited"),
    )


def predict_rate(day: Column | str) -> Column:
    """Predict the 24-hour volume on ``day`` from a row of ``fit_curves``."""
    effective_days = FLATTENING_DAYS * F.log1p(
        F.datediff(day, "last_date") / FLATTENING_DAYS
    )
    return F.col("rate") * F.exp(F.col("slope") * effective_days)


def fit_band_ratios(actuals: DataFrame) -> list[list[float]]:
    """Estimate ``BAND_PERCENTILES`` of actual volume / forecast rate per ten-day horizon stage.

    Each well's last 30 days, or the second half of a shorter history, are held out and forecast
    from the earlier days, so the bands include model error. Every holdout day is counted.
    """
    well_window = Window.partitionBy("id_well")
    first_date = F.min("prod_date").over(well_window)
    last_date = F.max("prod_date").over(well_window)
    holdout_days = F.least(
        F.ceil(F.datediff(last_date, first_date) / 2), F.lit(HOLDOUT_DAYS)
    )
    history = actuals.withColumn(
        "ahead", F.datediff("prod_date", last_date) + holdout_days
    )
    # Quantize ratios to relative steps of 0.1% to bound the percentile aggregation's memory use.
    ratio = F.exp(F.rint(1000 * (F.log("prod") - F.log("forecast"))) / 1000)
    stages = (
        history.filter("ahead > 0")
        .join(fit_curves(history.filter("ahead <= 0")), "id_well")
        .withColumns(
            {
                "forecast": predict_rate("prod_date"),
                "stage": _horizon_stage(F.col("ahead")),
            }
        )
        .filter("forecast > 0")
        .rollup("stage")
        .agg(
            F.count("*"),
            F.percentile(_clamp_to_finite(ratio), [p / 100 for p in BAND_PERCENTILES]),
        )
    )
    stage_stats = {stage: (count, ratios) for stage, count, ratios in stages.collect()}

    def shrink_ratios(
        stage: int | None, priors: Sequence[float], prior_days: int
    ) -> list[float]:
        count, ratios = stage_stats.get(stage, (0, priors))
        weight = count / (count + prior_days)
        return [
            weight * observed + (1 - weight) * prior
            for observed, prior in zip(ratios, priors)
        ]

    pooled = shrink_ratios(None, PRIOR_RATIOS, POOLED_PRIOR_DAYS)
    return [
        shrink_ratios(i, pooled, STAGE_PRIOR_DAYS)
        for i in range(HOLDOUT_DAYS // STAGE_DAYS)
    ]


def forecast_volumes(
    curves: DataFrame, cutoff: date, horizon_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast daily ``predicted`` and ``baseline`` after ``cutoff`` for wells with recent data."""
    recent_curves = curves.filter(F.datediff(F.lit(cutoff), "last_date") < horizon_days)
    day = F.date_add(F.lit(cutoff), "ahead")
    return explode_range(recent_curves, F.lit(1), F.lit(horizon_days), "ahead").select(
        "id_well",
        "ahead",
        day.alias("date"),
        predict_rate(day).alias("predicted"),
        F.col("last_volume").alias("baseline"),
    )


def with_bands(forecast: DataFrame, band_ratios: list[list[float]]) -> DataFrame:
    """Add ``p10``, ``p50`` and ``p90`` to the output of ``forecast_volumes``.

    Days beyond the last stage reuse its ratios.
    """
    ratios = F.lit(band_ratios)[
        F.least(_horizon_stage(F.col("ahead")), F.lit(len(band_ratios) - 1))
    ]
    return forecast.withColumns(
        {
            f"p{p}": _clamp_to_finite(F.col("predicted") * ratios[i])
            for i, p in enumerate(BAND_PERCENTILES)
        }
    )


def with_actuals(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Add ``actual``, the well's volume on ``date``, or null if there is none."""
    volumes = actuals.selectExpr("id_well", "prod_date AS date", "prod AS actual")
    return forecast.join(volumes, ["id_well", "date"], "left")


def build_base_forecasts(
    curves: DataFrame,
    wells: DataFrame,
    runs: DataFrame,
    issued_on: date,
    horizon_days: int,
) -> DataFrame:
    """Return each run with its well's uptime-adjusted forecast volumes as ``points``.

    A well without history starts on its turn-on date and uses its field's average curve, falling
    back to the fleet average. ``basis`` records whether the well, field or fleet curve was used.

    The points are built after all joins because Spark estimates one element per array and would
    otherwise broadcast them.
    """
    history_days = F.datediff("last_date", "first_date")
    avg_curve = F.struct(
        F.exp(F.avg(F.log("rate") - F.col("slope") * history_days)).alias("rate"),
        F.avg("slope").alias("slope"),
        F.avg("uptime").alias("uptime"),
    )
    producers = curves.filter("rate > 0")
    field_curves = (
        producers.join(wells, "id_well")
        .groupBy("field")
        .agg(avg_curve.alias("of_field"))
    )
    well_curves = curves.select(
        "id_well", "last_date", F.struct("rate", "slope", "uptime").alias("own")
    )
    issue_date = F.lit(issued_on)
    basis = F.expr(
        "if(own IS NULL, if(of_field IS NULL, 'fleet', 'field'), 'well') AS basis"
    )
    run_curves = (
        wells.join(well_curves, "id_well", "left")
        .join(field_curves, "field", "left")
        .withColumn(
            "curve", F.coalesce("own", "of_field", producers.agg(avg_curve).scalar())
        )
        .withColumn("last_date", F.coalesce("last_date", "turn_on_date", issue_date))
        .select("id_well", "last_date", "curve.*", basis)
        .join(runs, "id_well")
        .repartition(estimate_explode_partitions(wells, F.lit(horizon_days)), "id_well")
    )

    def build_point(days_ahead: Column) -> Column:
        day = F.date_add(issue_date, days_ahead)
        volume = F.when(day >= F.col("last_date"), predict_rate(day) * F.col("uptime"))
        return F.struct(day.alias("date"), F.coalesce(volume, F.lit(0.0)).alias("prod"))

    points = F.transform(F.sequence(F.lit(1), F.lit(horizon_days)), build_point)
    return run_curves.filter(F.lit(horizon_days > 0)).select(
        *runs.columns, "basis", issue_date.alias("issued_on"), points.alias("points")
    )


def _clamp_to_finite(value: Column) -> Column:
    """Replace null with 0 and cap overflows at the largest finite float."""
    return F.least(F.coalesce(value, F.lit(0.0)), F.lit(sys.float_info.max))


def _horizon_stage(days_ahead: Column) -> Column:
    return F.floor((days_ahead - 1) / STAGE_DAYS).cast("int")


def _aggregate_regression_stats(actuals: DataFrame) -> DataFrame:
    """Compute weighted means and centered sums of squares and cross-products per well.

    In the column names, x is the day offset, y the log rate and p the log pressure.
    """
    last_date = F.max("prod_date").over(Window.partitionBy("id_well"))
    features = (
        actuals.withColumn("x", F.datediff("prod_date", last_date).cast("double"))
        .withColumn("hours", F.expr("if(hours_on BETWEEN 1 AND 24, hours_on, 24)"))
        .withColumns(
            {
                "weight": F.pow(0.5, -F.col("x") / HALF_LIFE_DAYS),
                "y": F.log("prod") - F.log(F.col("hours") / 24),
                "p": F.when(is_finite(F.col("pressure_bar")), F.log("pressure_bar")),
            }
        )
    )

    def weighted_sum(term: str, non_null_col: str) -> str:
        return f"sum(if({non_null_col} IS NULL, NULL, weight * {term}))"

    def weighted_mean(term: str, non_null_col: str) -> str:
        return f"try_divide({weighted_sum(term, non_null_col)}, {weighted_sum('1', non_null_col)})"

    def centered_product_sum(term: str, non_null_col: str) -> str:
        return f"{weighted_sum(f'x * {term}', non_null_col)} - {weighted_sum('x', non_null_col)} * {weighted_mean(term, non_null_col)}"

    agg_exprs = {
        "first_date": "min(prod_date)",
        "last_date": "max(prod_date)",
        "last_volume": "max_by(prod, prod_date)",
        "uptime": weighted_mean("if(prod > 0, hours / 24, 0)", "x"),
        "mean_x": weighted_mean("x", "y"),
        "mean_y": weighted_mean("y", "y"),
        "xx": centered_product_sum("x", "y"),
        "xy": centered_product_sum("y", "y"),
        "xx_p": centered_product_sum("x", "p"),
        "xp": centered_product_sum("p", "p"),
    }
    return features.groupBy("id_well").agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
