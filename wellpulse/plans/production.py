"""Actual well production: reading validation, and totals and trends over the valid readings.

Window partitions hold at most one row per calendar day, regardless of the number of readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.numbers import is_finite
from wellpulse.operators.rows import explode_range

HIERARCHY = ("asset", "field", "id_well")
LEVELS = ("well", "field", "asset", "total")
MEASUREMENTS = ("prod", "hours_on", "pressure_bar")


def has_valid_volume() -> Column:
    """Return whether ``prod`` is finite and non-negative. Zero is valid for a shut-in well."""
    return is_finite(F.col("prod")) & (F.col("prod") >= 0)


def with_defect(readings: DataFrame, wells: DataFrame) -> DataFrame:
    """Add ``defect``, the first validation check that each reading fails, or null if valid."""
    defect = (
        F.when(F.col("id_well").isNull() | F.col("prod_date").isNull(), "missing_key")
        .when(F.col("listed").isNull(), "unknown_well")
        .when(~has_valid_volume().eqNullSafe(True), "bad_volume")
    )
    registered_wells = wells.select("id_well", F.lit(True).alias("listed"))
    joined = readings.join(registered_wells, "id_well", "left")
    return joined.select(*readings.columns, defect.alias("defect"))


def get_latest_actuals(readings: DataFrame, wells: DataFrame) -> DataFrame:
    """Return the most recently loaded valid reading per registered well and day."""
    latest_values = [F.max_by(name, "reading_id").alias(name) for name in MEASUREMENTS]
    return (
        readings.filter(F.col("prod_date").isNotNull() & has_valid_volume())
        .groupBy("id_well", "prod_date")
        .agg(F.max("reading_id").alias("reading_id"), *latest_values)
        .join(wells.select("id_well"), "id_well")
    )


def roll_up_hierarchy(
    per_well: DataFrame, wells: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Roll up rows keyed by ``month`` and ``id_well`` to well, field, asset and overall totals.

    ``level`` distinguishes a subtotal from the group of wells whose field or asset is null.
    """
    level_index = sum(F.grouping(name) for name in HIERARCHY)
    grouping_sets = [["month", *HIERARCHY[:depth]] for depth in range(len(LEVELS))]
    return (
        per_well.join(wells.select(*HIERARCHY), "id_well")
        .groupingSets(grouping_sets, "month", *HIERARCHY)
        .agg(
            F.lit(list(LEVELS))[level_index].alias("level"),
            *(F.sum(name).alias(name) for name in measures),
            F.count("*").alias("well_count"),
        )
        .select("month", "level", *HIERARCHY, *measures, "well_count")
    )


def monthly_totals(actuals: DataFrame, wells: DataFrame) -> DataFrame:
    """Sum the output of ``get_latest_actuals`` by month at every hierarchy level."""
    per_well = actuals.groupBy(
        F.trunc("prod_date", "month").alias("month"), "id_well"
    ).agg(F.sum("prod").alias("prod_total"), F.count("*").alias("well_days"))
    return roll_up_hierarchy(per_well, wells, ["prod_total", "well_days"])


def asset_trends(actuals: DataFrame, wells: DataFrame) -> DataFrame:
    """Return zero-filled daily asset totals with a 30-day mean, running total and 365-day lag."""
    asset_window = Window.partitionBy("asset").orderBy("date")
    daily_totals = (
        actuals.join(wells.select("id_well", "asset"), "id_well")
        .groupBy("asset", F.col("prod_date").alias("date"))
        .agg(F.sum("prod").alias("prod"), F.count("*").alias("wells"))
        .withColumn("gap", F.datediff(F.lead("date").over(asset_window), "date") - 1)
    )
    gap_filled = explode_range(
        daily_totals, F.lit(0), F.coalesce("gap", F.lit(0)), "later"
    ).selectExpr(
        "asset",
        "date_add(date, later) AS date",
        "if(later = 0, prod, 0) AS prod_total",
        "if(later = 0, wells, 0) AS well_count",
    )
    return gap_filled.select(
        "*",
        F.avg("prod_total").over(asset_window.rowsBetween(-29, 0)).alias("mean_30d"),
        F.sum("prod_total").over(asset_window).alias("cumulative"),
        F.lag("prod_total", 365).over(asset_window).alias("year_ago"),
    )


def linear_trends(actuals: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Fit a least-squares line to each well's last ``lookback_days`` days of ``actuals``."""
    return (
        actuals.withColumn(
            "last_date", F.max("prod_date").over(Window.partitionBy("id_well"))
        )
        .withColumn("x", F.datediff("prod_date", "last_date"))
        .filter(F.col("x") > -lookback_days)
        .groupBy("id_well", "last_date")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.regr_intercept("prod", "x").alias("level"),
            F.regr_slope("prod", "x").alias("slope"),
        )
        .filter("day_count >= 2")
        .withColumn("prod_in_30_days", F.expr("greatest(0D, level + 30 * slope)"))
    )
