"""What-if scenarios: engineers' assumptions about wells and the resulting production losses.

Each edit replaces all of a well's assumptions in a scenario or removes the well from it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import DAY_S, floor_period_index, utc_day
from wellpulse.functions.numbers import sum_if
from wellpulse.operators.rows import latest_per_key
from wellpulse.operators.sequences import with_window_columns
from wellpulse.plans.runs import current, points

SCENARIO_WELL_KEY = ("scenario_id", "id_well")
EDIT_ORDER = ("edited_at", "edit_id")
ASSUMPTIONS = ("turn_on_date", "down_from", "down_to")


def holding_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each scenario and well.

    Removals are kept as tombstones so that they supersede older, late-arriving edits.
    """
    return latest_per_key(edits, SCENARIO_WELL_KEY, EDIT_ORDER)


def versions(edits: DataFrame) -> DataFrame:
    """Deduplicate edits and add their version, validity period, change type and changed fields."""
    history = with_window_columns(
        edits.distinct(),
        SCENARIO_WELL_KEY,
        floor_period_index("edited_at", DAY_S),
        EDIT_ORDER,
        totals={"version": F.lit(1)},
        previous=["removed", *ASSUMPTIONS],
        following=[],
    )
    change_type = F.expr(
        "if(removed, 'remove', if(NOT previous.removed, 'update', 'add'))"
    )
    changed_fields = [
        F.when(
            (change_type == "update")
            & ~F.col(name).eqNullSafe(F.col(f"previous.{name}")),
            name,
        )
        for name in ASSUMPTIONS
    ]
    return history.select(
        *edits.columns,
        F.col("version").cast("int"),
        F.col("edited_at").alias("valid_from"),
        F.col("following.edited_at").alias("valid_to"),
        change_type.alias("change"),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
    )


def comparison(edits: DataFrame, runs: DataFrame) -> DataFrame:
    """Split each scenario's base volume into remaining volume, turn-on loss and downtime loss."""
    prod, loss_reason = F.col("prod"), F.col("loss")
    totals = {
        "base_total": F.sum(prod),
        "lost_turn_on": sum_if(loss_reason == "turn_on", prod),
        "lost_downtime": sum_if(loss_reason == "downtime", prod),
        "scenario_total": sum_if(loss_reason.isNull(), prod),
    }
    return (
        _scenario_points(edits, runs)
        .groupBy(*SCENARIO_WELL_KEY)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .groupBy("scenario_id")
        .agg(
            F.count("*").alias("well_count"),
            *(F.sum(name).alias(name) for name in totals),
        )
    )


def daily_curves(edits: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each scenario's daily base volume, scenario volume and cumulative loss."""
    prod = F.col("prod")
    is_lost = F.col("loss").isNotNull()
    scenario_window = Window.partitionBy("scenario_id").orderBy("date")
    return (
        _scenario_points(edits, runs)
        .groupBy("scenario_id", "date")
        .agg(
            F.sum(prod).alias("base_prod"),
            sum_if(~is_lost, prod).alias("scenario_prod"),
            sum_if(is_lost, prod).alias("lost"),
        )
        .withColumn("cumulative_loss", F.sum("lost").over(scenario_window))
        .drop("lost")
    )


def monthly_adoption(edits: DataFrame) -> DataFrame:
    """Count engineers, scenarios and new scenarios per month, with mean scenarios per engineer."""
    month = F.trunc(utc_day("edited_at"), "month").alias("month")
    monthly_activity = edits.select(month, "engineer_id", "scenario_id").distinct()
    first_month = F.min("month").over(Window.partitionBy("scenario_id"))
    scenario_counts = (
        monthly_activity.select("month", "scenario_id")
        .distinct()
        .withColumn("is_new", F.col("month") == first_month)
        .groupBy("month")
        .agg(
            F.count("*").alias("scenarios"), F.count_if("is_new").alias("new_scenarios")
        )
    )
    return (
        monthly_activity.groupBy("month")
        .agg(
            F.count_distinct("engineer_id").alias("engineers"),
            F.count("*").alias("pairs"),
        )
        .join(scenario_counts, "month")
        .withColumn("mean_per_engineer", F.col("pairs") / F.col("engineers"))
        .drop("pairs")
    )


def _scenario_points(edits: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest forecast points for each scenario's wells, with any ``loss`` reason.

    Points are exploded after the join, so the forecast side has only one row per well.
    """
    assumptions = (
        holding_edits(edits)
        .filter("NOT removed")
        .select(*SCENARIO_WELL_KEY, *ASSUMPTIONS)
    )
    base_forecast = current(runs).select("id_well", "points")
    loss_reason = F.expr("""CASE WHEN date < turn_on_date THEN 'turn_on'
                WHEN date BETWEEN down_from AND down_to THEN 'downtime' END""")
    return points(assumptions.join(base_forecast, "id_well")).withColumn(
        "loss", loss_reason
    )
