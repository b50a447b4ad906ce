"""Serve forecast requests from issued model runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import utc_day
from wellpulse.operators.rows import union_by_name
from wellpulse.plans.forecasts import days_asked
from wellpulse.plans.runs import PROVENANCE, points


def with_effective_run(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ID and provenance of the well's latest run as of each request's UTC day, if any.

    Requests and runs are first reduced to one row per well and day to avoid skew on popular wells.
    """
    join_keys = ["id_well", "day"]
    requests = requests.withColumn("day", utc_day("ts"))
    daily_runs = runs.groupBy("id_well", F.col("issued_on").alias("day")).agg(
        F.max_by(F.struct("run_id", *PROVENANCE), "run_id").alias("issued")
    )
    well_window = Window.partitionBy("id_well").orderBy("day")
    effective_runs = (
        union_by_name([daily_runs, requests.select(join_keys).distinct()])
        .withColumn("run", F.last("issued", ignorenulls=True).over(well_window))
        .filter("issued IS NULL")
    )
    return requests.join(effective_runs.select(*join_keys, "run.*"), join_keys).drop(
        "day"
    )


def responses(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``data`` (the run's daily volumes in the requested date range) and ``missing_days``."""

    def is_in_range(point: Column) -> Column:
        return point.date.between(F.col("first_day"), F.col("last_day"))

    def format_point(point: Column) -> Column:
        return point.withField("date", point.date.cast("string"))

    requested_runs = runs.select("run_id", "points").join(
        requests.select("run_id").distinct(), "run_id"
    )
    curves = (
        points(requested_runs)
        .groupBy("run_id", "date")
        .agg(F.sum("prod").alias("prod"))
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(F.struct("date", "prod"))).alias("days"))
    )
    data = F.coalesce(
        F.transform(F.filter("days", is_in_range), format_point), F.array()
    )
    return (
        requests.join(curves, "run_id", "left")
        .withColumn("data", data)
        .withColumn("missing_days", days_asked() - F.size("data"))
        .drop("days")
    )
