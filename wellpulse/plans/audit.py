"""Audit the production data available to each forecast run against the current data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import utc_day
from wellpulse.operators.rows import explode_range, union_by_name
from wellpulse.plans.production import has_valid_volume
from wellpulse.plans.runs import RUN_ORDER, current

JOIN_BLOCK_DAYS = 32


def input_audit(runs: DataFrame, readings: DataFrame, wells: DataFrame) -> DataFrame:
    """Compare each run's well history as of the issue date with the current data for those days.

    A day is ``late`` if no reading had been loaded yet, and ``corrected`` if its volume changed.
    A well's current run is flagged ``needs_reissue`` if it has either. To avoid joining every run
    to every day, final volumes use running totals per well and only superseded volumes are joined.
    """
    issue_keys = ["id_well", "issued_on"]
    headers = runs.select("id_well", *RUN_ORDER)
    issues = headers.select(issue_keys).distinct()
    versions = _build_reading_versions(readings, wells)
    totals = (
        _current_totals(issues, versions.filter("until IS NULL"))
        .join(
            _superseded_totals(issues, versions.filter("since < until")),
            issue_keys,
            "left",
        )
        .fillna(0)
    )
    current_runs = current(headers).selectExpr("id_well", "run_id AS current_run_id")
    return (
        headers.join(totals, issue_keys)
        .join(current_runs, "id_well")
        .selectExpr(
            "run_id",
            "id_well",
            "final_days + superseded_days AS known_days",
            "days - known_days AS late_days",
            "corrected_days",
            "final_total + superseded_total AS known_total",
            "present_total",
            "run_id = current_run_id AND late_days + corrected_days > 0 AS needs_reissue",
        )
    )


def _build_reading_versions(readings: DataFrame, wells: DataFrame) -> DataFrame:
    """Build the version history of each daily volume, with the current volume as ``present``.

    A version is valid for runs issued in [``since``, ``until``). The current version has a null
    ``until``.
    """
    valid_from = F.greatest(utc_day("loaded_at"), F.date_add("prod_date", 1)).alias(
        "since"
    )
    newest_first = Window.partitionBy("id_well", "prod_date").orderBy(
        F.desc("reading_id")
    )
    newer_versions = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        readings.filter(F.col("prod_date").isNotNull() & has_valid_volume())
        .groupBy("id_well", "prod_date", valid_from)
        .agg(
            F.max("reading_id").alias("reading_id"),
            F.max_by("prod", "reading_id").alias("prod"),
        )
        .join(wells.select("id_well"), "id_well")
        .withColumn("until", F.min("since").over(newer_versions))
        .withColumn("present", F.first("prod").over(newest_first))
    )


def _current_totals(issues: DataFrame, current_versions: DataFrame) -> DataFrame:
    """Compute running day counts and volumes before each well's issue dates.

    The ``final_*`` columns cover only days whose current version was available on the issue date.
    """
    total_cols = ["days", "present_total", "final_days", "final_total"]
    events = current_versions.selectExpr(
        "id_well",
        f"""stack(2, date_add(prod_date, 1), 1L, prod, 0L, 0D,
                     since, 0L, 0D, 1L, prod) AS (issued_on, {", ".join(total_cols)})""",
    )
    running_window = Window.partitionBy("id_well").orderBy("issued_on")
    return (
        union_by_name([events, issues.withColumn("is_issue", F.lit(True))])
        .withColumns({name: F.sum(name).over(running_window) for name in total_cols})
        .filter("is_issue")
    )


def _superseded_totals(issues: DataFrame, superseded_versions: DataFrame) -> DataFrame:
    """Aggregate the readings that were valid on each issue date but have since been superseded."""

    def block_index(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / JOIN_BLOCK_DAYS)

    return (
        explode_range(
            superseded_versions, block_index("since"), block_index("until"), "block"
        )
        .join(
            issues.withColumn("block", block_index("issued_on")), ["id_well", "block"]
        )
        .filter("since <= issued_on AND issued_on < until")
        .groupBy("id_well", "issued_on")
        .agg(
            F.count("*").alias("superseded_days"),
            F.count_if(F.col("prod") != F.col("present")).alias("corrected_days"),
            F.sum("prod").alias("superseded_total"),
        )
    )
