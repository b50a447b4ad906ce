"""Monitoring stack health checks for the expected scrape targets and the dashboard datasource."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpulse.functions.text import from_strict_json, is_json_object
from wellpulse.plans.instrumentation import API_JOB
from wellpulse.plans.signals import HOST_JOB

# Maps each check's column to the value required to pass.
EXPECTED = {"api_health": "up", "node_health": "up", "datasource_status": "OK"}


def check_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's check results, the names of its ``failed_checks`` and ``passed``.

    A result is 'unreadable' if the response is not the expected JSON, 'missing' if it lists no
    target for the job, and 'unknown' if it has no health or status value.
    """
    targets_response = _parse_response(
        "targets_json", "data struct<activeTargets: array<string>>"
    )
    datasource = _parse_response("datasource_json", "status string")
    results = {
        "api_health": _first_target_health(API_JOB),
        "node_health": _first_target_health(HOST_JOB),
        "datasource_status": F.when(
            F.col("datasource").isNull(), "unreadable"
        ).otherwise(F.coalesce("datasource.status", F.lit("unknown"))),
    }
    failed = F.array(
        *(
            F.when(F.col(check) != expected, check)
            for check, expected in EXPECTED.items()
        )
    )
    return (
        snapshots.withColumns(
            {"targets": targets_response.data.activeTargets, "datasource": datasource}
        )
        .withColumns(results)
        .select(
            "snapshot_id",
            "ts",
            *results,
            F.array_compact(failed).alias("failed_checks")
        )
        .withColumn("passed", F.size("failed_checks") == 0)
    )


def _parse_response(column: str, schema: str) -> Column:
    return F.when(
        is_json_object(F.col(column)), from_strict_json(F.col(column), schema)
    )


def _first_target_health(job: str) -> Column:
    def matches_job(target: Column) -> Column:
        return from_strict_json(target, "labels struct<job: string>").labels.job == job

    def parse_health(target: Column) -> Column:
        return F.coalesce(
            from_strict_json(target, "health string").health, F.lit("unknown")
        )

    first_match = F.slice(F.filter("targets", matches_job), 1, 1)
    return F.when(F.col("targets").isNull(), "unreadable").otherwise(
        F.coalesce(F.get(F.transform(first_match, parse_health), 0), F.lit("missing"))
    )
