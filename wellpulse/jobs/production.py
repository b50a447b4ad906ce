"""Load production history, publish current forecasts, and audit forecast inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.operators.rows import matching, union_by_name
from wellpulse.plans.audit import input_audit
from wellpulse.plans.production import MEASUREMENTS, with_defect
from wellpulse.plans.runs import RUN_ORDER, current, daily_volumes
from wellpulse.sources.inputs import WELL_PRODUCTION, WELLS
from wellpulse.sources.merges import (
    filter_new_rows,
    read_matching,
    write_revisions,
    write_revisions_for_keys,
    taking_in,
    upsert,
)
from wellpulse.sources.store import HashPartitioner, MonthPartitioner, Store, Table

WELL = ("id_well",)
READING = ("reading_id",)
WELL_DAY = ("id_well", "prod_date")
BY_MONTH = MonthPartitioner("prod_date")
BY_WELL = HashPartitioner("id_well", buckets=16)

WELL_REGISTRY = Table(WELLS.name, WELLS.schema, WELL, revisable=True)
READINGS = Table(WELL_PRODUCTION.name, WELL_PRODUCTION.schema, READING, BY_MONTH)
QUARANTINE = Table(
    "invalid_readings",
    f"{READINGS.schema}, defect string",
    READING,
    BY_MONTH,
    revisable=True,
)
PRODUCTION = Table(
    "production",
    """id_well string, prod_date date, reading_id bigint, prod double, hours_on double,
    pressure_bar double, versions bigint""",
    WELL_DAY,
    BY_MONTH,
    WELL,
    revisable=True,
)
LOADS = Table(
    "loads",
    """source string, checksum bigint, loaded_at timestamp, valid_readings bigint,
    invalid_readings bigint, first_reading_id bigint, last_reading_id bigint""",
    ("source", "checksum"),
)

PUBLISHED_RUNS = Table(
    "published_runs",
    "id_well string, issued_on date, run_id bigint",
    WELL,
    BY_WELL,
    revisable=True,
)
PUBLISHED_FORECASTS = Table(
    "current_forecasts",
    """id_well string, date date, prod double, run_id bigint, issued_on date,
    model_version string, training_set string""",
    (*WELL, "date"),
    BY_WELL,
    WELL,
    revisable=True,
)

_DAY_COUNTS_SCHEMA = "run_id bigint, id_well string, known_days bigint, late_days bigint, corrected_days bigint"
INPUT_AUDIT = Table(
    "input_audit",
    f"{_DAY_COUNTS_SCHEMA}, known_total double, present_total double, needs_reissue boolean",
    ("run_id",),
    revisable=True,
)
WELLS_TO_REISSUE = Table(
    "wells_to_reissue", _DAY_COUNTS_SCHEMA, WELL, format="json", revisable=True
)


def ingest(store: Store, readings: DataFrame, wells: DataFrame, source: str) -> None:
    """Refresh the well registry, then validate the readings against it and merge them."""
    write_revisions(store, WELL_REGISTRY, wells)
    merge_readings(store, readings, wells, source)


def merge_readings(
    store: Store, readings: DataFrame, wells: DataFrame, source: str
) -> None:
    """Log the load, quarantine invalid readings, and upsert valid ones by well and day.

    The highest ``reading_id`` per well and day is kept, regardless of arrival order. A reading
    quarantined for an unknown well is revalidated if it is reloaded after the well is registered.
    """
    validated = with_defect(readings, wells)
    invalid = validated.filter("defect IS NOT NULL").distinct()
    with taking_in(store, READINGS, validated.filter("defect IS NULL")) as new_valid:
        quarantined = read_matching(store, QUARANTINE, invalid, READING)
        new_invalid = matching(invalid, quarantined, [*READING, "defect"], "left_anti")
        _log_load(store, source, validated, union_by_name([new_valid, new_invalid]))
        write_revisions_for_keys(store, QUARANTINE, invalid, validated, READING)
        versions = union_by_name(
            [new_valid, read_matching(store, READINGS, new_valid, WELL_DAY)]
        )
        write_revisions_for_keys(
            store, PRODUCTION, _get_latest_readings(versions), new_valid, WELL_DAY
        )


def get_reading_statuses(store: Store) -> DataFrame:
    """Return every loaded reading with its outcome: 'current', 'superseded' or its defect."""
    current_readings = store.read(PRODUCTION).select(
        "reading_id", F.lit("current").alias("outcome")
    )
    valid = store.read(READINGS).join(current_readings, "reading_id", "left")
    invalid = store.read(QUARANTINE).withColumnRenamed("defect", "outcome")
    readings = union_by_name([valid.fillna({"outcome": "superseded"}), invalid])
    return readings.select("reading_id", "id_well", "prod_date", "prod", "outcome")


def publish(store: Store, runs: DataFrame) -> None:
    """Publish the daily volumes of each well's latest run if it is newer than the published run.

    The new run fully replaces the old one, even if it covers fewer days or is empty.
    """
    latest_runs = current(runs)
    if store.partitions(PUBLISHED_RUNS):
        published = store.read(PUBLISHED_RUNS).select(
            "id_well", F.struct(*RUN_ORDER).alias("old")
        )
        is_newer = F.col("old").isNull() | (F.struct(*RUN_ORDER) > F.col("old"))
        latest_runs = latest_runs.join(published, "id_well", "left").filter(is_newer)
    run_metadata = latest_runs.select("id_well", *RUN_ORDER)
    write_revisions_for_keys(
        store, PUBLISHED_FORECASTS, daily_volumes(latest_runs), run_metadata, WELL
    )
    upsert(store, PUBLISHED_RUNS, run_metadata, current)


def audit_inputs(
    store: Store, runs: DataFrame, readings: DataFrame, wells: DataFrame
) -> None:
    """Record changes to each run's inputs since it was issued, and the wells needing a reissue."""
    write_revisions(store, INPUT_AUDIT, input_audit(runs, readings, wells))
    write_revisions(
        store, WELLS_TO_REISSUE, store.read(INPUT_AUDIT).filter("needs_reissue")
    )


def _log_load(
    store: Store, source: str, batch: DataFrame, new_readings: DataFrame
) -> None:
    """Log counts for ``new_readings``, unless empty or already logged by an interrupted run."""
    hash_sum = F.sum(F.xxhash64(*READING, "defect").cast("decimal(38, 0)"))
    load_stats = new_readings.agg(
        F.count_if(F.col("defect").isNull()).alias("valid_readings"),
        F.count("defect").alias("invalid_readings"),
        F.min("reading_id").alias("first_reading_id"),
        F.max("reading_id").alias("last_reading_id"),
    ).withColumns(
        {
            "source": F.lit(source),
            "checksum": batch.agg(F.xxhash64(hash_sum)).scalar(),
            "loaded_at": F.current_timestamp(),
        }
    )
    store.append(
        LOADS,
        filter_new_rows(
            store, LOADS, load_stats.filter("first_reading_id IS NOT NULL")
        ),
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*WELL_DAY).agg(
        F.max("reading_id").alias("reading_id"),
        *(F.max_by(name, "reading_id").alias(name) for name in MEASUREMENTS),
        F.count("*").alias("versions"),
    )
