"""Jobs that incrementally apply scenario edits to the current assumptions and their history."""

from pyspark.sql import DataFrame

from wellpulse.plans.scenarios import (
    ASSUMPTIONS,
    SCENARIO_WELL_KEY,
    holding_edits,
    versions,
)
from wellpulse.sources.inputs import SCENARIO_EDITS
from wellpulse.sources.merges import upsert
from wellpulse.sources.store import HashPartitioner, Store, Table

BY_SCENARIO = HashPartitioner("scenario_id", buckets=16)
CURRENT_ASSUMPTIONS = Table(
    "assumptions",
    SCENARIO_EDITS.schema,
    SCENARIO_WELL_KEY,
    BY_SCENARIO,
    SCENARIO_WELL_KEY,
    revisable=True,
)
HISTORY = Table(
    "assumption_history",
    f"""{SCENARIO_EDITS.schema}, version int, valid_from timestamp, valid_to timestamp,
    change string, changed_fields array<string>""",
    (*SCENARIO_WELL_KEY, "edit_id"),
    BY_SCENARIO,
    SCENARIO_WELL_KEY,
    revisable=True,
)


def merge_edits(store: Store, edits: DataFrame) -> None:
    """Upsert edits, keeping the latest per scenario and well regardless of batch order."""
    upsert(store, CURRENT_ASSUMPTIONS, edits, holding_edits)


def assumptions(store: Store) -> DataFrame:
    """Return the latest edit for each scenario and well, excluding removed wells."""
    active_edits = store.read(CURRENT_ASSUMPTIONS).filter("NOT removed")
    return active_edits.select(
        *SCENARIO_WELL_KEY, "edit_id", "engineer_id", "edited_at", *ASSUMPTIONS
    )


def merge_history(store: Store, edits: DataFrame) -> None:
    """Upsert edits into the audit trail, renumbering versions that follow a late-arriving edit."""
    upsert(
        store,
        HISTORY,
        edits,
        lambda combined: versions(combined.distinct()),
        SCENARIO_WELL_KEY,
    )


def read_audit_trail(store: Store) -> DataFrame:
    """Return every assumption version with its author, validity period and changed fields."""
    version_columns = ["version", "valid_from", "valid_to", "change", "changed_fields"]
    return store.read(HISTORY).select(
        "edit_id", *SCENARIO_WELL_KEY, "engineer_id", *version_columns
    )
