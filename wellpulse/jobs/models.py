"""Train, save and score the production model, and issue forecasts with their lineage."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.operators.rows import union_by_name
from wellpulse.operators.sequences import with_window_columns
from wellpulse.plans import decline
from wellpulse.plans.production import MEASUREMENTS, get_latest_actuals
from wellpulse.plans.runs import PROVENANCE, RUN_ORDER, current, percent_error
from wellpulse.session import truncate_lineage
from wellpulse.sources.inputs import FORECAST_RUNS
from wellpulse.sources.merges import filter_new_rows, write_revisions
from wellpulse.sources.store import Store, Table

FORECAST_DAYS = 365
NUMBERING_BLOCKS = 1_024

_MODEL_KEY_SCHEMA = "model_version string, training_set string"
MODELS = Table(
    "models",
    f"""{_MODEL_KEY_SCHEMA}, trained_through date, readings bigint, last_reading_id bigint,
    max_daily_change double, max_rate double""",
    PROVENANCE,
)
CURVES = Table(
    "well_curves",
    f"""{_MODEL_KEY_SCHEMA}, id_well string, first_date date, last_date date, rate double, slope double,
    uptime double, last_volume double, limited boolean""",
    (*PROVENANCE, "id_well"),
)
SPREADS = Table(
    "forecast_spreads", f"{_MODEL_KEY_SCHEMA}, ratios array<array<double>>", PROVENANCE
)
SCORES = Table(
    "model_scores",
    f"{_MODEL_KEY_SCHEMA}, scored bigint, mape double, baseline_mape double",
    PROVENANCE,
    revisable=True,
)
BACKTEST = Table(
    "backtest",
    f"{_MODEL_KEY_SCHEMA}, id_well string, date date, predicted double, baseline double, actual double",
    ("id_well", "date"),
    revisable=True,
)
BANDS = Table(
    "forecast_bands",
    f"{_MODEL_KEY_SCHEMA}, id_well string, date date, p10 double, p50 double, p90 double, actual double",
    ("id_well", "date"),
    revisable=True,
)
ISSUED_RUNS = Table(
    FORECAST_RUNS.name, f"{FORECAST_RUNS.schema}, basis string", ("run_id",)
)


@dataclass(frozen=True)
class Model:
    """A trained model, identified by its version and a name derived from its training data."""

    training_set: str
    trained_through: date | None = None
    model_version: str = decline.MODEL_VERSION

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this model's ``model_version`` and ``training_set`` columns to ``df``."""
        return df.withColumns(
            {
                "model_version": F.lit(self.model_version),
                "training_set": F.lit(self.training_set),
            }
        )

    def load(self, store: Store, table: Table = CURVES) -> DataFrame:
        """Read this model's rows from ``table``, which defaults to the fitted curves."""
        matches_version = F.col("model_version") == self.model_version
        return store.read(table).filter(
            matches_version & (F.col("training_set") == self.training_set)
        )


def train(store: Store, history: DataFrame) -> Model:
    """Fit, save and register a model on ``get_latest_actuals`` output, unless it already exists."""
    row_hash = F.xxhash64("reading_id", "id_well", "prod_date", *MEASUREMENTS)
    stats = history.agg(
        F.max("prod_date").alias("trained_through"),
        F.count("*").alias("readings"),
        F.max("reading_id").alias("last_reading_id"),
        F.lower(F.hex(F.bit_xor(row_hash))).alias("checksum"),
    ).first()
    model = Model(
        f"production-{stats.trained_through}-{stats.checksum}", stats.trained_through
    )
    if model.load(store, MODELS).isEmpty():
        store.append(
            CURVES,
            filter_new_rows(store, CURVES, model.stamp(decline.fit_curves(history))),
        )
        limits = {
            "max_daily_change": decline.MAX_DAILY_CHANGE,
            "max_rate": decline.MAX_RATE,
        }
        metadata_cols = {
            name: F.lit(value) for name, value in (stats.asDict() | limits).items()
        }
        store.append(
            MODELS, model.stamp(_single_row_df(store).withColumns(metadata_cols))
        )
    return model


def backtest(store: Store, readings: DataFrame, wells: DataFrame, cutoff: date) -> None:
    """Train up to ``cutoff``, forecast the next 30 days, and score the model and the baseline."""
    history, holdout = _split_train_test(readings, wells, cutoff)
    model = train(store, history)
    predictions = decline.with_actuals(
        decline.forecast_volumes(model.load(store), cutoff), holdout
    )
    write_revisions(store, BACKTEST, model.stamp(predictions))
    scores = store.read(BACKTEST).agg(
        F.count_if(F.col("actual") > 0).alias("scored"),
        percent_error("predicted", "actual").alias("mape"),
        percent_error("baseline", "actual").alias("baseline_mape"),
    )
    write_revisions(store, SCORES, model.stamp(scores))


def estimate_bands(
    store: Store, readings: DataFrame, wells: DataFrame, cutoff: date
) -> None:
    """Train up to ``cutoff`` and write P10, P50 and P90 volumes for the next 30 days."""
    history, holdout = _split_train_test(readings, wells, cutoff)
    model = train(store, history)
    if model.load(store, SPREADS).isEmpty():
        ratios_col = F.lit(decline.fit_band_ratios(history)).alias("ratios")
        store.append(SPREADS, model.stamp(_single_row_df(store).select(ratios_col)))
    band_ratios = model.load(store, SPREADS).first().ratios
    bands = decline.with_bands(
        decline.forecast_volumes(model.load(store), cutoff), band_ratios
    )
    write_revisions(store, BANDS, model.stamp(decline.with_actuals(bands, holdout)))


def issue_forecasts(
    store: Store,
    readings: DataFrame,
    wells: DataFrame,
    runs: DataFrame,
    horizon_days: int = FORECAST_DAYS,
) -> None:
    """Train on all history and register one new run per well, issued on the latest reading date.

    New run IDs continue from the highest ID in ``runs`` and previously issued runs. Each new run's
    parent is its well's current run. If the history is unchanged, only newly registered wells get
    a run.
    """
    model = train(store, truncate_lineage(get_latest_actuals(readings, wells)))
    pending_wells = wells.select("id_well").join(
        model.load(store, ISSUED_RUNS), "id_well", "left_anti"
    )
    if model.trained_through is None or pending_wells.isEmpty():
        return
    existing_runs = union_by_name([runs, store.read(ISSUED_RUNS)]).select(
        "id_well", *RUN_ORDER
    )
    new_runs = _assign_run_ids(pending_wells, existing_runs)
    forecasts = decline.build_base_forecasts(
        model.load(store), wells, new_runs, model.trained_through, horizon_days
    )
    store.append(ISSUED_RUNS, model.stamp(forecasts))


def _assign_run_ids(wells: DataFrame, existing_runs: DataFrame) -> DataFrame:
    """Assign each well an unused ``run_id`` and set ``parent_run_id`` to its current run."""
    last_run_id = F.coalesce(existing_runs.agg(F.max("run_id")).scalar(), F.lit(0))
    bucket = F.pmod(F.xxhash64("id_well"), F.lit(NUMBERING_BLOCKS))
    parent_runs = current(existing_runs).selectExpr(
        "id_well", "run_id AS parent_run_id"
    )
    return (
        with_window_columns(wells, [], bucket, ["id_well"], totals={"number": F.lit(1)})
        .select("id_well", (last_run_id + F.col("number")).alias("run_id"))
        .join(parent_runs, "id_well", "left")
    )


def _split_train_test(
    readings: DataFrame, wells: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("prod_date") <= F.lit(cutoff)
    history = truncate_lineage(get_latest_actuals(readings.filter(is_training), wells))
    return history, get_latest_actuals(readings.filter(~is_training), wells)


def _single_row_df(store: Store) -> DataFrame:
    return store.spark.range(1, numPartitions=1)
