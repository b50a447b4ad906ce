"""The input tables and their schemas, which are declared and never inferred.

A data directory holds each table as ``<name>.parquet``, ``<name>.json`` or ``<name>.csv``, either
a single file or a directory of files. A job's store can also be used as a data directory for any
table whose name matches an input.

Collectors deliver at least once, so any log or feed can contain exact duplicate rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wellpulse.operators.series import EXTRA_LABELS
from wellpulse.operators.spans import Span, time_span
from wellpulse.sources.files import list_file_names
from wellpulse.sources.merges import read_time_range
from wellpulse.sources.store import DayPartitioner, Store, Table

# Reader options per format, in order of preference. Rows that violate the schema fail the read.
FORMATS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}

# Process a backlog in micro-batches of about this size to limit the work lost on interruption.
MAX_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class InputTable:
    """An input table that can be read as a batch or as a stream.

    When written by a job, the table also includes ``stored_columns`` and may contain revisions
    keyed by ``revised_key``.
    """

    name: str
    schema: str
    stored_columns: tuple[str, ...] = ()
    revised_key: tuple[str, ...] = ()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's current contents."""
        store = Store(spark, data_dir)
        if store.has(self._stored()):
            return store.read(self._stored())
        file_format = self._format(spark, data_dir)
        return spark.read.load(
            f"{data_dir}/{self.name}.{file_format}",
            file_format,
            self.schema,
            **FORMATS[file_format],
        )

    def during(self, spark: SparkSession, data_dir: str, span: Span) -> DataFrame:
        """Read the rows with ``ts`` in ``span``. For a store, scan only overlapping partitions."""
        store = Store(spark, data_dir)
        if store.partitions(self._stored()):
            return read_time_range(store, self._stored(), span)
        return self.read(spark, data_dir).filter(span.covers("ts"))

    def latest_time(self, spark: SparkSession, data_dir: str) -> int:
        """Return the max ``ts`` in microseconds. For a store, scan only the latest partition."""
        store = Store(spark, data_dir)
        if latest_partitions := store.partitions(self._stored())[-1:]:
            return time_span(store.read(self._stored(), latest_partitions)).last
        return time_span(self.read(spark, data_dir)).last

    def stream(
        self, spark: SparkSession, data_dir: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream the table's files as they arrive, at most ``max_files`` per micro-batch."""
        file_format = self._format(spark, data_dir)
        reader = (
            spark.readStream.format(file_format)
            .schema(self.schema)
            .options(**FORMATS[file_format])
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        # Spark streams from a plain path only if it is a directory; a glob also matches one file.
        return reader.load(f"{data_dir}/{{{self.name}.{file_format}}}")

    def _stored(self) -> Table:
        schema = ", ".join([self.schema, *self.stored_columns])
        key = self.revised_key
        return Table(self.name, schema, key, DayPartitioner("ts"), revisable=bool(key))

    def _format(self, spark: SparkSession, data_dir: str) -> str:
        file_names = list_file_names(spark, data_dir, f"{self.name}.*")
        for file_format in FORMATS:
            if f"{self.name}.{file_format}" in file_names:
                return file_format
        raise FileNotFoundError(f"{data_dir} has no table {self.name}")


API_REQUESTS = InputTable(
    "api_requests",
    """request_id bigint, ts timestamp, caller_id bigint, resource string, id_well string,
    date_start string, date_end string, date_query string, api_key string""",
)
REQUEST_LOG = InputTable(
    "request_log",
    """request_id bigint, instance string, process_start timestamp, started_at timestamp,
    ts timestamp, scope_type string, method string, url string, status_code int,
    caller_id bigint, logged_at timestamp""",
)
API_CALLERS = InputTable(
    "api_callers", "caller_id bigint, caller_name string, is_external boolean"
)
METRIC_SAMPLES = InputTable(
    "metric_samples",
    """metric string, job string, instance string, method string, endpoint string,
    status_code string, le double, mode string, cpu string, device string, ts timestamp,
    value double""",
    stored_columns=(f"{EXTRA_LABELS} array<string>",),
)
SCRAPES = InputTable(
    "scrapes",
    "scrape_id bigint, job string, instance string, ts timestamp, http_status int, body string",
)
SCRAPE_TARGETS = InputTable(
    "scrape_targets",
    "instance string, job string, host string, service string, env string, component string",
)
HEALTH_SNAPSHOTS = InputTable(
    "health_snapshots",
    "snapshot_id bigint, ts timestamp, targets_json string, datasource_json string",
)
ALERT_FEED = InputTable(
    "alert_feed",
    """alert_id bigint, alertname string, severity string, component string, job string,
    instance string, value double, starts_at timestamp, ends_at timestamp, summary_tpl string,
    description string""",
)
WELLS = InputTable(
    "wells",
    "id_well string, field string, asset string, turn_on_date date, depth_m double",
    revised_key=("id_well",),
)
WELL_PRODUCTION = InputTable(
    "well_production",
    """reading_id bigint, id_well string, prod_date date, prod double, hours_on double,
    pressure_bar double, loaded_at timestamp""",
)
FORECAST_RUNS = InputTable(
    "forecast_runs",
    """run_id bigint, id_well string, issued_on date, model_version string, training_set string,
    parent_run_id bigint, points array<struct<date: date, prod: double>>""",
)
SCENARIO_EDITS = InputTable(
    "scenario_edits",
    """edit_id bigint, scenario_id bigint, engineer_id bigint, edited_at timestamp,
    id_well string, removed boolean, turn_on_date date, down_from date, down_to date""",
)


def read_production_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the production readings and the well registry. Only registered wells' readings count."""
    return WELL_PRODUCTION.read(spark, data_dir), WELLS.read(spark, data_dir)


def read_monitoring_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the exported samples, the raw scrapes and the target registry used to label both."""
    return tuple(
        table.read(spark, data_dir)
        for table in (METRIC_SAMPLES, SCRAPES, SCRAPE_TARGETS)
    )
