"""A job's output directory: plain, append-only partitioned tables at fixed paths.

::

    <store>/<table>/day=2026-03-01/part-*.parquet

Spark's writer appends to them and any reader can open them. No job deletes or overwrites what an
earlier run wrote. Tables whose rows can change are *revisable*: the old row is appended again as
``retracted``, followed by any replacement, each with the next ``revision`` of its key. Both columns
are null in a key's first row. A key's current row is its latest revision, unless that is retracted.

A store supports only one writer at a time.
"""

import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellpulse.functions.clock import DAY_S, HOUR_S, floor_period_index, utc_day
from wellpulse.operators.spans import MAX_MICROS, Span, to_micros
from wellpulse.session import scratch_path
from wellpulse.sources.files import list_file_names

REVISION_COLUMNS = ("revision", "retracted")
OPEN_PARTITION = "open"


@dataclass(frozen=True)
class DayPartitioner:
    """Partitions by the UTC day of a timestamp. Null means a future time and goes to 'open'."""

    column: str
    name, seconds = "day", DAY_S

    def value(self) -> Column:
        return F.coalesce(self._label(), F.lit(OPEN_PARTITION))

    def span(self, value: str) -> Span:
        """Return the time range covered by the given partition value."""
        if value == OPEN_PARTITION:
            return Span(MAX_MICROS, MAX_MICROS)
        start = datetime.fromisoformat(value)
        return Span(to_micros(start), to_micros(start + timedelta(0, self.seconds, -1)))

    def _label(self) -> Column:
        return utc_day(self.column).cast("string")


class HourPartitioner(DayPartitioner):
    """Partitions by the UTC hour, for tables that a stream reads in every micro-batch."""

    name, seconds = "hour", HOUR_S

    def _label(self) -> Column:
        hour = F.pmod(
            floor_period_index(self.column, HOUR_S), F.lit(DAY_S // HOUR_S)
        ).cast("string")
        return F.concat(super()._label(), F.lit("T"), F.lpad(hour, 2, "0"))


@dataclass(frozen=True)
class MonthPartitioner:
    """Partitions by the month of a date. Null goes to 'undated'."""

    column: str
    name = "month"

    def value(self) -> Column:
        return F.coalesce(
            F.trunc(self.column, "month").cast("string"), F.lit("undated")
        )


@dataclass(frozen=True)
class HashPartitioner:
    """Partitions by a hash of a key, so that key lookups read only the matching buckets."""

    column: str
    buckets: int
    name = "bucket"

    def value(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets)).cast("string")


@dataclass(frozen=True)
class Table:
    """A stored table with one current row per ``key``. The key determines the row's partition.

    ``sort_by`` sets the sort order within a partition's files to enable data skipping.
    """

    name: str
    schema: str
    key: Sequence[str]
    partition: DayPartitioner | MonthPartitioner | HashPartitioner | None = None
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    revisable: bool = False

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def written_schema(self) -> StructType:
        """The on-disk schema, including the revision columns if the table is revisable."""
        revision_ddl = ", revision int, retracted boolean" if self.revisable else ""
        return StructType.fromDDL(self.schema + revision_ddl)


class Store:
    """Reads and writes the tables in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Tables this instance created and has written only once, so they contain no revisions.
        self._unrevised: set[str] = set()

    def folder(self, table: Table, partition: str | None = None) -> str:
        """Return the path of the table or of one of its partitions."""
        partition_suffix = f"/{table.partition.name}={partition}" if partition else ""
        return f"{self.path}/{table.name}{partition_suffix}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return bool(list_file_names(self.spark, self.path, table.name))

    def partitions(self, table: Table) -> list[str]:
        """List the table's partition values in ascending order."""
        names = list_file_names(
            self.spark, self.folder(table), f"{table.partition.name}=*"
        )
        return [name.partition("=")[2] for name in names]

    def history(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read all rows ever written to the table or ``partitions``. A missing table is empty."""
        if partitions is None:
            partitions = [None] if self.has(table) else []
        schema = table.written_schema
        if paths := [self.folder(table, partition) for partition in partitions]:
            return self.spark.read.load(paths, table.format, schema).select(
                schema.names
            )
        null_row = F.lit(None).cast(schema).alias("row")
        return self.spark.range(1).select(null_row).select("row.*").limit(0)

    def latest(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Return each key's latest revision from ``history``, even if it is a retraction."""
        df = self.history(table, partitions)
        if not table.revisable or table.name in self._unrevised:
            return df
        revision_window = Window.partitionBy(*table.key).orderBy(F.desc("revision"))
        ranked = df.withColumn("_age", F.row_number().over(revision_window))
        return ranked.filter("_age = 1").drop("_age")

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current, non-retracted rows of the table or the given partitions."""
        df = self.latest(table, partitions)
        if table.revisable:
            return df.filter("retracted IS NOT TRUE").drop(*REVISION_COLUMNS)
        return df

    def append(
        self,
        table: Table,
        df: DataFrame,
        rebalance: bool = True,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` to the table without checking for existing rows.

        Rebalancing splits a large partition over many tasks and writes a small one as one file.
        For a partitioned table, ``arrange`` receives the rows with the partition column added. If
        it sorts them by that column and ``sort_by``, they are not sorted again.
        """
        if self.has(table):
            self._unrevised.discard(table.name)
        else:
            self._unrevised.add(table.name)
        df = df.to(table.written_schema)
        partition_col = table.partition and table.partition.name
        if partition_col:
            df = df.withColumn(partition_col, table.partition.value())
            df = df.hint("rebalance", partition_col) if rebalance else df
            df = arrange(df).sortWithinPartitions(partition_col, *table.sort_by)
        self.write(table, df, partition_col)

    def write(self, table: Table, df: DataFrame, by: str | None) -> None:
        """Append files partitioned on column ``by``, keeping the tasks and row order of ``df``."""
        # With the default attempt ID, Spark would also commit files staged by a killed write.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.save(self.folder(table), table.format, "append", by)


def create_scratch_store(spark: SparkSession, name: str) -> Store:
    """Create an empty store in the cluster's shared directory."""
    return Store(spark, scratch_path(spark, name))
