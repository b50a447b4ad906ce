"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellpulse.session import materialize_as_parquet

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Up to this row count, a table with a few numeric columns stays under 100 MB in memory.
MAX_BROADCAST_ROWS = 1_000_000
SPANS = "array<struct<start: int, end: int>>"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def covered(spans_col: str) -> Column:
    """Return each row's total span length for a column of disjoint ``SPANS``."""
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage, so that it survives executor loss.

    Shuffle file cleanup is enabled because the upstream shuffles are never read again.
    """
    with _temporary_conf(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize_as_parquet(df)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialise a narrow lookup table for a join, adding a broadcast hint if it is small."""
    df = materialise(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def find_duplicate_groups(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return rows with a duplicate ``key``, along with their group's ``aggregates`` and size ``n``.

    This pre-aggregates and joins instead of using a window function, so a skewed key can be split.
    """
    groups = df.groupBy(key).agg(*aggregates, F.count("*").alias("n")).filter("n > 1")
    return df.join(materialise(groups), key)


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded``, preserving column order."""
    ids = materialize_lookup(excluded.select("doc_id"))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first and all null-id rows.

    Ids are usually unique already, so this is checked first without shuffling any text.
    """
    id_counts = documents.select("doc_id").dropna().groupBy("doc_id").count()
    if id_counts.filter("count > 1").count() == 0:
        return documents
    rank_col = unique_column_name(documents, "rank")
    has_id = F.col("doc_id").isNotNull()
    by_text = Window.partitionBy("doc_id").orderBy("text")
    ranked = documents.filter(has_id).withColumn(rank_col, F.row_number().over(by_text))
    return materialise(
        ranked.filter(F.col(rank_col) == 1)
        .drop(rank_col)
        .union(documents.filter(~has_id))
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size along with its class definitions, which executors lack."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


class _PickleByValue:
    """A wrapper that serialises a value with cloudpickle and unpickles as the value itself.

    Broadcasts use plain pickle, which serialises classes only by reference.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
