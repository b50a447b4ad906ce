"""Pipeline stages that turn raw documents into training shards, and a sequential runner.

Each stage takes a Spark session, the previous stage's output and the data directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wellpulse.llm.decontamination import drop_contaminated
from wellpulse.llm.frames import materialise
from wellpulse.llm.mixing import mix_sources
from wellpulse.llm.near_dedup import drop_near_duplicates
from wellpulse.llm.queries import (
    SHARDS,
    read_table,
    plan_standard_mix,
    train_toxicity_model,
)
from wellpulse.llm.sharding import assign_shards
from wellpulse.llm.toxicity import drop_toxic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in ``sf_dir`` and drop toxic documents. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Null and empty texts compare equal."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix. Copies retain the original document id."""
    return mix_sources(docs, plan_standard_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including upsampled copies."""
    return assign_shards(docs, SHARDS)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Run named stages in order on the documents table, materialising to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(stages):
        docs = stage(spark, materialise(docs) if index else docs, sf_dir)
    return docs
