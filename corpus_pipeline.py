"""Filter, deduplicate, decontaminate and mix raw documents into training shards."""

from pyspark.sql import DataFrame, SparkSession

from wellpulse.llm import stages

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("mixing", stages.mix),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, adding ``shard`` and ``slot`` columns."""
    return stages.run_stages(spark, STAGES, sf_dir)
