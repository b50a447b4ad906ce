"""Queries that run each operator with production parameters on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpulse.llm.decontamination import find_contamination
from wellpulse.llm.frames import covered, materialise
from wellpulse.llm.mixing import (
    cycled_weights,
    sample_copy_counts,
    plan_mix,
    word_count,
)
from wellpulse.llm.search import build_index, is_finite, search_top_k
from wellpulse.llm.sharding import assign_shards
from wellpulse.llm.substring_dedup import remove_repeated_passages
from wellpulse.llm.suffix_dedup import remove_earlier_substrings
from wellpulse.llm.toxicity import TOXIC_FROM, ToxicityModel, train_toxicity
from wellpulse.llm.warc import (
    page_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from wellpulse.session import scratch_path

SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def plan_standard_mix(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan a mix with source weights cycling through 5, 2, 1, a 150% budget and at most 2x upsampling."""
    return plan_mix(
        documents, cycled_weights([5, 2, 1]), budget=1.5, max_repeats=2, size=size
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantised inner product."""
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = embeddings.select("vec_id", quantised.alias("vector"))
    index = materialise(build_index(vectors))
    return search_top_k(index, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    return remove_earlier_substrings(
        read_table(spark, data_dir, "documents"), threshold=50
    ).select(
        "doc_id",
        "n_bytes",
        covered("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word passages that occur more than once."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    ).select(
        "doc_id",
        "n_words",
        covered("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the standard mix, with its source's target."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialise(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    return sample_copy_counts(
        sizes, plan_standard_mix(sizes, F.col("size")), "mix"
    ).select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        (F.col("size") * F.col("mix.copies")).alias("taken"),
        "source",
        "mix.copies",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each page's record."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(
        page_records(read_archives(spark, archive_dir)),
        payload_bytes=F.octet_length("payload").cast("long"),
        payload_digest=F.sha1("payload"),
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the sentences it is attributed to."""
    prediction = train_toxicity_model(spark, data_dir).verdict(
        F.col("text").cast("string")
    )
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", prediction.alias("verdict")
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "verdict.offending",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded_df = assign_shards(materialise(metadata_df), SHARDS)
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(
        documents, benchmark, window=13, min_hit_share=0.05
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
