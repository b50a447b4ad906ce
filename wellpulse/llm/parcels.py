"""Group large numbers of small records by key without creating a Spark row per record.

A corpus has one shingle per word and one window per byte. Shuffling these as individual rows would
move many times the size of the text, so each task serialises a bucket's records into one compressed
Arrow table (a *parcel*), and Spark shuffles the parcels instead.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.llm.arrays import HashSet, find_runs
from wellpulse.llm.frames import count_text_bytes, broadcast_with_code
from wellpulse.llm.tokens import split_batches

PARCEL_SCHEMA = "bucket int, parcel binary"
# Approximate bytes of input text per bucket, and bytes of records a task serialises at a time.
BUCKET_TEXT_BYTES = 4 * 2**20
BLOCK_BYTES = 16 * 2**20
# Use one task per bucket, up to this limit or spark.sql.shuffle.partitions, whichever is larger.
MAX_TASKS = 20_000
# Sample one in this many texts to detect hot keys. Hot keys affect partitioning, never results.
HOT_KEY_STRIDE = 64
MIN_HOT_KEY_SAMPLES = 8
MAX_HOT_KEYS = 2**20


@dataclass(frozen=True)
class Route:
    """Partitions records into ``buckets`` groups, co-locating records with the same ``key``.

    Each block of records is split into at most ``fan_out`` parcels to keep them large enough to
    compress. With more buckets than that, parcels are shuffled by bucket range and then split again.
    """

    buckets: int
    key: Callable[[pa.Table], np.ndarray]
    fan_out: int = 4096

    def pack(self, records: pa.Table) -> pa.Table:
        """Serialise records into rows matching ``PARCEL_SCHEMA``."""
        return self._pack(records, self._range_widths()[0])

    def deliver(
        self, parcels: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle parcels by bucket and apply ``func`` to the records of each non-empty bucket."""
        for width in self._range_widths()[:-1]:
            parcels = self._refine(parcels, width)
        # Buckets are equally sized, so round-robin assignment balances better than hash partitioning.
        num_tasks = min(self.buckets, max(MAX_TASKS, _shuffle_partitions(parcels)))
        by_bucket = parcels.repartitionById(num_tasks, "bucket").groupBy("bucket")
        return by_bucket.applyInArrow(lambda group: func(_decompress(group)), schema)

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _refine(self, parcels: DataFrame, width: int) -> DataFrame:
        """Salt each range of ``width`` buckets into ``width`` groups and split it into subranges."""
        return (
            parcels.withColumn("salt", F.spark_partition_id() % width)
            .groupBy("bucket", "salt")
            .applyInArrow(
                lambda group: self._pack(_decompress(group), width // self.fan_out),
                PARCEL_SCHEMA,
            )
        )

    def _pack(self, records: pa.Table, width: int) -> pa.Table:
        buckets = self.key(records) % self.buckets // width
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        records, buckets = records.take(order).combine_chunks(), buckets[order]
        starts, sizes = find_runs(buckets)
        parcels = [
            _compress(records.slice(*span)) for span in zip(starts, sizes, strict=True)
        ]
        return pa.table(
            {
                "bucket": buckets[starts].astype(np.int32),
                "parcel": pa.array(parcels, pa.binary()),
            }
        )


def compute_bucket_count(texts: DataFrame) -> int:
    """Return enough buckets for each to fit in task memory, at least one per shuffle partition."""
    return max(
        _shuffle_partitions(texts),
        math.ceil(count_text_bytes(texts) / BUCKET_TEXT_BYTES),
    )


def rebatch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate tables into blocks of approximately ``BLOCK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            block = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield block
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def find_hot_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    threshold: int,
) -> HashSet:
    """Return up to ``MAX_HOT_KEYS`` keys estimated by sampling to exceed ``threshold`` records."""

    def count_batch_keys(batches):
        for batch in split_batches(batches):
            keys, counts = np.unique(extract_keys(batch), return_counts=True)
            yield pa.record_batch({"key": keys.astype(np.int64), "sightings": counts})

    hot_keys = (
        texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(HOT_KEY_STRIDE)) == 0)
        .mapInArrow(count_batch_keys, "key long, sightings long")
        .groupBy("key")
        .agg(F.sum("sightings").alias("sightings"))
        .filter(
            F.col("sightings") >= max(MIN_HOT_KEY_SAMPLES, threshold // HOT_KEY_STRIDE)
        )
        .orderBy(F.desc("sightings"), "key")
        .limit(MAX_HOT_KEYS)
    )
    return HashSet(hot_keys.toArrow()["key"].to_numpy().view(np.uint64))


def count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    target_keys: HashSet,
) -> np.ndarray:
    """Count occurrences of a bounded set of keys in all texts, shuffling only per-task counts."""
    totals = np.zeros(len(target_keys), np.int64)
    if not len(target_keys):
        return totals
    broadcast_keys = broadcast_with_code(texts.sparkSession, target_keys)

    def count_partition_keys(batches):
        counts = np.zeros(len(broadcast_keys.value), np.int64)
        for batch in split_batches(batches):
            np.add.at(counts, broadcast_keys.value.find(extract_keys(batch))[1], 1)
        yield pa.record_batch({"rank": np.flatnonzero(counts), "n": counts[counts > 0]})

    sums = (
        texts.mapInArrow(count_partition_keys, "rank long, n long")
        .groupBy("rank")
        .sum("n")
        .toArrow()
    )
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compress(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def _decompress(parcels: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(parcel.as_buffer(), options=options)
        for parcel in parcels["parcel"]
    )
    return pa.concat_tables(reader.read_all() for reader in readers).combine_chunks()
