"""Group samples into sorted chunks, the one shuffle that every time series operator needs.

A *chunk* is a row with a series' labels and its finite samples for one two-hour ``block``, stored
as the time-ordered arrays ``times`` (microseconds) and ``values``. Its size depends on the scrape
interval (about 500 samples at 15 seconds), not on the length of the series or the size of the
table. Samples are deduplicated, and labels are shuffled once per chunk rather than once per sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.functions.clock import HOUR_S, MICROS_PER_SECOND, floor_period_index_sql
from wellpulse.operators.rows import (
    MAX_HELD_PER_TASK,
    union_by_name,
    estimate_shuffle_partitions,
)
from wellpulse.operators.series import SERIES_ID, with_series_id
from wellpulse.session import truncate_lineage

BLOCK_S = 2 * HOUR_S


def pack_chunks(
    samples: DataFrame, lookback_s: int = 0, spread: bool = False
) -> DataFrame:
    """Pack samples into chunks that also include the ``lookback_s`` seconds before their block.

    Input that is already chunked is returned unchanged. Label matchers work on both forms, so a
    job can pack its samples once and reuse the chunks across several operators.

    Each task sorts all the samples it reads, including their labels. That is too much data when
    scanning most of a table, so ``spread`` first repartitions the samples without their labels.
    This reads the input twice, once eagerly.
    """
    if "block" in samples.columns:
        if samples.schema["block"].metadata["reach_s"] < lookback_s:
            raise ValueError(f"These chunks do not reach back {lookback_s} seconds")
        return samples
    labels = [
        name for name in samples.columns if name not in (*SERIES_ID, "ts", "value")
    ]
    keyed_samples = (
        samples if SERIES_ID[0] in samples.columns else with_series_id(samples, *labels)
    )
    first_block, last_block = (
        floor_period_index_sql(f"sample.t + {s * MICROS_PER_SECOND}L", BLOCK_S)
        for s in (0, lookback_s)
    )
    sample_structs = keyed_samples.selectExpr(
        "*", "struct(unix_micros(ts) AS t, value) AS sample"
    )
    block_samples = sample_structs.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    if spread:
        block_samples = _repartition_for_chunking(block_samples, labels)
        label_aggs = [
            F.first("labels", ignorenulls=True)[name].alias(name) for name in labels
        ]
    else:
        label_aggs = map(_first, labels)
    return (
        block_samples.groupBy(
            *SERIES_ID, F.col("block").alias("block", metadata={"reach_s": lookback_s})
        )
        .agg(F.expr("sort_array(collect_set(sample)) AS samples"), *label_aggs)
        .selectExpr(
            "* EXCEPT (samples)", "samples.t AS times", "samples.value AS values"
        )
    )


def unpack_chunks(chunks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode chunks into one row per sample, with its ``position`` and neighbours in the chunk."""
    return chunks.selectExpr("*", "posexplode(times) AS (position, t)").selectExpr(
        *SERIES_ID,
        "block",
        *keep,
        "position",
        "t",
        "get(values, position) AS value",
        "get(times, position - 1) AS previous_t",
        "get(values, position - 1) AS previous_value",
        "get(times, position + 1) AS next_t",
    )


def extract_samples(chunks: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Convert ``chunks`` back to samples. Overlapping chunks produce duplicates."""
    return chunks.selectExpr(*labels, "inline(arrays_zip(times, values))").selectExpr(
        *labels, "timestamp_micros(times) AS ts", "values AS value"
    )


def with_previous_sample(samples: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Add ``previous_ts`` and ``previous_value``, dropping the first sample of each series.

    The lookback is unbounded. Only the first and last sample of each chunk are shuffled by series,
    to link samples across block boundaries.
    """
    chunks = pack_chunks(samples)
    series_window = Window.partitionBy(*SERIES_ID).orderBy("block")
    first_samples = chunks.select(
        *keep,
        "block",
        F.get("times", 0).alias("t"),
        F.get("values", 0).alias("value"),
        F.lag(F.element_at("times", -1)).over(series_window).alias("previous_t"),
        F.lag(F.element_at("values", -1)).over(series_window).alias("previous_value"),
    )
    return (
        unpack_chunks(chunks, keep)
        .select(first_samples.columns)
        .unionByName(first_samples)
        .filter(
            f"previous_t IS NOT NULL AND {floor_period_index_sql('t', BLOCK_S)} = block"
        )
        .selectExpr(
            *keep,
            "timestamp_micros(t) AS ts",
            "value",
            "timestamp_micros(previous_t) AS previous_ts",
            "previous_value",
        )
    )


def _repartition_for_chunking(
    block_samples: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return one row per ``sample`` and one ``labels`` row per chunk, partitioned to fit in memory."""
    chunk_keys = [*SERIES_ID, "block"]
    quoted_labels = {name: f"`{name}`" for name in labels}
    # Grouping by a floating-point label would normalize -0.0 to 0.0.
    float_labels = [
        name
        for name in labels
        if dict(block_samples.dtypes)[name] in ("float", "double")
    ]
    chunk_headers = truncate_lineage(
        block_samples.groupBy(
            *chunk_keys,
            *(quoted_labels[name] for name in labels if name not in float_labels),
        )
        .agg(F.count("*").alias("_size"), *map(_first, float_labels))
        .select(*chunk_keys, F.struct(*quoted_labels.values()).alias("labels"), "_size")
    )
    combined = union_by_name(
        [block_samples.select(*chunk_keys, "sample.*"), chunk_headers.drop("_size")]
    )
    # If a single chunk exceeds the per-task limit, duplicates must still be removed before the shuffle.
    if chunk_headers.filter(F.col("_size") > MAX_HELD_PER_TASK).isEmpty():
        # Two samples without labels use about as much memory as one with labels.
        combined = combined.repartition(
            estimate_shuffle_partitions(chunk_headers, F.expr("1 + _size div 2")),
            *chunk_keys,
        )
    return combined.selectExpr(
        *chunk_keys, "labels", "if(t IS NULL, NULL, struct(t, value)) AS sample"
    )


def _first(name: str) -> Column:
    return F.expr(f"first(`{name}`) AS `{name}`")
