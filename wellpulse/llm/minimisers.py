"""Co-locate identical token windows without shuffling every window.

A window's *minimiser* is the minimum hash of its k-mers, so identical windows always share one and
adjacent windows usually do. Consecutive windows with the same minimiser form a *run* (a
super-k-mer), which is shuffled to the minimiser's bucket as a single string. Shuffle volume is
about three times the text size, whereas individual windows would multiply it by the window width.

Two techniques limit bucket skew from very common passages. Identical runs are deduplicated before
the shuffle, and the windows of a hot minimiser are repartitioned by a longer one, falling back to
their full content. Minimisers therefore get longer as the corpus grows.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.llm.arrays import (
    HashSet,
    is_run_start,
    merge_spans,
    mix,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_runs,
    sliding_min,
    build_span_lists,
    window_hashes,
)
from wellpulse.llm.frames import SPANS, materialise, select_texts, broadcast_with_code
from wellpulse.llm.parcels import (
    PARCEL_SCHEMA,
    Route,
    rebatch_tables,
    compute_bucket_count,
    find_hot_keys,
)
from wellpulse.llm.tokens import Tokens, split_batches

# A minimiser with more runs than this is a hot key that would skew its bucket.
HOT_RUN_THRESHOLD = 50_000


@dataclass(frozen=True)
class RepeatRule(ABC):
    """Defines how text is tokenised and which windows of ``width`` tokens count as repeats."""

    width: int
    minimiser_width: int

    def __post_init__(self):
        if not 1 <= self.minimiser_width <= self.width:
            raise ValueError(
                "A window needs at least one token, and must hold its minimiser"
            )

    def minimiser_widths(self) -> list[int]:
        """Return the widths to try: doubling up to half the window, then the full window."""
        widths = [self.minimiser_width]
        while widths[-1] < self.width:
            widths.append(
                2 * widths[-1] if 4 * widths[-1] <= self.width else self.width
            )
        return widths

    @abstractmethod
    def tokenise(self, texts: pa.Array) -> Tokens:
        """Split the texts into tokens."""

    @abstractmethod
    def judge_copies(
        self, content_ids: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Use content ids to flag runs that are fully repeated and runs still to be searched."""

    @abstractmethod
    def repeats(self, runs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a bucket's repeated windows as row indices into ``runs`` and offsets in each run."""

    def whole_minimisers(
        self, runs: pa.Table, rows: np.ndarray, chunk_size: int
    ) -> Iterator[np.ndarray]:
        """Yield key-sorted rows in chunks of about ``chunk_size`` windows, never splitting a key."""
        key_offsets = lengths_to_offsets(find_runs(runs["key"].to_numpy()[rows])[1])
        window_offsets = lengths_to_offsets(
            runs["length"].to_numpy()[rows] - self.width + 1
        )
        for chunk in slice_by_weight(np.diff(window_offsets[key_offsets]), chunk_size):
            yield rows[key_offsets[chunk.start] : key_offsets[chunk.stop]]


def remove_repeats(
    documents: DataFrame, rule: RepeatRule, hot_threshold: int = HOT_RUN_THRESHOLD
) -> DataFrame:
    """Remove repeated token spans from each document.

    Returns ``doc_id``, ``n_tokens``, the maximal ``removed`` spans and the ``kept`` bytes per row.
    """

    def remove_spans(batches):
        for batch in split_batches(batches):
            tokens, span_lists = rule.tokenise(batch["text"]), batch["spans"]
            starts, ends = (
                bounds.to_numpy() for bounds in span_lists.flatten().flatten()
            )
            rows = span_lists.value_parent_indices().to_numpy()
            ends = np.minimum(ends, tokens.counts[rows])
            non_empty = starts < ends
            spans = merge_spans(rows[non_empty], starts[non_empty], ends[non_empty])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.counts,
                    "removed": build_span_lists(*spans, len(batch)),
                    "kept": tokens.without(*spans),
                }
            )

    texts = select_texts(documents)
    spans = materialise(
        _find_repeated_spans(
            texts.filter(F.col("doc_id").isNotNull()), rule, hot_threshold
        )
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        remove_spans, f"doc_id long, n_tokens long, removed {SPANS}, kept binary"
    )


def _find_repeated_spans(
    texts: DataFrame, rule: RepeatRule, hot_threshold: int
) -> DataFrame:
    """Return token spans whose union covers exactly the repeated windows."""
    hot_keys = broadcast_with_code(
        texts.sparkSession, _find_hot_minimisers(texts, rule, hot_threshold)
    )
    route = Route(compute_bucket_count(texts), lambda runs: runs["key"].to_numpy())

    def partition_runs(batches):
        for block in rebatch_tables(
            _pack_runs(batch, rule, hot_keys.value) for batch in split_batches(batches)
        ):
            known_repeats, runs = _collapse_duplicate_runs(block, rule)
            yield from route.pack(pa.concat_tables([known_repeats, runs])).to_batches()

    def find_bucket_repeats(records: pa.Table) -> pa.Table:
        known_repeats, runs = _collapse_duplicate_runs(records.drop_null(), rule)
        repeat_tables = [records.filter(records["text"].is_null()), known_repeats]
        doc_ids = runs["doc_id"].to_numpy()
        starts = runs["start"].to_numpy()
        for rows, positions in rule.repeats(runs):
            window_starts = starts[rows] + positions
            repeat_tables.append(
                _build_repeat_records(
                    doc_ids[rows], window_starts, window_starts + rule.width
                )
            )
        return pa.concat_tables(repeat_tables).select(["doc_id", "start", "length"])

    # A retried task must deduplicate the same runs, so row order has to be deterministic.
    packed_runs = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_runs, PARCEL_SCHEMA
    )
    spans = route.deliver(
        packed_runs, find_bucket_repeats, "doc_id long, start int, length int"
    )
    return spans.select(
        "doc_id", "start", (F.col("start") + F.col("length")).alias("end")
    )


def _find_hot_minimisers(
    texts: DataFrame, rule: RepeatRule, hot_threshold: int
) -> HashSet:
    """Find hot minimisers iteratively, including longer replacements that are also hot."""
    hot_keys = HashSet(np.empty(0, np.uint64))

    def extract_minimisers(batch: pa.RecordBatch) -> np.ndarray:
        return _find_minimiser_runs(rule.tokenise(batch["text"]), rule, hot_keys)[0]

    for _ in rule.minimiser_widths()[:-1]:
        if not len(
            new_hot_keys := find_hot_keys(texts, extract_minimisers, hot_threshold)
        ):
            break
        hot_keys = HashSet(np.concatenate([hot_keys.hashes, new_hot_keys.hashes]))
    return hot_keys


def _compute_minimisers(
    codes: np.ndarray, rule: RepeatRule, hot_keys: HashSet
) -> np.ndarray:
    """Return each window's shortest non-hot minimiser, falling back to the full window hash."""
    minimisers_by_width = (
        sliding_min(window_hashes(codes, width), rule.width - width + 1)
        for width in rule.minimiser_widths()
    )
    minimisers = next(minimisers_by_width)
    for _ in rule.minimiser_widths()[1:]:
        starts, lengths = find_runs(minimisers)
        hot_runs, _ = hot_keys.find(minimisers[starts])
        if not len(hot_runs):
            break
        windows = concat_ranges(starts[hot_runs], lengths[hot_runs])
        minimisers[windows] = next(minimisers_by_width)[windows]
    return minimisers


def _find_minimiser_runs(
    tokens: Tokens, rule: RepeatRule, hot_keys: HashSet
) -> tuple[np.ndarray, ...]:
    """Return each run's minimiser, starting token offset and window count."""
    minimisers = _compute_minimisers(tokens.codes(), rule, hot_keys)
    is_start = is_run_start(minimisers)
    is_start[tokens.offsets[tokens.offsets < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    max_windows = tokens.offsets[tokens.text_of(starts) + 1] - rule.width + 1 - starts
    window_counts = np.minimum(np.diff(starts, append=len(is_start)), max_windows)
    starts = starts[window_counts > 0]
    return minimisers[starts], starts, window_counts[window_counts > 0]


def _pack_runs(batch: pa.RecordBatch, rule: RepeatRule, hot_keys: HashSet) -> pa.Table:
    """Build one record per minimiser run in a batch of documents."""
    tokens = rule.tokenise(batch["text"])
    keys, starts, window_counts = _find_minimiser_runs(tokens, rule, hot_keys)
    rows = tokens.text_of(starts)
    lengths = window_counts + rule.width - 1
    doc_ids = batch["doc_id"].to_numpy()[rows]
    texts = tokens.cut(starts, starts + lengths)
    return _build_records(keys, doc_ids, starts - tokens.offsets[rows], lengths, texts)


def _collapse_duplicate_runs(
    runs: pa.Table, rule: RepeatRule
) -> tuple[pa.Table, pa.Table]:
    """Deduplicate runs, returning the known repeated spans and the runs still to be searched."""
    content_ids = runs["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids, starts, lengths = (
        runs[name].to_numpy() for name in ("doc_id", "start", "length")
    )
    is_repeat, needs_search = rule.judge_copies(content_ids, doc_ids)
    known_repeats = _build_repeat_records(
        doc_ids[is_repeat], starts[is_repeat], (starts + lengths)[is_repeat]
    )
    return known_repeats, runs.filter(needs_search)


def _build_repeat_records(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Encode known repeated spans as null-text records, which any bucket can pass through."""
    doc_ids, starts, ends = merge_spans(doc_ids, starts, ends)
    return _build_records(
        doc_ids, doc_ids, starts, ends - starts, pa.nulls(len(starts), pa.binary())
    )


def _build_records(keys, doc_ids, starts, lengths, texts: pa.Array) -> pa.Table:
    return pa.table(
        {
            "key": mix(keys).astype(np.uint32),
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "length": lengths.astype(np.int32),
            "text": texts,
        }
    )
