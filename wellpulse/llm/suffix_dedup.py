"""Exact substring deduplication across documents, using a depth-limited suffix array.

Suffixes are sorted on their first ``threshold`` bytes only, with a most-significant-digit (MSD)
radix sort. Groups that are still tied after the last digit are exactly the duplicate windows.
Tied suffixes share a minimiser, so Spark partitions on the minimiser as the leading digit, and
each bucket is then sorted locally on the text bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellpulse.llm.arrays import has_equal_neighbour, is_run_start
from wellpulse.llm.minimisers import HOT_RUN_THRESHOLD, RepeatRule, remove_repeats
from wellpulse.llm.tokens import Bytes, read_uint64_windows

MINIMISER_BYTES = 10
# Smaller batches leave more bits of the 64-bit sort key for the radix digit.
SUFFIXES_PER_SORT_BATCH = 2**16


def remove_earlier_substrings(
    documents: DataFrame, threshold: int = 50, hot_runs: int = HOT_RUN_THRESHOLD
) -> DataFrame:
    """Remove every ``threshold``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of its
    UTF-8 bytes, and the ``kept`` bytes, which are binary because a removal can split a character.
    Matching is byte for byte, without normalisation, and never crosses document boundaries.

    Null text is treated as empty, and empty input returns no rows. Duplicates within a document
    are kept. Rows that share an id count as one document and get the same spans; rows with a null
    id are returned intact and excluded from matching. Other columns are ignored. Long texts are
    never truncated.
    """
    rule = DuplicateByteWindowFinder(threshold, min(MINIMISER_BYTES, threshold))
    return remove_repeats(documents, rule, hot_runs).withColumnRenamed(
        "n_tokens", "n_bytes"
    )


def group_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, prefix_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that share their first ``prefix_bytes`` bytes, and their group ids.

    Each pass sorts the groups by their next digit and drops singleton groups. The group id, digit
    and row index are packed into one integer key, with the digit as wide as the spare bits allow.
    """
    byte_windows = read_uint64_windows(data)
    group_ids = np.zeros(len(suffixes), np.uint64)
    depth = 0
    while depth < prefix_bytes and len(suffixes):
        row_bits = max(1, (len(suffixes) - 1).bit_length())
        digit_bytes = min(
            (64 - row_bits - int(group_ids[-1]).bit_length()) // 8, prefix_bytes - depth
        )
        if not digit_bytes:
            raise OverflowError(f"{len(suffixes)} suffixes leave no room for a digit")
        digits = byte_windows[suffixes + depth] >> (64 - 8 * digit_bytes)
        keys = ((group_ids << 8 * digit_bytes) | digits) << row_bits
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        keys = keys[has_equal_neighbour(keys >> row_bits)]
        suffixes = suffixes[(keys & (2**row_bits - 1)).view(np.int64)]
        group_ids = np.cumsum(is_run_start(keys >> row_bits), dtype=np.uint64)
        depth += digit_bytes
    return suffixes, group_ids


class DuplicateByteWindowFinder(RepeatRule):
    """Finds byte windows that also occur in a document with a smaller id."""

    def tokenise(self, texts: pa.Array) -> Bytes:
        return Bytes.of(texts)

    def judge_copies(
        self, content_ids: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_duplicate = _has_earlier_duplicate(content_ids, doc_ids)
        return is_duplicate, ~is_duplicate

    def repeats(self, runs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = runs["key"].to_numpy()
        doc_ids = runs["doc_id"].to_numpy()
        order = np.argsort(keys)
        order = order[has_equal_neighbour(keys[order])]
        for rows in self.whole_minimisers(runs, order, SUFFIXES_PER_SORT_BATCH):
            tokens = Bytes.of(runs["text"].take(rows))
            suffixes, group_ids = group_suffixes_by_prefix(
                tokens.data, tokens.window_starts(self.width), self.width
            )
            text_indices = tokens.text_of(suffixes)
            is_duplicate = _has_earlier_duplicate(
                group_ids.view(np.int64), doc_ids[rows[text_indices]]
            )
            yield rows[text_indices[is_duplicate]], (
                suffixes - tokens.offsets[text_indices]
            )[is_duplicate]


def _has_earlier_duplicate(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group contains a smaller document id."""
    min_doc_ids = np.full(len(group_ids) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]
