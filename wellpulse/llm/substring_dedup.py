"""Remove duplicate word passages using super-k-mer partitioning.

Consecutive windows that share a minimiser are shuffled to its bucket as one packed string, then
unpacked and sorted to get an exact count for every window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.llm.arrays import has_equal_neighbour, window_hashes
from wellpulse.llm.minimisers import HOT_RUN_THRESHOLD, RepeatRule, remove_repeats
from wellpulse.llm.tokens import Words

MINIMISER_WORDS = 4
WINDOWS_PER_SORT_BATCH = 2**14


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, hot_runs: int = HOT_RUN_THRESHOLD
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_words``, the maximal ``removed`` spans of word
    positions, and the ``kept`` words joined by single spaces. Words are split on ASCII whitespace
    and compared without normalisation. All occurrences are removed, including the first and any
    repeats within a single document.

    Null text has no words, and empty input gives empty output. Duplicate rows count as separate
    occurrences, and rows with the same id get the same spans. Rows with a null id keep their words
    and are excluded from matching. Other columns are ignored. Long texts are never truncated.
    """
    rule = DuplicateWordWindowFinder(window, min(MINIMISER_WORDS, window))
    return remove_repeats(documents, rule, hot_runs).select(
        "doc_id",
        F.col("n_tokens").alias("n_words"),
        "removed",
        F.rtrim(F.col("kept").cast("string")).alias("kept"),
    )


class DuplicateWordWindowFinder(RepeatRule):
    """Finds word windows that occur more than once."""

    def tokenise(self, texts: pa.Array) -> Words:
        return Words.of(texts)

    def judge_copies(
        self, content_ids: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        _, first_idx, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        is_representative = np.zeros(len(content_ids), bool)
        is_representative[first_idx] = True
        return counts[content_ids] > 1, is_representative

    def repeats(self, runs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(runs["key"].to_numpy())
        for row_idx in self.whole_minimisers(runs, order, WINDOWS_PER_SORT_BATCH):
            words = Words.of(runs["text"].take(row_idx))
            starts = _find_duplicate_windows(words, self.width)
            text_idx = words.text_of(starts)
            yield row_idx[text_idx], starts - words.offsets[text_idx]


def _find_duplicate_windows(words: Words, width: int) -> np.ndarray:
    """Return duplicate windows' start positions, pruning most by hash before comparing exactly."""
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    starts = words.window_starts(width)
    starts = starts[_find_duplicate_key_indices(window_hashes(word_ids, width)[starts])]
    candidates = sliding_window_view(word_ids, width)[starts]
    return starts[
        _find_duplicate_key_indices(
            candidates.view(f"V{width * word_ids.itemsize}").ravel()
        )
    ]


def _find_duplicate_key_indices(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    return order[has_equal_neighbour(keys[order])]
