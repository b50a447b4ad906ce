"""Test byte-level and word-level substring deduplication against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    generate_overlapping_texts,
    generate_text,
    flags_to_spans,
)
from wellpulse.llm.substring_dedup import remove_repeated_passages
from wellpulse.llm.suffix_dedup import (
    remove_earlier_substrings,
    group_suffixes_by_prefix,
)


def sliding_windows(tokens, width):
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def cut(tokens, width, is_duplicate):
    removal_mask = [False] * len(tokens)
    for start, window in enumerate(sliding_windows(tokens, width)):
        if is_duplicate(window):
            removal_mask[start : start + width] = [True] * width
    return flags_to_spans(removal_mask), [
        token
        for token, is_removed in zip(tokens, removal_mask, strict=True)
        if not is_removed
    ]


def earlier_bytes_by_hand(rows, width):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        spans, remaining_bytes = cut(data, width, seen.__contains__)
        expected[doc_id] = (len(data), spans, bytes(remaining_bytes))
        seen.update(sliding_windows(data, width))
    return expected


def recurring_words_by_hand(rows, width):
    words_by_doc = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    counts = Counter(
        window
        for words in words_by_doc.values()
        for window in sliding_windows(words, width)
    )
    expected = {}
    for doc_id, words in words_by_doc.items():
        spans, remaining_words = cut(words, width, lambda window: counts[window] > 1)
        expected[doc_id] = (len(words), spans, b" ".join(remaining_words).decode())
    return expected


def collect_by_id(df):
    return {
        row[0]: (row[1], [tuple(span) for span in row[2]], row[3])
        for row in df.collect()
    }


OPERATORS = [
    pytest.param(remove_earlier_substrings, earlier_bytes_by_hand, 50, id="bytes"),
    pytest.param(remove_repeated_passages, recurring_words_by_hand, 35, id="words"),
]
NARROW_WINDOW_OPERATORS = [
    pytest.param(remove_earlier_substrings, earlier_bytes_by_hand, 7, id="few-bytes"),
    pytest.param(remove_repeated_passages, recurring_words_by_hand, 2, id="few-words"),
]


@pytest.mark.parametrize(
    ("operator", "by_hand", "width"), OPERATORS + NARROW_WINDOW_OPERATORS
)
def test_matches_brute_force(spark, operator, by_hand, width):
    rows = [
        (7 * i - 100, text)
        for i, text in enumerate(generate_overlapping_texts(seed=width))
    ]
    random.Random(1).shuffle(rows)
    expected = by_hand(rows, width)
    assert any(spans for _, spans, _ in expected.values())
    assert collect_by_id(operator(documents(spark, rows), width)) == expected


@pytest.mark.parametrize(("operator", "by_hand", "width"), OPERATORS)
def test_skewed_minimizers_do_not_change_results(spark, operator, by_hand, width):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 40)
    rows = [
        (i, f"{generate_text(rng, 3)} {boilerplate} {generate_text(rng, 3)}")
        for i in range(1_200)
    ]
    assert collect_by_id(
        operator(documents(spark, rows), width, hot_runs=1)
    ) == by_hand(rows, width)


@pytest.mark.parametrize(("operator", "by_hand", "width"), OPERATORS)
def test_removes_duplicate_at_end_of_long_text(spark, operator, by_hand, width):
    rng = random.Random(3)
    suffix = generate_text(rng, 60)
    rows = [(1, suffix), (2, f"{generate_text(rng, 40_000)} {suffix}")]
    assert collect_by_id(operator(documents(spark, rows), width)) == by_hand(
        rows, width
    )


@pytest.mark.parametrize(
    "operator", [remove_earlier_substrings, remove_repeated_passages]
)
def test_empty_input_and_null_text(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    assert [
        row.removed for row in operator(documents(spark, [(1, None)])).collect()
    ] == [[]]


def test_duplicate_rows_and_null_ids(spark):
    text = generate_text(random.Random(4), 40)
    docs_df = documents(spark, [(1, text), (1, text), (None, text)])
    assert [row.kept for row in remove_earlier_substrings(docs_df).collect()] == [
        text.encode()
    ] * 3
    row_counts = Counter(
        (row.doc_id, row.kept) for row in remove_repeated_passages(docs_df).collect()
    )
    assert row_counts == {(1, ""): 2, (None, text): 1}


def test_suffixes_with_equal_prefixes_are_grouped_in_sorted_order():
    data = bytes(random.Random(5).choices(b"ab", k=3_000))
    starts = np.arange(len(data) - 13)
    suffixes, groups = group_suffixes_by_prefix(
        np.frombuffer(data, np.uint8), starts, 14
    )
    counts = Counter(data[i : i + 14] for i in starts)
    prefixes = [data[i : i + 14] for i in suffixes]
    assert prefixes == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert (
        len(set(zip(prefixes, groups, strict=True)))
        == len(set(prefixes))
        == len(set(groups))
    )
