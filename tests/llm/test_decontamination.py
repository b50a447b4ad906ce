"""Test benchmark n-gram contamination detection against a brute-force reference."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    flags_to_spans,
    with_conflicting_columns,
)
from wellpulse.llm import frames
from wellpulse.llm.decontamination import drop_contaminated, find_contamination


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def contains(candidate, window, containment):
    width = min(3, len(window))
    matches = [
        candidate[i : i + width] == window[i : i + width]
        for i in range(len(window) - width + 1)
    ]
    return sum(matches) >= math.ceil(containment * len(matches))


def by_hand(text, items, containment):
    words = tokenize_words(text)
    hit_mask = [False] * len(words)
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(13, len(item))
        for window in {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }:
            for start in (
                range(len(words) - size + 1) if set(window) & set(words) else []
            ):
                if contains(tuple(words[start : start + size]), window, containment):
                    hit_mask[start : start + size] = [True] * size
                    matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        flags_to_spans(hit_mask),
        item_ids,
        sum(hit_mask),
        any(hit_mask) and 20 * sum(hit_mask) >= len(words),
    )


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize("containment", [1.0, 0.7])
@pytest.mark.parametrize("block_bytes", [2**20, 700])
def test_matches_brute_force(spark, containment, block_bytes):
    rng = random.Random(1)
    items = [
        (i, generate_text(rng, n))
        for i, n in zip(range(5, 14), [1, 2, 3, 7, 12, 13, 14, 20, 25])
    ]
    items += [
        items[-1],
        (100, items[-1][1]),
        (None, generate_text(rng, 15)),
        (1, None),
        (2, "?!"),
    ]
    items.append((3, "AB, " * 20))

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 1, 6]) :]
        if words and rng.random() < 0.3:
            words[len(words) // 2] = "changed"
        return rng.choice([" ", ", ", "_", "\n"]).join(words).replace("Ab", "aB")

    texts = [
        f"{sample_excerpt()} {generate_text(rng, rng.choice([0, 3, 40]))} {sample_excerpt()}"
        for _ in range(50)
    ]
    item_words = items[5][1].split()
    texts += [
        " ".join(item_words[:6]),
        " ".join(item_words[6:]),
        *EDGE_CASE_TEXTS[:-1],
        "ab " * 40,
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    result_rows = find_contamination(
        docs_df,
        benchmark(spark, items),
        containment=containment,
        block_bytes=block_bytes,
    ).collect()
    assert len(result_rows) == len(texts) + 1
    for row in result_rows:
        actual = (
            row.n_words,
            list(map(tuple, row.hits)),
            row.items,
            row.n_hit,
            row.contaminated,
        )
        assert actual == by_hand(
            texts[1 if row.doc_id is None else row.doc_id], items, containment
        )


def test_drops_documents_at_five_percent_overlap_even_at_end_of_long_text(spark):
    item = generate_text(random.Random(2), 13)
    rows = [(1, f"{'w ' * 247}{item}"), (2, f"{'w ' * 248}{item}"), (3, None)]
    docs_df = documents(spark, [*rows, (4, "w " * 247_000 + f"{item} " * 1_000)])
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


@pytest.mark.parametrize("broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    item = generate_text(random.Random(3), 13)
    clean_rows = [(1, "w"), (1, "w"), (1, None), (None, "w")]
    docs_df = documents(spark, [*clean_rows, (1, item), (None, item)])
    docs_df = docs_df.withColumnRenamed("key", "text_hash")
    result_rows = drop_contaminated(docs_df, benchmark(spark, [(1, item)])).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(clean_rows)


@pytest.mark.parametrize("broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch, broadcast_rows):
    rng = random.Random(4)
    items = [(i, generate_text(rng, 15)) for i in range(30)]
    texts = [f"{generate_text(rng, 5)} {item}" for _, item in items[::3]] + [
        generate_text(rng, 20),
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    collected_dtypes = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_dtypes.extend(dtype for _, dtype in df.dtypes)
        return original_to_arrow(df)

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    result_rows = find_contamination(
        docs_df, benchmark(spark, items), block_bytes=2_000
    ).collect()
    assert not {"string", "binary"} & set(collected_dtypes)
    for row, text in zip(sorted(result_rows), texts, strict=True):
        actual = (
            row.n_words,
            list(map(tuple, row.hits)),
            row.items,
            row.n_hit,
            row.contaminated,
        )
        assert actual == by_hand(text, items, 1.0)


def test_large_benchmark_without_words_has_no_matches(spark):
    benchmark_df = benchmark(spark, [(1, "?!" * 10)])
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), benchmark_df, block_bytes=10
    )
    assert list(map(tuple, result_df.drop("text_hash").collect())) == [
        (1, 2, [], [], 0, False)
    ]


def test_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    (row,) = result_df.drop("text_hash").collect()
    assert tuple(row) == (1, 2, [], [], 0, False)
