"""Test source mixing: target sizes against hand-computed values, and sampling to meet them."""

from collections import Counter

import pytest

from tests.llm.corpora import with_conflicting_columns
from wellpulse.llm.mixing import cycled_weights, mix_sources, named_weights, plan_mix


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 10, "a": 250, "é": 540, None: 200}
    rows = [
        (i, source, "w \n" * size) for i, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(
        table(spark, [*rows, (9, "a", None)]), cycled_weights([5, 2, 1]), budget=1.5
    )
    assert {
        row.source: (row.source_size, row.weight, row.target) for row in plan.collect()
    } == {
        "B": (10, 5, 20),
        "a": (250, 2, 500),
        "é": (540, 1, 580),
        None: (200, 5, 400),
    }


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark):
    sources = ["hot", "hot", "rare", None]
    docs_df = table(spark, [(i, sources[i % 4], "some words") for i in range(8_000)])
    plan = plan_mix(
        docs_df, named_weights({"hot": 1, "rare": 4}), budget=0.75, max_repeats=3
    )
    mixed_df = mix_sources(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    for remainder, rate in [(0, 0.3), (2, 2.4), (3, 0)]:
        source_counts = [copy_counts[i] for i in range(remainder, 8_000, 4)]
        assert set(source_counts) <= {int(rate), int(rate) + 1}
        assert sum(source_counts) / len(source_counts) == pytest.approx(
            rate, abs=0.04 if rate else 0
        )
    repartitioned_rows = mix_sources(docs_df.repartition(5), plan).collect()
    assert Counter(row.doc_id for row in repartitioned_rows) == copy_counts
    assert (
        Counter(row.doc_id for row in mix_sources(docs_df, plan, seed=1).collect())
        != copy_counts
    )


def test_caps_repeats_for_edge_case_rows_and_oversized_budget(spark):
    docs = [
        (1, "a", "w " * 200_000),
        (2, "a", "w"),
        (2, "a", "w"),
        (None, "a", None),
        (3, "b", ""),
    ]
    docs = table(spark, docs)
    mixed_rows = mix_sources(
        docs, plan_mix(docs, cycled_weights([1]), budget=9)
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {1: 2, 2: 4, None: 2}


def test_empty_input(spark):
    empty_df = table(spark, [])
    assert (
        mix_sources(empty_df, plan_mix(empty_df, cycled_weights([1]))).collect() == []
    )
