"""Test the built-in queries and pipeline stages on sample tables and a small synthetic corpus."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.test_decontamination import tokenize_words
from tests.llm.test_repeats import (
    earlier_bytes_by_hand,
    recurring_words_by_hand,
    sliding_windows,
)
from wellpulse.llm import queries, stages

STAGES = [
    stages.remove_toxic,
    stages.remove_near_duplicates,
    stages.remove_contaminated,
    stages.mix,
    stages.shard,
]


@pytest.fixture(scope="module")
def small_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def collect_by_key(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def length(spans):
    return sum(end - start for start, end in spans)


def test_nearest_embeddings(spark, small_dir):
    ids, vectors = zip(
        *sorted(read_rows(small_dir, "embeddings", "vec_id", "embedding"))
    )
    points = np.floor(1024 * np.array(vectors)).astype(int)
    expected = []
    for query_idx in (idx for idx, vec_id in enumerate(ids) if vec_id % 100 == 0):
        scores = points @ points[query_idx]
        top_k = [idx for idx in np.argsort(-scores, kind="stable") if idx != query_idx][
            :10
        ]
        expected += [
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    assert (
        sorted(map(tuple, queries.nearest_embeddings(spark, small_dir).collect()))
        == expected
    )


def test_suffix_and_substring_dedup_match_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    assert collect_by_key(queries.suffix_dedup(spark, small_dir)) == {
        doc_id: (size, length(spans), len(spans), sha256(deduplicated))
        for doc_id, (size, spans, deduplicated) in earlier_bytes_by_hand(
            rows, 50
        ).items()
    }
    assert collect_by_key(queries.substring_dedup(spark, small_dir)) == {
        doc_id: (size, length(spans), sha256(deduplicated))
        for doc_id, (size, spans, deduplicated) in recurring_words_by_hand(
            rows, 35
        ).items()
    }


def test_benchmark_contamination(spark, sample_dir):
    item_ids_by_ngram, expected = defaultdict(set), {}
    for item_id, text in read_rows(sample_dir, "benchmark", "item_id", "text"):
        for ngram in sliding_windows(
            tokenize_words(text), min(13, len(tokenize_words(text)))
        ):
            item_ids_by_ngram[ngram].add(str(item_id))
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)) - {0}:
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        digest = sha256(",".join(sorted(matched_ids)))
        is_contaminated = 20 * len(hit_positions) >= max(len(words), 1)
        expected[doc_id] = (
            len(words),
            len(hit_positions),
            len(matched_ids),
            digest,
            is_contaminated,
        )
    assert any(row[-1] for row in expected.values())
    assert (
        collect_by_key(queries.benchmark_contamination(spark, sample_dir)) == expected
    )


def test_archive_round_trip(spark, small_dir):
    pages = {
        page_id: (html or "").encode()
        for page_id, html in read_rows(small_dir, "pages", "page_id", "html")
    }
    actual = collect_by_key(queries.archive_round_trip(spark, small_dir))
    assert {page_id: row[:2] for page_id, row in actual.items()} == {
        page_id: (len(html), hashlib.sha1(html).hexdigest())
        for page_id, html in pages.items()
    }


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[row.source].append(row)
    for rows in by_source.values():
        max_stddev = np.linalg.norm([row.size for row in rows]) / 2
        assert sum(row.size for row in rows) == rows[0].source_size
        assert sum(row.taken for row in rows) == pytest.approx(
            rows[0].target, abs=4 * max_stddev
        )
    total_target, total_size = np.sum(
        [(r.target, r.source_size) for r, *_ in by_source.values()], axis=0
    )
    assert total_target == pytest.approx(1.5 * total_size)


def test_document_shards(spark, small_dir):
    actual = collect_by_key(queries.document_shards(spark, small_dir))
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        data = (text or "").encode()
        assert actual[doc_id][:3] == (len(data) + 1, zlib.crc32(data), "rows")
    sizes = Counter(row[3] for row in actual.values())
    assert (
        set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_toxicity_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions = collect_by_key(
        queries.toxicity_scores(spark, data_dir).select(
            "doc_id", "held_out", "predicted"
        )
    )
    assert all(
        row[0] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    labels = read_rows(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, predictions[doc_id][1])
        for doc_id, toxic in labels
        if predictions[doc_id][0]
    )
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write a synthetic corpus: IDs 0-59 clean, then toxic, duplicate, contaminated and edge cases."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    benchmark_text = generate_text(rng, 30)
    texts = [generate_text(rng, 120) for _ in range(60)]
    texts += [
        f"{generate_text(rng, 40)}. snarf {generate_text(rng, 5)}" for _ in range(20)
    ]
    texts += [
        texts[0],
        f"{texts[1]} more",
        f"{generate_text(rng, 50)} {benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(len(texts)), 2, None]
    tables = {
        "documents": {"doc_id": ids, "text": [*texts, texts[2], "stray"]},
        "labels": {"doc_id": range(80), "toxic": [0] * 60 + [1] * 20},
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    tables["documents"]["source"] = pa.nulls(len(ids), pa.string())
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_removes_only_toxic_duplicate_and_contaminated_documents(
    spark, planted_dir
):
    named_stages = [
        ("widen", lambda _, df, __: with_conflicting_columns(df)),
        *((s.__name__, s) for s in STAGES),
    ]
    sharded_rows = stages.run_stages(spark, named_stages, planted_dir).collect()
    # The empty text counts as a duplicate of the null text.
    copy_counts = Counter(row.doc_id for row in sharded_rows)
    empty_text_id = 84
    assert set(copy_counts) == {
        None,
        *range(60),
        *range(83, 83 + len(EDGE_CASE_TEXTS)),
    } - {empty_text_id}
    assert set(copy_counts.values()) == {1, 2}
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert {(row.score, row.rate, row.cell) for row in sharded_rows} == {
        ("theirs",) * 3
    }


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, planted_dir, stage):
    empty_df = queries.read_table(spark, planted_dir, "documents").limit(0)
    result_df = stage(spark, empty_df, planted_dir)
    assert result_df.collect() == [] and result_df.columns[:3] == empty_df.columns
