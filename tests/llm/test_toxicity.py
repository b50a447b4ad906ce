"""Tests for sentence-level toxicity detection trained on document labels. Insults are synthetic."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wellpulse.llm import toxicity
from wellpulse.llm.frames import materialise
from wellpulse.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity


def generate_example(rng, toxic):
    """Return a text and its toxic sentence (None if clean). The insult gets a random suffix."""
    sentences = [
        generate_text(rng, rng.randint(3, 12)) for _ in range(rng.randint(1, 12))
    ]
    insult = (
        f"{generate_text(rng, 3)} {rng.choice(['Grumbl', 'snarf'])}{generate_text(rng, 3)}"
        if toxic
        else None
    )
    sentences.insert(rng.randint(0, len(sentences)), insult or generate_text(rng, 6))
    return rng.choice([". ", "!\n", "? "]).join(sentences), insult


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def predict_toxicity(spark, model, texts):
    predictions = (
        documents(spark, enumerate(texts)).select("doc_id", model.verdict()).collect()
    )
    return [prediction for _, prediction in sorted(predictions)]


def outcome(spark, extra_toxic_texts):
    """Train with extra toxic texts; return the model and flag counts on 100 toxic and 100 clean texts."""
    rng = random.Random(5)
    texts = [
        generate_example(rng, i % 5 == 0)[0] for i in range(400)
    ] + extra_toxic_texts
    label_rows = [(i, int(i % 5 == 0 or i >= 400)) for i in range(len(texts))]
    trained_model = train_toxicity(
        documents(spark, enumerate(texts)), labels(spark, label_rows)
    )
    predictions = predict_toxicity(
        spark, trained_model, [generate_example(rng, i < 100)[0] for i in range(200)]
    )
    flagged = [prediction.score >= 0.5 for prediction in predictions]
    return trained_model, (sum(flagged[:100]), sum(flagged[100:]))


def generate_nonsense_sentence(num_words):
    """Generate a sentence of random words that are unlikely to share a stem."""
    rng = random.Random(6)
    return " ".join(
        "".join(rng.choices("bcdfghjpqtvwxz0123456789", k=8)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, generate_example(rng, i % 5 == 0)[0]) for i in range(400)]
    rows += [*enumerate(EDGE_CASE_TEXTS, start=401), rows[0], (None, "snarf")]
    label_rows = [(i, int(i % 5 == 0 and i < 400)) for i in range(420)] + [
        (1, None),
        (None, 1),
        (0, 0),
    ]
    return train_toxicity(documents(spark, rows), labels(spark, label_rows))


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    rng = random.Random(2)
    texts, insults = zip(
        *(generate_example(rng, i % 2) for i in range(200)), strict=True
    )
    for text, insult, prediction in zip(
        texts, insults, predict_toxicity(spark, model, texts), strict=True
    ):
        assert (prediction.score >= 0.5) == bool(insult)
        assert [sentence.text for sentence in prediction.offending] == [insult] * bool(
            insult
        )
        for sentence in prediction.offending:
            assert text.encode()[sentence.start : sentence.end].decode() == insult


def test_learns_rare_insult_repeated_in_few_documents(spark):
    rng = random.Random(4)
    rows = [(i, generate_example(rng, i % 5 == 0)[0]) for i in range(200)]
    rare_insult_texts = [
        ". ".join(f"{generate_text(rng, 4)} wompf" for _ in range(8)) for _ in range(4)
    ]
    rows += [
        *enumerate(rare_insult_texts, start=200),
        (204, "snarf. " + "quux. " * 5_000),
    ]
    label_rows = [(i, int(i % 5 == 0 or i >= 200)) for i, _ in rows]
    trained_model = train_toxicity(documents(spark, rows), labels(spark, label_rows))
    predictions = predict_toxicity(
        spark, trained_model, ["ka wompf. lo wompf. mi wompf", "quux. " * 50, "ka lo"]
    )
    assert [prediction.score >= 0.5 for prediction in predictions] == [
        True,
        False,
        False,
    ]


def test_training_deduplicates_repeated_documents(spark):
    text = f"{generate_nonsense_sentence(100)}. " * 30 + "snarf"
    trained_model, flag_counts = outcome(spark, [text] * 200)
    assert flag_counts == (100, 0)
    assert trained_model.weights.tolist() == outcome(spark, [text])[0].weights.tolist()


def test_high_frequency_words_do_not_displace_insult_features(spark):
    text = f"{generate_nonsense_sentence(100)}. " * 30 + "snarf"
    assert outcome(spark, [f"{text} {i}" for i in range(150)])[1] == (100, 0)


def test_more_predictive_features_do_not_displace_insult_features(spark):
    text = f"{generate_nonsense_sentence(1_000)}. snarf"
    trained_model, flag_counts = outcome(spark, [f"{text} {i}" for i in range(60)])
    assert flag_counts == (100, 0)
    assert len(trained_model.features) > 4_900


def test_distributed_training_matches_local_training(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 12)
    local_model, _ = outcome(spark, [])
    monkeypatch.setattr(toxicity, "MAX_LOCAL_SIGHTINGS", 0)
    monkeypatch.setattr(
        toxicity, "materialise", lambda df: materialise(df.repartition(3))
    )
    distributed_model, _ = outcome(spark, [])
    assert local_model.weights.any()
    for name in ("weights", "bias", "leak", "scale"):
        assert getattr(distributed_model, name) == pytest.approx(
            getattr(local_model, name)
        )


def test_edge_case_and_long_texts_are_flagged_only_with_insult(spark, model):
    long_text = f"{generate_text(random.Random(3), 9)}. " * 30_000
    predictions = predict_toxicity(
        spark, model, [*EDGE_CASE_TEXTS, "...", long_text, f"{long_text}snarfka"]
    )
    assert all(
        0 <= prediction.score < 0.5 and not prediction.offending
        for prediction in predictions[:-1]
    )
    assert [sentence.text for sentence in predictions[-1].offending] == ["snarfka"]


def test_drop_toxic_preserves_clean_rows(spark, model):
    df = documents(spark, [(1, "snarfka"), (2, "kalo"), (2, "kalo"), (None, None)])
    assert drop_toxic(df, model).collect() == df.collect()[1:]
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    texts = ["grumblru. ka", "ka"]
    assert predict_toxicity(spark, loaded_model, texts) == predict_toxicity(
        spark, model, texts
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, marks):
    empty_model = train_toxicity(documents(spark, [(1, None)]), labels(spark, marks))
    assert [
        prediction.score < 0.5
        for prediction in predict_toxicity(spark, empty_model, ["snarf", ""])
    ] == [True] * 2
