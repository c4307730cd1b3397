"""Tests for language identification: byte network gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from tallyhouse.llm import language
from tallyhouse.llm.byte_network import ByteNetwork
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.learning import softmax
from tallyhouse.llm.queries import predicted_languages
from tests.builders import collect_by_key, read_rows
from tests.llm.samples import (
    SYLLABLES,
    with_conflicting_columns,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def make_training_df():
    counts = {"north": 300, "south": 30, "east": 3}
    rows = [
        {"text": generate_text(seed, lang=lang), "lang": lang}
        for lang, count in counts.items()
        for seed in range(count)
    ]
    return documents(
        [
            *rows,
            {"text": "123", "lang": "digits"},
            {"text": None, "lang": "none"},
            {"text": "no label"},
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_training_df(), sample_rows=60, sample_characters=500
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = [
        rng.normal(0, 0.3, shape) for shape in ((257, 8), (40, 48), (48, 3), (3,))
    ]
    ngrams = rng.integers(20, size=(12, 4, 5))
    labels = np.array([0, 1, 2, 1])

    def compute_loss(embedding, filters, output, bias):
        pooled = (embedding[ngrams].reshape(12, 4, 40) @ filters).max(axis=0)
        return -np.log(softmax(pooled @ output + bias)[np.arange(4), labels]).mean()

    for i, gradient in enumerate(ByteNetwork(*weights).gradients(ngrams, labels)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            weight + delta if j == i else weight for j, weight in enumerate(weights)
        ]
        assert compute_loss(*perturbed) - compute_loss(*weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_learns_rare_languages_and_predicts_from_full_text(model):
    assert model.languages == ("east", "north", "south")
    expected = [*list(SYLLABLES) * 20, "south"]
    texts = [
        generate_text(f"new {seed}", 15, lang)
        for seed, lang in enumerate(expected[:-1])
    ]
    texts.append(
        generate_text(1, 10_000, "north") + generate_text(1, 30_000, "south").upper()
    )
    predictions = collect_by_key(
        identify_languages(documents(texts), model), "doc_id", "lang_pred", "score"
    )
    assert [predictions[doc_id][0] for doc_id in range(len(texts))] == expected
    assert predictions[len(texts) - 1][1] == pytest.approx(0.75, abs=0.05)


def test_creates_one_class_per_label_at_high_cardinality(spark, monkeypatch):
    # Only the classes are checked here, so keep training short.
    monkeypatch.setattr(language, "_STEPS_PER_LANGUAGE", 0)
    labels = tuple(f"l{i:03}" for i in range(520))
    model = train_language_model(
        documents({"text": generate_text(label, 10), "lang": label} for label in labels)
    )
    assert model.languages == labels and len(model.network.bias) == len(labels)


def test_rejects_more_labels_than_sample_rows(spark):
    assert train_language_model(make_training_df(), sample_rows=3).languages == (
        "east",
        "north",
        "south",
    )
    with pytest.raises(ValueError, match="more labels"):
        train_language_model(make_training_df(), sample_rows=2)


def test_training_is_independent_of_partitioning(model):
    retrained = train_language_model(
        make_training_df().repartition(5), sample_rows=60, sample_characters=500
    )
    assert np.array_equal(retrained.network.filters, model.network.filters)


def test_handles_edge_cases_duplicates_and_conflicting_columns(model):
    rows = make_edge_case_rows(generate_text(3, 200_000))
    result = identify_languages(
        with_conflicting_columns(documents(rows)), model, carry=["text", "score"]
    )
    predictions = result.collect()
    assert result.columns == ["text", "lang_pred", "score"] and len(predictions) == len(
        rows
    )
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert "Exchange" not in get_physical_plan(result)


def test_handles_empty_null_and_unlabelled_input(model):
    assert identify_languages(documents([]), model).collect() == []
    assert identify_languages(documents([None]), model).collect() == [(0, "und", 0)]
    unlabelled = documents([generate_text(1)])
    assert identify_languages(
        unlabelled, train_language_model(unlabelled)
    ).collect() == [(0, "und", 0)]


def test_held_out_accuracy_on_sample_corpus(spark, small):
    predictions = collect_by_key(
        predicted_languages(spark, small), "doc_id", "held_out", "lang_pred"
    )
    labels = {row["doc_id"]: row["lang"] for row in read_rows(small, "documents")}
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert predictions.keys() == labels.keys() and {
        doc_id for doc_id in predictions if predictions[doc_id][0]
    } == set(held_out_ids)
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id] for doc_id in held_out_ids])
        > 0.98
    )
