"""Test GRU language model training and full-text inference on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.gru import Network
from starloom.llm.language import LanguageModel, identify_language, filter_by_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset, create_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Both languages use the same letters, so the model must learn character order to distinguish them.
SYLLABLES = {"up": ["abc", "bcd", "abcd"], "down": ["cba", "dcb", "dcba"]}


def generate_text(language, num_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_words))


@pytest.fixture(scope="module")
def training_rows():
    rows = [
        (n, generate_text(language, 30, n), language)
        for language in SYLLABLES
        for n in range(40)
    ]
    return [*rows, (1, None, "mute"), (2, "123", "digits"), (None, "abc", None)]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return LanguageModel.fit(
        create_df(spark, LABELLED_SCHEMA, training_rows), max_documents=40, steps=60
    )


@pytest.fixture
def network():
    return Network(
        *(w.astype(float) for w in Network.random(3, 4, np.random.default_rng(0)))
    )


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    data = rng.integers(4, size=(6, 5))
    labels = rng.integers(3, size=5)

    def loss(weights):
        return -np.log(
            weights.probabilities(data, np.full(5, 6))[:, labels, np.arange(5)]
        ).mean()

    for name, gradient in network.gradient(data, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + d})
            for d in (delta, -delta)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_network_is_bidirectional_and_ignores_other_sequences_and_padding(network):
    data = np.random.default_rng(2).integers(256, size=(9, 2))
    batched_probs = network.probabilities(data, np.array([9, 4]))[..., 1]
    assert np.allclose(
        batched_probs[:4], network.probabilities(data[:4, 1:], np.array([4]))[..., 0]
    )
    assert not np.allclose(
        batched_probs[0], network.probabilities(data[:3, 1:], np.array([3]))[0, :, 0]
    )
    assert not batched_probs[4:].any()


def test_fit_is_independent_of_row_order(spark, training_rows, model):
    retrained = LanguageModel.fit(
        create_df(spark, LABELLED_SCHEMA, training_rows[::-1]),
        max_documents=40,
        steps=60,
    )
    assert retrained.languages == model.languages == ("down", "up")
    assert all(map(np.array_equal, retrained.network, model.network))


def test_predict_pools_over_entire_mixed_language_text(model):
    (prediction,) = model.predict(
        pa.array([f"{generate_text('up', 90_000)} {generate_text('down', 210_000)}"])
    ).tolist()
    assert prediction["lang_pred"] == "down"
    assert prediction["lang_share"] == pytest.approx(0.7, abs=0.03)
    assert prediction["score"] == pytest.approx(0.7, abs=0.05)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "42 + 😀 = ?")]
    predictions = identify_language(
        with_conflicting_columns(make_documents(spark, rows), "score", "lang"), model
    ).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES, 0 < row.score <= 1) == (
            has_letter,
            has_letter,
        )
        assert has_letter or (row.lang_pred, row.score) == ("und", 0)
    assert_passed_through(predictions, "lang")


def test_filters_by_score_and_language(spark, model):
    texts = [
        generate_text("up", 50),
        generate_text("down", 50),
        f"{generate_text('up', 60)} {generate_text('down', 50)}",
        None,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "_language0"
    )
    filtered_df = filter_by_language(docs_df, model, min_score=0.8, wanted=("up",))
    assert filtered_df.collect() == docs_df.filter("doc_id = 0").collect()


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, []))
    docs_df = make_documents(spark, [(1, "a"), (2, "")])
    assert to_multiset(
        identify_language(docs_df, empty_model).select("lang_pred")
    ) == to_multiset([["und"]] * 2)
    assert to_multiset(filter_by_language(docs_df, empty_model)) == to_multiset(
        [(1, "a")]
    )
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
