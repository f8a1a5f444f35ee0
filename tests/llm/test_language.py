import random

import numpy as np
import pytest

from lodgemart.llm.byte_network import ByteNetwork
from lodgemart.llm.language import identify_language, train_language_model
from lodgemart.llm.queries import document_languages
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES_BY_LANGUAGE = {
    "aa": ["tak", "lim", "sor"],
    "bb": ["kat", "mil", "ros"],
    "cc": ["水", "火", "жи"],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["aa"] * 60 + ["bb", "cc"] * 15
    rows = [
        (doc_id, generate_text(rng, 30, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [(None, None, "dd"), (90, "123", "ee"), (91, "tak", None), rows[0]]
    return train_language_model(table(spark, rows, LABELLED_SCHEMA), steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 256, (6, 12))
    labels = rng.integers(0, 3, 6)
    network = ByteNetwork(3, filters=4)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }

    def compute_loss():
        probabilities = network._classify(network._convolve(windows)[1].max(axis=0))[1]
        return -np.log(probabilities[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        loss_before = compute_loss()
        network.weights[name] += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_predictions_on_unseen_texts_aggregate_all_windows(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 4, syllables) for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    texts.append(
        f"{generate_text(rng, 30_000, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(rng, 70_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    )
    predictions = collect_by_id(identify_language(make_documents(spark, texts), model))
    assert model.languages == list(SYLLABLES_BY_LANGUAGE)
    assert [predictions[doc_id].lang_pred for doc_id in range(4)] == [
        "aa",
        "bb",
        "cc",
        "bb",
    ]
    assert predictions[3].score == pytest.approx(0.7, abs=0.02)


def test_handles_null_empty_non_alphabetic_and_duplicate_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 😀"),
        (None, "katmil ros"),
        (None, "katmil ros"),
    ]
    result_df = identify_language(
        with_conflicting_columns(table(spark, rows), "lang", "score", "data"), model
    )
    predictions = sorted(
        (row.lang_pred, round(row.score)) for row in result_df.collect()
    )
    assert predictions == [("bb", 1)] * 2 + [("und", 0)] * 3
    assert_columns_preserved(result_df, "lang", "data")


def test_duplicate_and_non_alphabetic_rows_do_not_affect_training_sample(
    spark, monkeypatch
):
    training_samples = []
    monkeypatch.setattr(
        ByteNetwork, "fit", lambda _, windows, *args: training_samples.append(windows)
    )
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 30, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 30)
    ]
    noise_rows = [rows[0], (None, None, "bb"), (None, "123", "bb")] * 1000
    for corpus in (rows, rows + noise_rows):
        model = train_language_model(
            table(spark, corpus, LABELLED_SCHEMA), per_language=10
        )
        assert model.languages == ["aa", "bb"]
    assert np.array_equal(*training_samples)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df)
    assert identify_language(empty_df, model).count() == 0
    assert identify_language(make_documents(spark, ["tak"]), model).first()[2:] == (
        "und",
        0.0,
    )


def test_held_out_accuracy_on_sample_data(spark, sample_source):
    docs_df = spark.read.parquet(f"{sample_source}/documents.parquet")
    held_out_df = document_languages(spark, sample_source).where("held_out")
    predictions = held_out_df.join(docs_df, "doc_id").toPandas()
    assert (
        len(predictions) > 100
        and (predictions.lang_pred == predictions.lang).mean() > 0.98
    )
    assert predictions.score.between(0, 1).all()
