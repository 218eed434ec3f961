"""The toxic terms in these tests are made-up words."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cupcast.llm import text_cnn
from cupcast.llm.queries import read_table, toxicity_scores
from cupcast.llm.text_cnn import CnnParams, TextCnn, hash_words
from cupcast.llm.toxicity import (
    ToxicityModel,
    tune_language_thresholds,
    apply_thresholds,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
SCORES_SCHEMA = "doc_id long, lang string, score double"
SHORT_TRAINING_PARAMS = CnnParams(steps=80)


def hash_texts(texts) -> list[np.ndarray]:
    word_hashes, offsets = hash_words(pa.array(texts, pa.string()))
    return np.split(word_hashes, offsets[1:-1])


def test_gradients_match_finite_differences():
    texts = hash_texts(["ka lo zork mi", "ka lo", "zork tu", ""])
    labels = np.array([1, 0, 1, 0])
    network = TextCnn.fit(texts, labels, CnnParams(steps=5))
    network.filters = network.filters.astype(float)

    def compute_loss() -> float:
        probabilities = network.probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    _, *gradients = network._gradients(
        network._strongest_windows(texts), labels, decay=0
    )
    dense_params = (network.filters, network.biases, network.weights, network.intercept)
    for param, gradient in zip(dense_params, gradients):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        param.flat[max_index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_wider_filters_learn_word_order():
    rng = random.Random(0)
    labels = np.arange(400) % 2
    texts = [
        f"{generate_text(rng, 4)} {['zork you', 'you zork'][y]} {generate_text(rng, 4)}"
        for y in labels
    ]
    network = TextCnn.fit(hash_texts(texts[:300]), labels[:300], CnnParams(steps=200))
    assert (
        np.mean((network.probabilities(hash_texts(texts[300:])) > 0.5) == labels[300:])
        > 0.95
    )


def test_detects_toxic_term_anywhere_in_long_text(monkeypatch):
    rng = random.Random(0)
    labels = np.arange(200) % 4 == 0
    texts = [
        f"{generate_text(rng, 15)} {'zork' * y} {generate_text(rng, 15)}"
        for y in labels.tolist()
    ]
    network = TextCnn.fit(hash_texts(texts), labels, SHORT_TRAINING_PARAMS)
    long_text = generate_text(rng, 20_000)
    test_inputs = hash_texts(
        [long_text, f"{long_text} ZORK!", f"zork {long_text}", None]
    )
    probabilities = network.probabilities(test_inputs)
    assert list(probabilities > 0.5) == [False, True, True, False]
    monkeypatch.setattr(text_cnn, "WINDOWS_AT_ONCE", 7)
    assert network.probabilities(test_inputs) == pytest.approx(probabilities)


def test_handles_edge_case_rows_and_labels(documents, odd_rows, table, as_on_a_cluster):
    rng = random.Random(1)
    rows = [
        (100 + n, f"{generate_text(rng, 30)} {'zork' * (n % 4 == 0)}")
        for n in range(240)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(200)]
    labels += [
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
        (1, 0),
        (4, 0),
        (4, 0),
        (-7, 0),
    ]
    docs = documents(rows + odd_rows)
    labels = table(LABELS_SCHEMA, labels)
    model = ToxicityModel.fit(
        docs, labels, max_documents=150, max_words=4000, params=SHORT_TRAINING_PARAMS
    )

    filtered_df = model.drop_toxic(docs, model.calibrate(docs, labels))
    expected = Counter(
        row[:2] for row in rows + odd_rows if "zork" not in (row[1] or "")
    )
    assert (
        Counter(collect_sorted_rows(filtered_df, "doc_id", "text")) == expected
        and filtered_df.dtypes == docs.dtypes
    )

    refit_model = ToxicityModel.fit(
        docs.repartition(5), labels, 150, 4000, SHORT_TRAINING_PARAMS
    )
    assert collect_sorted_rows(
        docs.select(refit_model.score("text"))
    ) == collect_sorted_rows(docs.select(model.score("text")))


def test_per_language_thresholds_separate_classes(table):
    class_scores = {
        "high": (0.555, 0.9),
        "low": (0.02, 0.105),
        "usual": (0.1, 0.8),
        None: (0.5, 0.6),
    }
    rows = [
        (lang, scores[y], y) for lang, scores in class_scores.items() for y in (0, 1)
    ] * 30
    rows += [("rare", 0.5, 0), ("rare", 0.6, 1)]
    scores = table(SCORES_SCHEMA, [(n, *r[:2]) for n, r in enumerate(rows)])
    thresholds = tune_language_thresholds(
        scores, table(LABELS_SCHEMA, [(n, r[2]) for n, r in enumerate(rows)])
    )
    assert collect_sorted_rows(thresholds) == [
        ("high", 0.56),
        ("low", 0.1),
        ("usual", 0.3),
    ]
    rejected_df = (
        apply_thresholds(scores, thresholds)
        .where("rejected")
        .select("lang", "score")
        .distinct()
    )
    tuned_rejections = [("high", 0.9), ("low", 0.105), ("usual", 0.8)]
    assert set(collect_sorted_rows(rejected_df)) == {
        *tuned_rejections,
        ("rare", 0.5),
        ("rare", 0.6),
        (None, 0.5),
        (None, 0.6),
    }


def test_rejects_nothing_without_labels(documents, table):
    docs = documents([(1, "text"), (2, None)])
    labels = table(LABELS_SCHEMA, [])
    model = ToxicityModel.fit(docs, labels)
    assert model.drop_toxic(docs, model.calibrate(docs, labels)).count() == 2


def test_held_out_accuracy(spark, medium_dir):
    scores = toxicity_scores(spark, medium_dir)
    assert (
        scores.where("score BETWEEN 0 AND 1 AND predicted = int(score >= 0.3)").count()
        == 1000
    )
    held_out_df = scores.where("held_out").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] + confusion_matrix[0, 0] > 0.9 * confusion_matrix.total()
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
