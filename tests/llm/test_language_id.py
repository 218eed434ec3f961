import random
from itertools import pairwise, product

import numpy as np
import pytest

from cupcast.llm.language_id import LanguageModel, viterbi_decode
from cupcast.llm.queries import document_languages, read_table
from cupcast.sources.literals import create_literal_table
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpora import SYLLABLES, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]
    rows += [(None, "no text"), ("123", "no letters"), ("words of no language", None)]
    return LanguageModel.fit(
        create_literal_table(spark, rows, "text string, lang string")
    )


def test_viterbi_paths_are_optimal():
    rng = np.random.default_rng(0)
    scores = -rng.integers(0, 5, (3, 20)).astype(np.float32)
    offsets = np.cumsum([0, *range(7)] * 9)
    codes = rng.integers(0, 20, offsets[-1])
    path = viterbi_decode(scores, codes, offsets, switch_penalty=2)
    for start, end in pairwise(offsets):

        def score_path(states) -> float:
            emission_score = sum(
                scores[state, code] for state, code in zip(states, codes[start:end])
            )
            return emission_score - 2 * sum(a != b for a, b in pairwise(states))

        assert score_path(path[start:end]) == max(
            map(score_path, product(range(3), repeat=end - start))
        )


def test_detects_spans_in_mixed_language_text(model, documents):
    rng = random.Random(1)
    parts = [
        ("bb", generate_text(rng, 12, "bb")),
        ("aa", generate_text(rng, 90)),
        ("cc", "ПРИВЕ"),
    ]
    mixed_text = "𝟙😀 " + " — 42 — ".join(text for _, text in parts) + "!"
    loanword_text = (
        f"{generate_text(rng, 20)} scheinberung 日本語 {generate_text(rng, 20)}"
    )
    first, second = (
        model.identify(documents([(1, mixed_text), (2, loanword_text)]))
        .sort("doc_id")
        .collect()
    )
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in first.spans
    ] == parts
    assert first.lang_pred == "aa" and 0.7 < first.score < 0.95
    assert second.spans == [("aa", 0, len(loanword_text))] and second.score > 0.99


def test_handles_edge_case_documents(model, documents, odd_rows):
    assert model.languages == ["aa", "bb", "cc"]
    predictions = model.identify(documents(odd_rows)).collect()
    has_letters = [(row[0], any(map(str.isalpha, row[1] or ""))) for row in odd_rows]
    assert sort_rows(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sort_rows(has_letters)
    assert all(
        (0 < row.score <= 1) == bool(row.spans) == (row.lang_pred != "und")
        for row in predictions
    )
    assert {row.lang_pred for row in predictions if row.doc_id in (-7, 4, 5, 6, 8)} == {
        "aa"
    }


def test_bounded_sample_is_independent_of_partitioning(documents, odd_rows):
    docs = documents(odd_rows)
    first, second = (LanguageModel.fit(df, 6) for df in (docs, docs.repartition(4)))
    assert np.array_equal(first.weights, second.weights)


def test_predicts_undetermined_without_training_data(documents):
    model = LanguageModel.fit(documents([]))
    assert collect_sorted_rows(model.identify(documents([(1, "text")]))) == [
        (1, "und", 0.0, [])
    ]
    assert model.identify(documents([])).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir), "doc_id"
    )
    held_out = collect_sorted_rows(
        predictions_df.where("held_out"), "lang", "lang_pred"
    )
    assert 250 < len(held_out) < 420
    assert np.mean([lang == predicted for lang, predicted in held_out]) > 0.97


def test_max_languages_is_configurable(documents):
    docs = documents([(1, "ka lo", "aa"), (2, "schein", "bb")])
    assert LanguageModel.fit(docs, max_languages=2).languages == ["aa", "bb"]
    with pytest.raises(ValueError, match="more than 1 values"):
        LanguageModel.fit(docs, max_languages=1)
