import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from cupcast.llm import block_max, bm25
from cupcast.llm.arrays import lengths_to_offsets
from cupcast.llm.block_max import (
    SCORE_SCALE,
    TopKHits,
    PostingLists,
    QueryBatch,
    search_shard,
)
from cupcast.llm.bm25 import Bm25Index
from cupcast.llm.queries import read_table, similar_documents
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpora import generate_text

QUERIES_SCHEMA = "query_id long, text string"


def terms(text: str | None) -> Counter:
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def brute_force_search(
    docs, queries, k: int, k1: float = 1.2, b: float = 0.75
) -> list[tuple]:
    """Return the top-k BM25 hits for each query by scoring every document."""
    doc_term_counts = [(row[0], terms(row[1])) for row in docs]
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    mean_length = np.mean([counts.total() for _, counts in doc_term_counts])

    def score(query: Counter, counts: Counter) -> float:
        length_norm = k1 * (1 - b + b * counts.total() / mean_length)
        return math.fsum(
            math.log(1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (counts[term] * (k1 + 1) / (counts[term] + length_norm))
            for term in query.keys() & counts.keys()
        )

    hits = []
    for query_id, text in queries:
        query = terms(text)
        ranked = sort_rows(
            (-score(query, counts), doc_id) for doc_id, counts in doc_term_counts
        )[:k]
        hits += [
            (query_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(ranked, 1)
            if neg_score
        ]
    return sort_rows(hits)


def assert_same_hits(actual, expected) -> None:
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-6
    )


@pytest.mark.parametrize(
    ("shard_documents", "k", "b"), [(10_000, 3, 0.75), (37, 10, 0.3)]
)
def test_top_k_is_exact_for_any_shard_size(
    documents, odd_rows, table, monkeypatch, as_on_a_cluster, shard_documents, k, b
):
    monkeypatch.setattr(bm25, "BLOCK_QUERIES", 25)
    rng = random.Random(5)
    hot_text = generate_text(rng, 30)
    texts = [
        hot_text if n % 3 == 0 else generate_text(rng, rng.randint(1, 80))
        for n in range(900)
    ]
    rows = [*zip(rng.sample(range(100, 2000), 900), texts), *odd_rows]
    queries = [*(row[:2] for row in rows[-60:]), (12, "absent"), (13, "KA ka absent")]
    index = Bm25Index(documents(rows), shard_documents)
    actual = collect_sorted_rows(index.search(table(QUERIES_SCHEMA, queries), k, b=b))
    assert_same_hits(actual, brute_force_search(rows, queries, k, b=b))


def test_multi_wave_search_preserves_hits_and_ties(documents, table, monkeypatch):
    monkeypatch.setattr(bm25, "FILES_PER_TASK", 1)
    monkeypatch.setattr(bm25, "MIN_TASKS_PER_CORE", 1e-6)
    monkeypatch.setattr(bm25, "BLOCK_QUERIES", 20)
    rng = random.Random(7)
    hot_text = generate_text(rng, 20)
    texts = [
        hot_text if n % 3 == 0 else generate_text(rng, rng.randint(1, 30))
        for n in range(300)
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), 300), texts),
        (None, hot_text),
        *[(-600, hot_text)] * 2,
    ]
    index = Bm25Index(documents(rows).repartition(6))
    actual = collect_sorted_rows(index.search(table(QUERIES_SCHEMA, rows[:40]), 5))
    assert_same_hits(actual, brute_force_search(rows, rows[:40], 5))


def test_task_returns_only_hits_that_outrank_initial_threshold():
    top_hits = TopKHits(1, k=4)
    top_hits.start_from(0, score=5, doc_id=20)
    top_hits.offer(0, np.array([4, 5, 5, 6]), np.array([1, 10, 30, 40]))
    assert top_hits.ids[top_hits.newcomers()].tolist() == [40, 10]


def test_pruning_skips_most_documents():
    rng = np.random.default_rng(0)
    tokens = rng.zipf(1.3, 400_000) % 5000
    doc_indices = np.arange(4000, dtype=np.uint16).repeat(100)
    postings = PostingLists.invert(tokens, doc_indices)
    query_terms = np.searchsorted(postings.terms, np.unique(tokens[:100]))
    queries = QueryBatch(
        postings.terms,
        np.log(4001 / postings.sizes),
        query_terms,
        np.array([0, len(query_terms)]),
    )
    top_hits = TopKHits(1, k=10)
    assert (
        search_shard(postings, np.arange(4000), np.full(4000, 1.2), queries, top_hits)
        < 800
    )
    assert top_hits.ids[0, 0] == 0


def check_synthetic_shard_search(lengths: np.ndarray, k1: float, weight_fn) -> int:
    """Check search on a random shard against exhaustive scoring, querying with every 20th document.

    Return the mean number of documents scored per query, rounded down.
    """
    doc_indices = np.arange(len(lengths), dtype=np.uint16).repeat(lengths)
    postings = PostingLists.invert(
        np.random.default_rng(1).zipf(1.2, len(doc_indices)) % 3000, doc_indices
    )
    counts = np.zeros((len(lengths), len(postings.terms)))
    counts[postings.texts, np.arange(len(postings.terms)).repeat(postings.sizes)] = (
        postings.counts
    )
    weights = weight_fn(len(lengths) / postings.sizes)
    query_masks = counts[::-20] > 0
    queries = QueryBatch(
        postings.terms,
        weights,
        query_masks.nonzero()[1],
        lengths_to_offsets(query_masks.sum(axis=1)),
    )
    length_norms = k1 * (0.25 + 0.75 * lengths / lengths.mean())
    top_hits = TopKHits(len(query_masks), k=10)
    num_scored = search_shard(
        postings, np.arange(len(lengths)), length_norms, queries, top_hits
    )

    impacts = (
        weights * SCORE_SCALE * counts / np.maximum(counts + length_norms[:, None], 1)
    )
    scores = query_masks @ np.ceil(impacts).T
    expected_ids = np.argsort(-scores, kind="stable")[:, :10]
    assert np.array_equal(
        top_hits.scores, np.take_along_axis(scores, expected_ids, axis=1)
    )
    assert np.array_equal(
        top_hits.ids[top_hits.newcomers()], expected_ids[top_hits.newcomers()]
    )
    return num_scored // len(query_masks)


def test_pruning_is_effective_with_varying_document_lengths():
    lengths = np.sort(np.random.default_rng(2).lognormal(5, 1, 3000).astype(int))
    assert check_synthetic_shard_search(lengths, 1.2, np.log1p) < 60


@pytest.mark.parametrize("k1", [0, 1.2])
@pytest.mark.parametrize(
    "weigh", [np.log1p, np.square, lambda inverse_freq: 1e-9 * inverse_freq]
)
def test_quantized_bounds_preserve_hits_at_extreme_lengths_and_weights(
    monkeypatch, k1, weigh
):
    monkeypatch.setattr(block_max, "PRODUCT_QUERIES", 4)
    monkeypatch.setattr(block_max, "WALK_POSTINGS", 500)
    monkeypatch.setattr(block_max, "PORTION_POSTINGS", 700)
    check_synthetic_shard_search(
        np.repeat([0, 1, 2, 50, 100_000], [5, 90, 90, 100, 16]), k1, weigh
    )


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    docs = read_table(spark, medium_dir).select("doc_id", "text").collect()
    expected = brute_force_search(
        docs, [row for row in docs if row.doc_id % 20 == 0], 10
    )
    assert_same_hits(
        collect_sorted_rows(similar_documents(spark, medium_dir)), expected
    )


@pytest.mark.parametrize(
    ("texts", "queries"), [([], ["a"]), (["a"], []), ([None], ["a", None])]
)
def test_empty_or_null_input_returns_no_hits(documents, table, texts, queries):
    index = Bm25Index(documents(enumerate(texts)))
    assert index.search(table(QUERIES_SCHEMA, enumerate(queries)), 3).isEmpty()
