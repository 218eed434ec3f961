import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cupcast.llm import simhash
from cupcast.llm.bk_trees import NUM_DISTANCES, BKForest
from cupcast.llm.queries import near_duplicates, read_table
from cupcast.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpora import generate_text


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius: int = 3) -> dict[int, frozenset]:
    """Map each fingerprint to its connected component using brute-force pairwise comparison."""
    unvisited, groups = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other for other in unvisited if (member ^ other).bit_count() <= radius
            }
            unvisited -= neighbours
            members += neighbours
        groups |= dict.fromkeys(members, frozenset(members))
    return groups


def reference_components(rows) -> list[tuple]:
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_groups(value for _, value in fingerprints)
    min_doc_ids = {
        groups[value]: doc_id for doc_id, value in reversed(sort_rows(fingerprints))
    }
    return sort_rows(
        (doc_id, value, min_doc_ids[groups[value]]) for doc_id, value in fingerprints
    )


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, a long chain, pairs just inside and outside the radius, and singletons."""
    rng = random.Random(3)

    def flip_bits(value: int, count: int, high_bits: int = 64) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64 - high_bits, 64), count)
        )

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flip_bits(chain[-1], 3))
    random_values = [rng.getrandbits(64) for _ in range(300)]
    boundary_values = [
        flip_bits(value, 3 + n % 2) for n, value in enumerate(random_values[:200])
    ]
    cluster = [flip_bits(centre, rng.randint(2, 6), high_bits=28) for _ in range(500)]
    return sorted({0, 2**64 - 1, *chain, *random_values, *boundary_values, *cluster})


@pytest.mark.parametrize("radius", [0, 3, 10])
def test_bk_forest_search_matches_brute_force(radius):
    values = np.array(make_clustered_fingerprints(), np.uint64)
    forest, roots = BKForest.build(values, (values % 3).astype(np.int64))
    nodes = forest.values
    parents, distances = np.divmod(forest.edges, NUM_DISTANCES)
    assert np.array_equal(np.bitwise_count(nodes[parents] ^ nodes[3:]), distances)

    actual = [
        pair for hits in forest.search(nodes, roots, radius) for pair in zip(*hits)
    ]
    is_match = (np.bitwise_count(nodes[:, None] ^ nodes) <= radius) & (
        nodes[:, None] % 3 == nodes % 3
    )
    assert sorted(actual) == list(zip(*is_match.nonzero()))


@pytest.mark.parametrize(("max_tree_nodes", "max_broadcast"), [(8192, 10**6), (100, 0)])
def test_clustering_preserves_connectivity_in_skewed_buckets(
    table, monkeypatch, max_tree_nodes, max_broadcast
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", max_broadcast)
    values = make_clustered_fingerprints()
    signed_df = table(
        "fingerprint long", np.array(values, np.uint64).view(np.int64).tolist()
    )
    components = {}
    for node, component in simhash._cluster_fingerprints(
        signed_df, 3, max_tree_nodes
    ).collect():
        components.setdefault(component, set()).add(node % 2**64)
    expected = {group for group in reference_groups(values).values() if len(group) > 1}
    assert {
        frozenset(group) for group in components.values() if len(group) > 1
    } == expected


def test_deduplicates_edge_case_rows_and_near_duplicates(documents, odd_rows):
    rng = random.Random(4)
    original = generate_text(rng, 1500)
    edited = [(30 + n, f"{original} {generate_text(rng, 3)}") for n in range(20)]
    rows = [*odd_rows, (29, original.upper()), *edited]
    docs = documents(rows)
    expected = reference_components(rows)
    actual = collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
    )
    assert (
        sort_rows(
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        )
        == expected
    )
    assert sum(component_id == 29 for _, _, component_id in actual) > 15

    deduped_df = drop_near_duplicates(docs)
    groups = reference_groups(value for _, value, _ in expected)
    deduped_counts = Counter(
        (row.doc_id, groups[reference_fingerprint(row.text)])
        for row in deduped_df.collect()
    )
    assert deduped_counts == Counter(
        {(component_id, groups[value]) for _, value, component_id in expected}
    )
    assert deduped_df.dtypes == docs.dtypes


def test_sample_corpus_matches_reference(spark, small_dir):
    expected = reference_components(
        read_table(spark, small_dir).select("doc_id", "text").collect()
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert collect_sorted_rows(near_duplicates(spark, small_dir)) == expected_hex


def test_empty_input_returns_empty_output(documents):
    assert drop_near_duplicates(documents([])).isEmpty()
