import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cupcast.operators import graphs
from cupcast.operators.graphs import (
    connected_components,
    damped_average,
    follow_pointers,
)
from cupcast.operators.lookups import (
    broadcast_if_small,
    expand_aliases,
    canonicalize,
    lookup,
)
from cupcast.operators.members import build_new_members, union_by_priority
from cupcast.operators.ordering import (
    nulls_last,
    number_rows_in_file_order,
    number_rows,
    rank_descending,
    add_running_totals,
)
from cupcast.operators.similarity import find_nearest_names
from tests.comparison import sort_rows, collect_sorted_rows

ALIAS_SCHEMA = "raw_name string, canonical_name string"


def test_aliases_match_exactly_and_resolve_one_hop(table):
    aliases = table(ALIAS_SCHEMA, [("a", "b"), ("b", "c")])
    canonical_df = canonicalize(
        table("team string", ["a", "A", "z", None]), aliases, name="team"
    )
    assert collect_sorted_rows(canonical_df) == [
        ("A", "A"),
        ("a", "b"),
        ("z", "z"),
        (None, None),
    ]


def test_expand_aliases_omits_own_name_when_aliased_elsewhere(table):
    aliases = table(ALIAS_SCHEMA, [("a", "b"), ("b", "c"), ("d", "d")])
    spellings = expand_aliases(table("name string", ["b", "d", "e"]), "name", aliases)
    assert collect_sorted_rows(spellings, "spelling", "name") == [
        ("a", "b"),
        ("d", "d"),
        ("e", "e"),
    ]


def test_null_join_keys_do_not_match(table):
    joined_df = lookup(
        table("k int", [1, None]), table("k int, v int", [(1, 7), (None, 8)]), ["k"]
    )
    assert collect_sorted_rows(joined_df) == [(1, 7), (None, None)]


def test_table_above_broadcast_threshold_is_unchanged(spark):
    df = spark.range(50)
    assert broadcast_if_small(df, max_rows=49) is df
    assert broadcast_if_small(df, max_rows=50).count() == 50


def test_union_by_priority_takes_all_attributes_from_first_source(table):
    primary_df = table(
        "k int, a string, b int", [(1, None, 1), (1, "y", None), (1, "y", 5)]
    )
    secondary_df = table("k int, a string", [(1, "x"), (2, "x")])
    assert collect_sorted_rows(
        union_by_priority([primary_df, secondary_df], "k", ["a", "b"])
    ) == [
        (1, 1, "y", 5),
        (2, 2, "x", None),
    ]


def test_new_members_continue_surrogate_key_sequence(table):
    existing_df = table("id bigint, name string", [(4, "b")])
    new_members = build_new_members(
        existing_df, table("name string", ["c", "b", "a", "c", None]), "name", "id"
    )
    assert collect_sorted_rows(new_members, "id", "name") == [(5, "a"), (6, "c")]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_ordered_under_skew(
    table, as_on_a_cluster, partitions
):
    values = [*range(100), *[50] * 400, None, None]
    df = table("value int", values).repartition(partitions)
    numbered_df = number_rows(df, nulls_last("value"), "no", start=10)
    expected = [
        (row_no, value)
        for row_no, (value,) in enumerate(sort_rows((v,) for v in values), 10)
    ]
    assert collect_sorted_rows(numbered_df, "no", "value") == expected


def test_grouped_running_totals_span_range_partitions(table, as_on_a_cluster):
    rng = random.Random(1)
    groups = rng.choices([None, "a", "hot", "z"], [30, 1, 60, 9], k=600)
    rows = [(group, step, rng.randint(0, 3)) for step, group in enumerate(groups)]
    running_totals, expected = Counter(), []
    for group, step, count in rows:
        running_totals[group] += count
        expected.append((step, running_totals[group]))
    actual = add_running_totals(
        table("g string, step int, n int", rows), ["step"], {"sum": "n"}, ["g"]
    )
    assert collect_sorted_rows(actual, "step", "sum") == expected


def test_ties_share_a_rank_and_leave_gaps(table, as_on_a_cluster):
    values = random.Random(2).choices(range(40), k=200)
    ranked_df = rank_descending(table("value int", values), ["value"], "rank")
    assert collect_sorted_rows(ranked_df) == sorted(
        (v, 1 + sum(other > v for other in values)) for v in values
    )


def test_file_order_row_numbers_are_independent_of_split_size(
    spark, settings, tmp_path
):
    path = str(tmp_path / "rows")
    spark.range(0, 3000, numPartitions=3).write.option(
        "parquet.block.size", 1000
    ).parquet(path)
    for split_bytes in ("128m", "2k"):
        with settings({"spark.sql.files.maxPartitionBytes": split_bytes}):
            numbered_df = number_rows_in_file_order(spark.read.parquet(path), "no")
            assert collect_sorted_rows(numbered_df) == [(n, n + 1) for n in range(3000)]


def test_follow_pointers_handles_long_chains_and_cycles(table):
    chain = [(f"c{n}", f"c{n - 1}") for n in range(1, 70)]
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("tail", "x")]
    resolved_df = follow_pointers(table("node string, target string", chain + cycle))
    assert collect_sorted_rows(resolved_df) == sorted(
        [(f"c{n}", "c0", n) for n in range(1, 70)]
        + [(node, None, None) for node, _ in cycle]
    )


def test_connected_components_of_long_shuffled_paths(table):
    nodes = random.Random(3).sample(range(1000), 300)
    paths = [nodes[:200], nodes[200:298]]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    edges += [(nodes[298], None), (nodes[299], nodes[299]), (None, None)]
    components = [*paths, nodes[298:299], nodes[299:]]
    actual = connected_components(table("a int, b int", edges))
    assert collect_sorted_rows(actual) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize("broadcast_limit", [0, 30])
def test_damped_average_solves_the_linear_system(
    table, as_on_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", broadcast_limit)
    rng = np.random.default_rng(4)
    weights = np.diag(rng.integers(1, 4, 29), 1)
    weights[0, 2:20] = 1000
    weights[19, 20] = 0
    weights += weights.T
    base = rng.uniform(1, 4, 30)
    expected = np.linalg.solve(
        np.eye(30) - weights / weights.sum(axis=1, keepdims=True) / 2, base
    )

    nodes = table("node int, base double", list(enumerate(base)))
    edges = [(a, b, weights[a, b]) for a, b in zip(*weights.nonzero())]
    solution_df = damped_average(
        nodes, table("node int, neighbour int, weight int", edges), 0.5, 1e-9
    )
    _, values = zip(*collect_sorted_rows(solution_df, "node", "value"))
    assert values == pytest.approx(expected, abs=1e-9)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, previous[j] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_find_nearest_names_matches_brute_force(table):
    names = [
        "".join(letters)
        for size in range(5)
        for letters in product("aÉé𝒜 ", repeat=size)
    ]
    known_names = random.Random(5).sample(names, 60)
    expected = []
    for name in names:
        distances = (
            (edit_distance(name.strip().lower(), k.strip().lower()), k)
            for k in known_names
        )
        if candidates := sorted(pair for pair in distances if pair[0] <= 1):
            expected.append((name, candidates[0][1], candidates[0][0], len(candidates)))
    actual = find_nearest_names(
        table("name string", names), table("name string", known_names)
    )
    assert collect_sorted_rows(actual) == sorted(expected)
