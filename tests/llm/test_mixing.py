import random
import re
from collections import Counter, defaultdict

import pytest

from cupcast.llm import mixing
from cupcast.llm.mixing import SourceMixture, named_weights, round_robin_weights
from cupcast.llm.queries import MIX_BUDGET, plan_mix
from tests.comparison import collect_sorted_rows


def group_by_source(report_df) -> dict:
    grouped = defaultdict(list)
    for row in report_df.collect():
        grouped[row.source].append(row)
    return grouped


def test_source_shortfall_is_redistributed_by_weight(documents):
    sizes = {"A": 10, "B": 300, "a": 400, "é": 90, None: 200}
    rows = [
        (n, "w " * size, "aa", source) for n, (source, size) in enumerate(sizes.items())
    ]
    report_df = plan_mix(documents(rows)).report(MIX_BUDGET)
    # The budget of 1,500 is split 5:2:1:5:2. Two sources hit their cap first, then the null source.
    expected = {"A": 20, "B": 600, "a": 300, "é": 180, None: 400}
    assert dict(collect_sorted_rows(report_df, "source", "target")) == pytest.approx(
        expected
    )


def test_threshold_samples_match_sorting_and_are_nested(documents, as_on_a_cluster):
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["b", "c", None, "unnamed"]
    docs = documents(
        [(n, "w " * rng.randint(0, 40), "aa", sources[n % 8]) for n in range(9000)]
    )
    sample_hashes = dict(docs.select("doc_id", mixing._sample_hash(0)).collect())
    mix = SourceMixture(
        docs, named_weights({"hot": 3, "b": 1, "c": 0.5, None: 1}), [0.1, 0.4, 1.3], 2
    )

    previous_copies = Counter()
    for budget in (0.1, 0.4, 1.3):
        grouped = group_by_source(mix.report(budget))
        total_size = sum(row.size for rows in grouped.values() for row in rows)
        assert sum(rows[0].target for rows in grouped.values()) == pytest.approx(
            budget * total_size
        )
        for rows in grouped.values():
            sampled_size = 0
            for row in 2 * sorted(rows, key=lambda row: sample_hashes[row.doc_id]):
                if sampled_size + row.size / 2 >= row.target:
                    break
                sampled_size += row.size
            assert sum(row.taken for row in rows) == sampled_size
        copies = Counter(
            {row.doc_id: row.copies for rows in grouped.values() for row in rows}
        )
        assert previous_copies <= copies and max(copies.values()) <= 2
        assert not any(row.copies for row in grouped["unnamed"])
        previous_copies = copies


def test_mixing_edge_cases_is_independent_of_partitioning(documents, odd_rows):
    docs = documents(odd_rows)
    mix = plan_mix(docs)
    report = mix.report(MIX_BUDGET).collect()
    sizes = Counter((row[0], len((row[1] or "").encode().split())) for row in odd_rows)
    assert Counter((row.doc_id, row.size) for row in report) == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    assert Counter(
        plan_mix(docs.repartition(5)).report(MIX_BUDGET).collect()
    ) == Counter(report)

    mixed_df = mix.documents(MIX_BUDGET)
    assert mixed_df.dtypes == docs.dtypes
    expected_copies = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_plan_has_no_sort_or_shuffle(documents, capsys):
    plan_mix(documents([(1, "a b"), (2, "c")])).documents(MIX_BUDGET).explain()
    assert not re.search(r"Sort|\bExchange", capsys.readouterr().out)


def test_empty_input_returns_no_rows(documents):
    mix = plan_mix(documents([]))
    assert mix.report(MIX_BUDGET).isEmpty() and mix.documents(MIX_BUDGET).isEmpty()
    with pytest.raises(ValueError, match="planned for"):
        mix.report(0.5)


def test_rejects_negative_weight(documents):
    with pytest.raises(ValueError, match="negative"):
        SourceMixture(documents([(1, "a")]), round_robin_weights(-1), [1.0], 1)
