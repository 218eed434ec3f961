from collections import Counter

import pytest
from pyspark.sql import functions as F

from cupcast.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from cupcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cupcast.llm.queries import exact_copies, read_table
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.corpora import run_reference_sql


def test_bloom_filter_finds_all_duplicate_keys_with_few_false_positives(spark):
    skewed_key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id < 600 THEN id DIV 3 ELSE id % 29400 END"
    )
    keys_df = spark.range(0, 30_000, 1, 4).selectExpr(f"{skewed_key_expr} AS key")
    bloom_filter = BloomFilter.of_repeats(keys_df, "key")
    labeled_df = keys_df.groupBy("key").agg((F.count("*") > 1).alias("repeated"))
    confusion_matrix = Counter(
        map(
            tuple, labeled_df.select("repeated", bloom_filter.may_hold("key")).collect()
        )
    )
    assert confusion_matrix[True, True] >= 200 and confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] < 0.02 * confusion_matrix[False, False]


def test_bloom_filter_respects_size_limit_without_false_negatives(spark):
    keys_df = spark.range(5000).selectExpr("nullif(id, 7) AS key")
    bloom_filter = BloomFilter.of(keys_df, "key", max_bytes=1024)
    assert (
        bloom_filter.nbytes <= 1024 and bloom_filter.split(keys_df, "key")[0].isEmpty()
    )


@pytest.mark.parametrize("max_filter_bytes", [MAX_FILTER_BYTES, 1])
def test_edge_cases_match_reference_sql(
    documents, odd_rows, as_on_a_cluster, max_filter_bytes
):
    docs = documents(
        odd_rows + [(100 + n, "hot" if n % 3 else f"t{n}") for n in range(900)]
    )
    expected = run_reference_sql(
        "exact_copies", documents=docs.select("doc_id", "text").toArrow()
    )
    assert_same_table(find_exact_duplicates(docs, max_filter_bytes).toArrow(), expected)

    deduplicated_df = drop_exact_duplicates(docs, max_filter_bytes)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = Counter(expected.filter(expected["kept"])["doc_id"].to_pylist())
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected_ids


def test_keeps_longest_text_and_ignores_only_ascii_whitespace(documents):
    rows = [
        (1, "a b"),
        (2, " a\tb"),
        (3, "a\n\nb"),
        (4, "a\N{NO-BREAK SPACE}b"),
        (5, "A b"),
    ]
    actual = collect_sorted_rows(
        find_exact_duplicates(documents(rows)), "doc_id", "keep_id", "group_size"
    )
    assert actual == [(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)]


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(
        "exact_copies", documents=read_table(spark, medium_dir).toArrow()
    )
    assert_same_table(exact_copies(spark, medium_dir).toArrow(), expected)


def test_empty_input_returns_no_rows(documents):
    assert (
        find_exact_duplicates(documents([])).isEmpty()
        and drop_exact_duplicates(documents([])).isEmpty()
    )
