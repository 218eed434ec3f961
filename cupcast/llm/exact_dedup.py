"""Two-pass exact deduplication that avoids shuffling unique documents.

The first pass builds a Bloom filter of candidate duplicate hashes. The second groups only the rows
that match the filter, by their full SHA-256. All other rows bypass the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace. Null is treated as
empty, and texts are hashed in full regardless of length. The row with the most characters is kept,
with ties broken by ascending `doc_id`, nulls last. If rows tie on both, exactly one is kept. Groups
are aggregated map-side first, so a group of any size costs one row per task. Empty input yields
empty output. Only `doc_id` and `text` affect deduplication; other columns may have any name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupcast.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from cupcast.operators.lookups import lookup
from cupcast.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    The texts are read once; both passes scan a materialized table of their hashes.
    """
    hashes = materialize(
        docs.select(
            _hash_text().alias("digest"),
            _dedup_sort_key()
            .withField("row", F.monotonically_increasing_id())
            .alias("rank"),
        )
    )
    duplicate_filter = BloomFilter.of_repeats(hashes, "digest", max_filter_bytes)
    unique_rows, candidates = duplicate_filter.split(hashes, "digest")
    groups = candidates.groupBy("digest").agg(
        F.min("rank").alias("best"), F.count("*").alias("size")
    )
    annotated = unique_rows.selectExpr("*", "rank AS best", "1L AS size").unionByName(
        lookup(candidates, groups, ["digest"])
    )
    return annotated.selectExpr(
        "rank.doc_id",
        "best.doc_id AS keep_id",
        "size AS group_size",
        "rank.row = best.row AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the deduplicated rows of `docs`, preserving all columns."""
    duplicate_filter = BloomFilter.of_repeats(docs, _hash_text(), max_filter_bytes)
    unique_rows, candidates = duplicate_filter.split(docs, _hash_text())
    ranked = candidates.select(
        _hash_text().alias("digest"),
        _dedup_sort_key().alias("rank"),
        F.struct("*").alias("row"),
    )
    deduplicated = ranked.groupBy("digest").agg(F.min_by("row", "rank").alias("row"))
    return unique_rows.union(deduplicated.select("row.*"))


def _hash_text() -> Column:
    text = F.coalesce(F.col("text"), F.lit(""))
    for whitespace in " \t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace))
    return F.unhex(F.sha2(text, 256))


def _dedup_sort_key() -> Column:
    return F.struct(
        (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness"),
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id"),
    )
