"""Exact BM25 top-k retrieval for a large set of queries over a full corpus.

Each task indexes the documents it reads, so neither texts nor postings are shuffled. Document
frequencies and the average document length are computed across all shards, which makes scores
comparable: a query's global top k can be merged from the top k of each shard group.

Shard groups are searched in rounds, each as large as all previous rounds combined. A task uses the
current k-th best hit as its threshold and returns only better hits, so a query shuffles about k
hits per round rather than k per group. Tasks read shards and queries directly from storage.

Terms are lowercased runs of letters and digits, compared by a 64-bit hash. The IDF of a term that
occurs in `n` of `N` documents is `ln(1 + (N - n + 0.5) / (n + 0.5))`.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupcast.llm.arrays import lengths_to_offsets, pack, unpack
from cupcast.llm.block_max import (
    SCORE_SCALE,
    TopKHits,
    PostingLists,
    QueryBatch,
    search_shard,
)
from cupcast.llm.words import Words, slice_batches
from cupcast.llm.workers import Batches, map_batches, map_groups, open_file
from cupcast.operators.lookups import lookup
from cupcast.operators.ordering import top_n_per_group
from cupcast.scratch import ScratchTable, materialize, new_scratch_path
from cupcast.sources.literals import create_literal_table

SHARD_DOCUMENTS = 1 << 14
SHARD_WORDS = 4_500_000

# Per-task limits on the number of queries, query characters and shard files. Loading a shard costs
# as much as several hundred queries, so the cost must be amortized over thousands.
BLOCK_QUERIES = 8192
BLOCK_CHARACTERS = 1 << 25
FILES_PER_TASK = 8
MIN_TASKS_PER_CORE = 2
MAX_TASKS = 1 << 20

# Maximum number of splits per query block, used to increase parallelism. This is cheaper than
# adding shard groups, each of which starts without score thresholds.
MAX_BLOCK_PARTS = 4

# Sentinel for a null id in the shards. As the largest value, it sorts last in ties.
NULL_ID = np.iinfo(np.int64).max

SHARDS_SCHEMA = "documents long, words long, terms binary, postings binary"
PARSED_QUERIES_SCHEMA = "block long, terms binary, words binary"
TERMS_SCHEMA = "block long, term long, n long"
SHARD_GROUPS_SCHEMA = "group int, shard_files array<string>"
HITS_SCHEMA = "id long, doc_id long, score double"


class Bm25Index:
    """An inverted index of `docs` in shared storage, with corpus-wide statistics.

    Texts are indexed in full. A null or empty text counts as a zero-length document and never
    matches. Duplicate rows are indexed separately. Only `doc_id` and `text` are used.
    """

    def __init__(self, docs: DataFrame, shard_documents: int = SHARD_DOCUMENTS):
        if not 1 <= shard_documents <= 1 << 16:
            raise ValueError("A shard holds from 1 to 65,536 documents")
        id_col = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id")
        texts = docs.select(id_col, F.col("text").cast("string"))
        self._shards = materialize(
            map_batches(
                texts, partial(_build_index_shards, shard_documents), SHARDS_SCHEMA
            )
        )
        totals = self._shards.agg(F.sum("documents"), F.sum("words")).first()
        self.documents, self.words = (total or 0 for total in totals)

    def search(
        self, queries: DataFrame, k: int, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the top `k` hits (`rank`, `doc_id`, `score`) for each (`query_id`, `text`) row.

        A query is the set of terms in its full text and matches only documents containing at least
        one of them, so a null or empty query has no hits. Ties are broken by ascending `doc_id`,
        nulls last. Duplicate queries each get results. An empty corpus or query set yields no rows.
        """
        if k < 1 or k1 < 0 or not 0 <= b <= 1:
            raise ValueError("BM25 needs k >= 1, k1 >= 0 and b between 0 and 1")
        spark = queries.sparkSession
        keyed_queries = materialize(
            queries.select(
                "query_id", "text", F.monotonically_increasing_id().alias("id")
            )
        )
        blocks, num_blocks = self._query_blocks(keyed_queries, k1)

        files = sorted(self._shards.inputFiles())
        target_groups = math.ceil(
            MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism / num_blocks
        )
        num_groups = max(
            1, min(len(files), target_groups), math.ceil(len(files) / FILES_PER_TASK)
        )
        search_fn = partial(
            _search_shard_groups, k, k1, b, self.words / max(self.documents, 1)
        )
        top_hits = create_literal_table(spark, [], f"{HITS_SCHEMA}, place int")
        scratch_table = ScratchTable()
        for group_range in _iter_doubling_ranges(num_groups, target_groups):
            kth_hits = top_hits.where(F.col("place") == k).groupBy(
                _assign_block(num_blocks)
            )
            thresholds = kth_hits.agg(
                F.expr("collect_list((id, doc_id, score)) AS to_beat")
            )
            shard_groups = [files[group::num_groups] for group in group_range]
            tasks = _tasks(
                blocks.join(thresholds, "block", "left"), num_blocks, shard_groups
            )
            hits = map_batches(tasks, search_fn, HITS_SCHEMA).unionByName(
                top_hits.drop("place")
            )
            top_hits = scratch_table.store(
                top_n_per_group(hits, ["id"], [F.desc("score"), "doc_id"], k)
            )
        return top_hits.join(keyed_queries.select("id", "query_id"), "id").select(
            "query_id",
            F.col("place").alias("rank"),
            F.nullif("doc_id", F.lit(NULL_ID)).alias("doc_id"),
            (F.col("score") / SCORE_SCALE).alias("score"),
        )

    def _query_blocks(self, queries: DataFrame, k1: float) -> tuple[DataFrame, int]:
        """Write each query block and its term weights to a file. Return paths and block count."""
        num_queries, num_chars = queries.agg(
            F.count("*"), F.sum(F.length("text"))
        ).first()
        min_blocks = max(
            num_queries / BLOCK_QUERIES, (num_chars or 0) / BLOCK_CHARACTERS
        )
        min_tasks = (
            MIN_TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        num_blocks = math.ceil(
            max(1, min_blocks, min(min_blocks * MAX_BLOCK_PARTS, min_tasks))
        )
        bucketed = queries.select("id", "text", _assign_block(num_blocks))
        parsed = materialize(
            map_groups(bucketed, "block", _parse_queries, PARSED_QUERIES_SCHEMA)
        )

        doc_frequencies = (
            map_batches(
                self._shards.selectExpr("0L AS block", "terms"),
                _explode_terms,
                TERMS_SCHEMA,
            )
            .groupBy("term")
            .agg(F.sum("n").alias("n"))
        )
        query_terms = map_batches(
            parsed.select("block", "terms"), _explode_terms, TERMS_SCHEMA
        ).drop("n")
        idf_ratio = (self.documents - F.col("n") + 0.5) / (F.col("n") + 0.5)
        weighted_terms = lookup(query_terms, doc_frequencies, ["term"]).select(
            "block",
            "term",
            F.coalesce((k1 + 1) * F.log1p(idf_ratio), F.lit(0.0)).alias("weight"),
        )
        weights = map_groups(
            weighted_terms, "block", _pack_term_weights, "block long, weights binary"
        )
        weighted_blocks = parsed.join(weights, "block")
        path = new_scratch_path(queries.sparkSession, "queries")
        weighted_blocks.write.option("maxRecordsPerFile", 1).parquet(
            path, compression="zstd"
        )
        stored_blocks = queries.sparkSession.read.schema(
            weighted_blocks.schema
        ).parquet(path)
        return (
            stored_blocks.selectExpr("block", "_metadata.file_path AS query_file"),
            num_blocks,
        )


def _assign_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")


def _iter_doubling_ranges(num_groups: int, initial_size: int) -> Iterator[range]:
    start, stop = 0, initial_size
    while start < num_groups:
        yield range(start, min(stop, num_groups))
        start, stop = stop, 2 * stop


def _tasks(blocks: DataFrame, num_blocks: int, groups: list[list[str]]) -> DataFrame:
    """Pair every query block with every shard group, one pair per partition."""
    groups_df = create_literal_table(
        blocks.sparkSession, list(enumerate(groups)), SHARD_GROUPS_SCHEMA
    )
    group_id = F.explode(F.sequence(F.lit(0), F.lit(len(groups) - 1)))
    partition_id = F.expr(f"int((block * {len(groups)} + group) % {MAX_TASKS})")
    tasks = blocks.withColumn("group", group_id).join(groups_df, "group")
    return tasks.repartitionById(min(len(groups) * num_blocks, MAX_TASKS), partition_id)


def _build_index_shards(shard_documents: int, batches: Batches) -> Batches:
    for doc_ids, term_hashes, lengths in _split_into_shards(batches, shard_documents):
        # Documents of similar length have similar impact scores, keeping block-max bounds tight.
        order = np.argsort(lengths)
        postings = PostingLists.invert(
            term_hashes, np.repeat(np.argsort(order).astype(np.uint16), lengths)
        )
        yield pa.record_batch(
            {
                "documents": [len(doc_ids)],
                "words": [len(term_hashes)],
                "terms": [pack(postings.terms, postings.sizes)],
                "postings": [
                    pack(
                        postings.texts, postings.counts, doc_ids[order], lengths[order]
                    )
                ],
            }
        )


def _split_into_shards(
    batches: Batches, shard_documents: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, term hashes and document lengths for each shard."""
    buffer, num_docs, num_words = [], 0, 0
    for batch in slice_batches(batches):
        while len(batch):
            chunk = batch[: shard_documents - num_docs]
            batch = batch[shard_documents - num_docs :]
            words = Words.of(chunk["text"])
            buffer.append(
                (chunk["id"].to_numpy(), _hash_terms(words), np.diff(words.offsets))
            )
            num_docs = num_docs + len(chunk)
            num_words = num_words + len(words.starts)
            if num_docs == shard_documents or num_words >= SHARD_WORDS:
                yield _concat_columns(buffer)
                num_docs, num_words = 0, 0
    if buffer:
        yield _concat_columns(buffer)


def _concat_columns(buffer: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    columns = [np.concatenate(parts) for parts in zip(*buffer)]
    buffer.clear()
    return columns


def _hash_terms(words: Words) -> np.ndarray:
    return words.hashes().view(np.int64)


def _parse_queries(block: pa.Table) -> pa.Table:
    tokenized = (Words.of(batch["text"]) for batch in slice_batches(block.to_batches()))
    term_hashes, lengths = _concat_columns(
        [(_hash_terms(words), np.diff(words.offsets)) for words in tokenized]
    )
    postings = PostingLists.invert(
        term_hashes, np.repeat(np.arange(len(block), dtype=np.uint16), lengths)
    )
    term_indices = np.repeat(
        np.arange(len(postings.terms), dtype=np.int32), postings.sizes
    )
    terms_by_query = term_indices[np.argsort(postings.texts, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(postings.texts, minlength=len(block)))
    return pa.table(
        {
            "block": block["block"][:1],
            "terms": [pack(postings.terms, postings.sizes)],
            "words": [pack(block["id"].to_numpy(), terms_by_query, offsets)],
        }
    )


def _explode_terms(batches: Batches) -> Batches:
    for batch in batches:
        for block_id, packed_terms in zip(batch["block"], batch["terms"]):
            terms, frequencies = unpack(packed_terms)
            block_ids = pa.repeat(block_id, len(terms))
            yield pa.record_batch({"block": block_ids, "term": terms, "n": frequencies})


def _pack_term_weights(block: pa.Table) -> pa.Table:
    weights = block.sort_by("term")["weight"].to_numpy()
    return pa.table({"block": block["block"][:1], "weights": [pack(weights)]})


def _search_shard_groups(
    k: int, k1: float, b: float, avg_doc_length: float, batches: Batches
) -> Batches:
    """Search each task's shard group for its query block, raising thresholds across shards."""
    for batch in batches:
        for task in batch.to_pylist():
            query_ids, queries = _read_queries(task["query_file"])
            top_hits = TopKHits(len(query_ids), k)
            query_index = pd.Index(query_ids)
            for hit in task["to_beat"] or []:
                top_hits.start_from(
                    query_index.get_loc(hit["id"]), hit["score"], hit["doc_id"]
                )
            for postings, doc_ids, lengths in _read_shards(task["shard_files"]):
                length_norms = k1 * (1 - b + b * lengths / (avg_doc_length or 1))
                search_shard(postings, doc_ids, length_norms, queries, top_hits)
            is_new_hit = top_hits.newcomers()
            yield pa.record_batch(
                {
                    "id": np.repeat(query_ids, is_new_hit.sum(axis=1)),
                    "doc_id": top_hits.ids[is_new_hit],
                    "score": top_hits.scores[is_new_hit],
                }
            )


def _read_queries(uri: str) -> tuple[np.ndarray, QueryBatch]:
    with open_file(uri) as file:
        block = pq.ParquetFile(file).read(use_threads=False)
    query_ids, term_indices, offsets = unpack(block["words"][0])
    terms = unpack(block["terms"][0])[0]
    weights = unpack(block["weights"][0])[0]
    return query_ids, QueryBatch(terms, weights, term_indices, offsets)


def _read_shards(
    files: list[str],
) -> Iterator[tuple[PostingLists, np.ndarray, np.ndarray]]:
    """Read shards directly from storage, since a join would shuffle each once per query block."""
    for uri in files:
        with open_file(uri) as file:
            for shard in pq.ParquetFile(file).iter_batches(1, use_threads=False):
                doc_indices, term_frequencies, doc_ids, lengths = unpack(
                    shard["postings"][0]
                )
                yield PostingLists(
                    *unpack(shard["terms"][0]), doc_indices, term_frequencies
                ), doc_ids, lengths
