"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, as in Ding et al., "Fewer Truncations
Improve Language Modeling" (2024).
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.llm.arrays import from_binary, lengths_to_offsets, concat_ranges, to_binary
from cupcast.llm.tokenization import Vocabulary
from cupcast.llm.words import slice_batches
from cupcast.llm.workers import Batches, map_batches

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long"

# A doc_id that occurs more often than this in a batch is salted by row id to spread over all pools.
FEW_REPEATS = 4


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    window: int,
    pool_documents: int = 8192,
) -> DataFrame:
    """Tokenize the texts, append `eos_id` to each, and pack them into sequences of `window` tokens.

    Returns one row per chunk: `doc_id`, its `start` and `length` within the document's `doc_tokens`,
    its token `ids` as little-endian 32-bit values, its `sequence_id` and its `offset` in that sequence.

    Chunks are hash-partitioned into pools of about `pool_documents`, which are packed independently.
    A null or empty text becomes a one-token chunk. Chunks of equal length are ordered by `doc_id`.
    Rows with null or duplicate ids are packed too; duplicates are spread across pools, so they
    rarely share a sequence. With unique ids, the result doesn't depend on how `docs` is
    partitioned. All other columns are dropped. Empty input yields empty output.
    """
    if window < 1:
        raise ValueError("A window must hold at least one id")
    vocabulary = Vocabulary(docs.sparkSession, tokenizer)
    vocabulary.require(eos_id)
    num_pools = max(1, math.ceil(docs.count() / pool_documents))
    row_id = F.monotonically_increasing_id().alias("row")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), row_id
    )
    chunk_fn = partial(_chunk_documents, vocabulary, eos_id, window)
    sorted_chunks = (
        map_batches(texts, chunk_fn, f"{CHUNK_SCHEMA}, ids binary, repeat long")
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start", "repeat"), F.lit(num_pools))
        )
        .repartition("pool")
        .sortWithinPartitions(
            "pool", F.desc("length"), "repeat", "doc_id", "start", "ids"
        )
    )
    pack_fn = partial(_pack_chunks, vocabulary.dtype, window, num_pools)
    return map_batches(
        sorted_chunks,
        pack_fn,
        f"{CHUNK_SCHEMA}, ids binary, sequence_id long, offset long",
    )


def assemble_sequences(chunks: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its token `ids`, unpadded `length` and chunk `offsets`.

    A sequence is padded to `window` with `pad_id`, unless its length is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = f"IF(bit_count(length) = 1, 0, {window} - int(length))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "pieces.offset AS offsets",
        f"concat(reduce(pieces.ids, X'', (ids, more) -> concat(ids, more)), {padding}) AS ids",
    )


class BestFitPacker:
    """Finds the bin with the least remaining capacity that fits a chunk, in logarithmic time.

    Uses a segment tree whose leaves are indexed by remaining capacity. Each node stores the largest
    capacity in its subtree for which an open bin exists.
    """

    def __init__(self, size: int):
        self._size = size
        self._leaves = 1 << size.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting bin, or a new one. Return the bin id and offset."""
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            bin_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, bin_id = self._size, self._opened
            self._opened += 1
        if capacity > length:
            self._with_room.setdefault(capacity - length, []).append(bin_id)
            self._refresh(capacity - length)
        return bin_id, self._size - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        tree, node = self._tree, self._leaves + capacity
        tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _chunk_documents(
    vocabulary: Vocabulary, eos_id: int, window: int, batches: Batches
) -> Batches:
    """Tokenize each document and split it into chunks of `window` tokens plus any remainder."""
    for batch in slice_batches(batches):
        token_ids, offsets = vocabulary.encode(batch["text"], eos_id)
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // window)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
        lengths = np.minimum(doc_lengths[row_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[row_indices],
                "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
                "repeat": _disambiguate_duplicate_ids(batch)[row_indices],
            }
        )


def _disambiguate_duplicate_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return a salt per row to distinguish duplicate ids in the batch. Unique ids get 0."""
    doc_ids = pd.Series(batch["doc_id"].fill_null(0).to_numpy())
    by_id = doc_ids.groupby(doc_ids)
    return np.where(
        by_id.transform("size") > FEW_REPEATS, batch["row"], by_id.cumcount()
    )


def _pack_chunks(
    dtype: np.dtype, window: int, num_pools: int, batches: Batches
) -> Batches:
    """Pack a stream of sorted chunks, keeping only the current pool's open bins in memory."""
    current_pool, packer = None, None
    for batch in slice_batches(batches, "ids"):
        assignments = []
        for pool, length in zip(batch["pool"].to_pylist(), batch["length"].to_pylist()):
            if pool != current_pool:
                current_pool, packer = pool, BestFitPacker(window)
            assignments.append(packer.place(length))
        bin_ids, offsets = np.array(assignments).T
        token_ids, token_offsets = from_binary(batch["ids"], dtype)
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("doc_id", "start", "length", "doc_tokens")
                },
                "ids": to_binary(token_ids.astype("<u4"), token_offsets),
                "sequence_id": bin_ids * num_pools + batch["pool"].to_numpy(),
                "offset": offsets,
            }
        )
