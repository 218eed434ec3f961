"""Bloom filters over 64-bit keys, used to filter out non-matching rows before a shuffle.

Filters are built in hash-partitioned shards, so each task holds only its own shard's keys. Each key
sets a few bits in a single 64-bit word, so a lookup costs one memory access.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupcast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    to_binary,
)
from cupcast.llm.workers import Batches, map_batches, map_groups

# Together these give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5

MAX_SHARD_KEYS = 1 << 22
MAX_BUFFERED_KEYS = 1 << 20
MAX_FILTER_BYTES = 256 << 20


class BloomFilter:
    """A broadcast Bloom filter. False positives are possible, but false negatives are not.

    Size is capped at `max_bytes`, with a minimum of one word per shard. Hitting the cap raises the
    false positive rate and shuffles more rows, but does not affect results verified downstream.
    """

    def __init__(self, keys: DataFrame, duplicates_only: bool, max_bytes: int):
        sc = keys.sparkSession.sparkContext
        num_shards = max(
            sc.defaultParallelism, math.ceil(keys.count() / MAX_SHARD_KEYS)
        )
        sharded_df = map_batches(
            keys,
            partial(_partition_keys, num_shards),
            "shard long, keys binary, twice binary",
        )
        build_filter = partial(
            _build_shard_filter, duplicates_only, max(1, max_bytes // 8 // num_shards)
        )
        shard_filters = map_groups(
            sharded_df, "shard", build_filter, "shard long, words binary"
        ).toArrow()
        words, offsets = from_binary(shard_filters["words"], np.uint64)

        # Empty shards point to an all-zero sentinel word appended at the end.
        starts = np.full(num_shards, len(words), np.uint64)
        sizes = np.ones(num_shards, np.uint64)
        starts[shard_filters["shard"].to_numpy()] = offsets[:-1]
        sizes[shard_filters["shard"].to_numpy()] = np.diff(offsets)
        self.nbytes = words.nbytes
        self._shared = sc.broadcast((np.append(words, np.uint64(0)), starts, sizes))

    @staticmethod
    def of(
        df: DataFrame, key: Column | str, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter from all values of `key`, including null."""
        return BloomFilter(df.select(F.xxhash64(key).alias("key")), False, max_bytes)

    @staticmethod
    def of_repeats(
        df: DataFrame, key: Column | str, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter from the values of `key` that occur more than once."""
        return BloomFilter(df.select(F.xxhash64(key).alias("key")), True, max_bytes)

    def may_hold(self, key: Column | str) -> Column:
        """Return a membership predicate. `key` must have the same type as the filter's keys."""

        @F.arrow_udf("boolean")
        def may_hold(hashes: pa.Array) -> pa.Array:
            return self.test(hashes)

        return may_hold(F.xxhash64(key))

    def test(self, hashes: pa.Array) -> pa.Array:
        """Test `xxhash64` key hashes like `may_hold`, for tasks that already run in Python."""
        words, starts, sizes = self._shared.value
        keys = hashes.to_numpy().view(np.uint64)
        shard_ids = keys % len(sizes)
        word_idx, masks = _locate_bits(keys, sizes[shard_ids])
        return pa.array(words[starts[shard_ids] + word_idx] & masks == masks)

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key is definitely absent and rows whose key may be present."""
        return df.where(~self.may_hold(key)), df.where(self.may_hold(key))


def _locate_bits(
    keys: np.ndarray, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask in a filter of `num_words` words."""
    word_hash = mix64(keys)
    bit_hash = mix64(word_hash)
    masks = np.zeros_like(keys)
    for bit in range(BITS_PER_KEY):
        masks |= np.uint64(1) << ((bit_hash >> 6 * bit) & 63)
    return word_hash % num_words, masks


def _partition_keys(num_shards: int, batches: Batches) -> Batches:
    """Yield a task's distinct and duplicate keys by shard. Hot keys are emitted once per flush."""
    buffered, count = [], 0
    for batch in batches:
        buffered.append(batch["key"].to_numpy().view(np.uint64))
        count += len(batch)
        if count >= MAX_BUFFERED_KEYS:
            yield _group_keys_by_shard(np.concatenate(buffered), num_shards)
            buffered, count = [], 0
    if count:
        yield _group_keys_by_shard(np.concatenate(buffered), num_shards)


def _group_keys_by_shard(keys: np.ndarray, num_shards: int) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    order = np.argsort(keys % num_shards)
    keys = keys[order]
    is_duplicate = counts[order] > 1
    shard_ids = (keys % num_shards).astype(np.int64)
    offsets = np.append(find_run_starts(shard_ids), len(keys))
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "keys": to_binary(keys, offsets),
            "twice": to_binary(
                keys[is_duplicate], lengths_to_offsets(is_duplicate)[offsets]
            ),
        }
    )


def _build_shard_filter(
    duplicates_only: bool, max_words: int, shard_table: pa.Table
) -> pa.Table:
    keys, offsets = from_binary(shard_table["keys"], np.uint64)
    if duplicates_only:
        local_duplicates = from_binary(shard_table["twice"], np.uint64)[0]
        keys = np.concatenate(
            [local_duplicates, _find_probable_duplicates(keys, offsets)]
        )
    keys = np.unique(keys)
    words = np.zeros(min(max_words, len(keys) // KEYS_PER_WORD + 1), np.uint64)
    np.bitwise_or.at(words, *_locate_bits(keys, len(words)))
    return pa.table({"shard": shard_table["shard"][:1], "words": [words.tobytes()]})


def _find_probable_duplicates(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the keys in each batch that match a Bloom filter of all earlier batches."""
    seen = np.zeros(len(keys) // KEYS_PER_WORD + 1, np.uint64)
    word_idx, masks = _locate_bits(keys, len(seen))
    is_duplicate = np.zeros(len(keys), bool)
    for batch in map(slice, offsets, offsets[1:]):
        is_duplicate[batch] = seen[word_idx[batch]] & masks[batch] == masks[batch]
        np.bitwise_or.at(seen, word_idx[batch], masks[batch])
    return keys[is_duplicate]
