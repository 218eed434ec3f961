"""Near-duplicate detection using SimHash (Charikar, 2002) and BK-trees.

Text is split on ASCII whitespace, and only A to Z are lowercased. Every shingle in the text is
hashed with XXH64, and each of the 64 fingerprint bits is set if it is set in over half the hashes.
A text with too few words forms one shingle. Null and blank texts have fingerprint zero and are
clustered like any other.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are then bucketed
so that any two within the Hamming radius share a bucket. The per-bucket trees are built in shards,
and each shard's trees are sent to the tasks that hold its probes. A task emits only a spanning
forest of the edges it finds. Connectivity is preserved regardless of data size.
"""

import math
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cupcast.llm.arrays import pack, unpack
from cupcast.llm.bk_trees import BKForest, union_components
from cupcast.llm.bloom import BloomFilter
from cupcast.llm.workers import (
    Batches,
    map_batches,
    map_groups,
    prepare_tasks,
    choose_task_count,
)
from cupcast.operators.graphs import connected_components
from cupcast.operators.lookups import lookup
from cupcast.scratch import materialize, materialized

SEED = 42
SHINGLES_PER_CHUNK = 1 << 15

MAX_TREE_NODES = 8192
SHARD_NODES = 16384
PROBES_PER_BLOCK = 2048

# A node takes 16 bytes, so this bounds the broadcast at 8 MB.
MAX_BROADCAST_NODES = 500_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of UTF-8 encoded text."""
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_tree_nodes: int = MAX_TREE_NODES,
) -> DataFrame:
    """Return `doc_id`, signed `fingerprint` and `component_id` for each document.

    `component_id` is the lowest id in the connected component, where edges join fingerprints that
    differ in at most `radius` bits. `kept_fingerprint` is that document's fingerprint, or the
    lowest one if several documents share the id. Null ids sort last, duplicate rows are preserved,
    and empty input produces empty output.
    """
    prepare_tasks(docs.sparkSession)
    fingerprints = materialize(
        docs.select("doc_id", _compute_fingerprints(shingle_words).alias("fingerprint"))
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = _cluster_fingerprints(
        distinct.select("fingerprint"), radius, max_tree_nodes
    )
    members = materialize(lookup(components, distinct, {"node": "fingerprint"}))
    canonical = members.groupBy("component").agg(
        F.expr("min(struct(first_id IS NULL AS lacks_id, first_id, node)) AS leader")
    )
    assignments = lookup(members, canonical, ["component"]).selectExpr(
        "node AS fingerprint", "leader"
    )
    resolved = distinct.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(leader.first_id, first_id) AS component_id",
        "coalesce(leader.node, fingerprint) AS kept_fingerprint",
    )
    return lookup(fingerprints, resolved, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping the lowest-id row of each `find_near_duplicates` cluster.

    Documents whose id appears on no dropped row pass through without a shuffle. Only the rest are
    fingerprinted again, to distinguish rows that share an id. All columns are preserved, regardless
    of name.
    """
    is_canonical = F.expr(
        "doc_id <=> component_id AND fingerprint = kept_fingerprint AS stays"
    )
    clusters = find_near_duplicates(docs, shingle_words, radius)
    key_counts = materialize(
        clusters.groupBy("doc_id", "fingerprint", is_canonical).count()
    )
    duplicate_filter = BloomFilter.of(
        key_counts.where("NOT stays OR count > 1"), "doc_id"
    )
    passthrough, candidates = duplicate_filter.split(docs, "doc_id")
    canonical = key_counts.where("stays").where(duplicate_filter.may_hold("doc_id"))
    # Materialize first: filtering and fingerprinting in one task would need two Python workers.
    keyed = materialize(candidates).select(
        F.struct(
            "doc_id", _compute_fingerprints(shingle_words).alias("fingerprint")
        ).alias("key"),
        F.struct("*").alias("row"),
    )
    canonical_keys = canonical.select(F.struct("doc_id", "fingerprint").alias("key"))
    deduplicated = lookup(keyed, canonical_keys, ["key"], "left_semi").dropDuplicates(
        ["key"]
    )
    return passthrough.union(deduplicated.select("row.*"))


def _compute_fingerprints(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return simhash(F.col("text").cast("binary"))


def _cluster_fingerprints(
    fingerprints: DataFrame, radius: int, max_tree_nodes: int
) -> DataFrame:
    """Label each distinct fingerprint (`node`) that has a neighbour with its `component`."""
    if not 0 <= radius < 64 or max_tree_nodes < 1:
        raise ValueError(
            "The radius must lie between 0 and 63, and a tree must hold a node"
        )
    entries, num_entries = _bucket_fingerprints(fingerprints, radius, max_tree_nodes)
    num_shards = choose_task_count(
        fingerprints.sparkSession, num_entries, SHARD_NODES // 16, SHARD_NODES
    )
    sharded = entries.withColumn("shard", F.pmod("bucket", F.lit(num_shards)))
    shard_data = map_groups(
        sharded, "shard", _build_shard, "shard long, trees binary, probes binary"
    )
    with materialized(shard_data) as shards:
        trees = shards.where("trees IS NOT NULL").select("shard", "trees")
        probes = shards.where("probes IS NOT NULL").select("shard", "probes")
        if num_entries <= MAX_BROADCAST_NODES:
            joined = probes.repartition(num_shards).join(F.broadcast(trees), "shard")
        else:
            joined = probes.join(trees.hint("shuffle_hash"), "shard")
        search = partial(_find_spanning_edges, radius)
        return connected_components(map_batches(joined, search, "a long, b long"))


def _bucket_fingerprints(
    fingerprints: DataFrame, radius: int, max_tree_nodes: int
) -> tuple[DataFrame, int]:
    """Return (`bucket`, `fingerprint`) rows where neighbours share a bucket, and the row count.

    With the bits split into `radius + 1` bands, any two neighbours match on at least one band,
    which serves as the bucket key. Oversized buckets are split recursively on the remaining bits,
    so keys get longer as the corpus grows and large near-duplicate clusters are distributed too.
    """
    num_bands = radius + 1
    pending, mask_counts = fingerprints.withColumn("free", F.lit(-1).cast("long")), {
        -1: fingerprints.count()
    }
    bucketed_dfs, total = [], 0
    while mask_counts:
        child_masks = [
            np.array(_leave_one_band_out_masks(mask, num_bands)) for mask in mask_counts
        ]
        mask_map = F.map_from_arrays(
            F.lit(np.array([*mask_counts])), F.array(*map(F.lit, child_masks))
        )
        banded = pending.select(
            "fingerprint", F.explode(mask_map[F.col("free")]).alias("free")
        )
        entries = banded.withColumn(
            "bucket", F.expr("xxhash64(free, fingerprint & ~free)")
        )
        oversized = materialize(
            entries.groupBy("bucket", "free")
            .count()
            .where(f"count > {max_tree_nodes} AND bit_count(free) >= {num_bands}")
        )
        total += num_bands * sum(mask_counts.values())
        if mask_counts := dict(oversized.groupBy("free").sum("count").collect()):
            total -= sum(mask_counts.values())
            entries_to_split = lookup(
                entries, oversized.select("bucket"), ["bucket"], "left_semi"
            )
            pending = materialize(entries_to_split.drop("bucket").distinct())
            entries = lookup(
                entries, oversized.select("bucket"), ["bucket"], "left_anti"
            )
        bucketed_dfs.append(entries.drop("free"))
    return reduce(DataFrame.unionByName, bucketed_dfs), total


def _leave_one_band_out_masks(mask: int, num_bands: int) -> list[int]:
    """Split the signed `mask` into bands and return one mask per band with that band cleared."""
    bits = [
        1 << bit if bit < 63 else -(1 << bit) for bit in range(64) if mask >> bit & 1
    ]
    return [mask - sum(bits[band::num_bands]) for band in range(num_bands)]


def _build_shard(entries: pa.Table) -> pa.Table:
    """Build one row for the shard's trees and one per probe block, skipping singleton buckets."""
    _, buckets, sizes = np.unique(
        entries["bucket"], return_inverse=True, return_counts=True
    )
    shares_bucket = sizes[buckets] > 1
    trees, probes = [], []
    if shares_bucket.any():
        values = entries["fingerprint"].to_numpy().view(np.uint64)
        forest, roots = BKForest.build(values[shares_bucket], buckets[shares_bucket])
        blocks = np.array_split(
            np.argsort(roots), math.ceil(len(roots) / PROBES_PER_BLOCK)
        )
        trees = [pack(*forest), *repeat(None, len(blocks))]
        probes = [None, *(pack(nodes, roots[nodes]) for nodes in blocks)]
    return pa.table(
        {
            "shard": pa.repeat(entries["shard"][0], len(trees)),
            "trees": pa.array(trees, pa.binary()),
            "probes": pa.array(probes, pa.binary()),
        }
    )


def _find_spanning_edges(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        for trees, probes in zip(batch["trees"], batch["probes"]):
            forest, (nodes, roots) = BKForest(*unpack(trees)), unpack(probes)
            labels = np.arange(len(forest.values))
            for probe_indices, matches in forest.search(
                forest.values[nodes], roots, radius
            ):
                union_components(labels, nodes[probe_indices], matches)
            merged_nodes = np.flatnonzero(labels != np.arange(len(labels)))
            signed = forest.values.view(np.int64)
            yield pa.record_batch(
                {"a": signed[merged_nodes], "b": signed[labels[merged_nodes]]}
            )
