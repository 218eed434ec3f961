"""Block-max WAND search over one shard of an inverted index (Ding and Suel, 2011).

WAND scores a document only if the sum of its terms' upper bounds reaches the current k-th best
score. This implementation vectorizes that check over a whole shard instead of advancing cursors: a
query's short posting lists are scanned, while each long list is bounded by its maximum in the
document's block. Long lists, which hold most postings, are read only at pivots that pass the check.

Impacts are integers, so scores do not depend on summation order. Upper bounds use impacts rounded
up to coarse quantization levels, which are cheaper to add. This admits a few extra pivots but never
misses one; final scores use the exact impacts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cupcast.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    find_run_starts,
    to_binary,
)

SCORE_SCALE = 1 << 30

# Average number of documents per block: more for short documents, fewer for long ones.
BLOCK_DOCUMENTS = 1.5

# A posting list is long if it covers more than this fraction of a shard's documents.
LONG_LIST_FRACTION = 0.03
MAX_LONG_LISTS = 1536

# A float32 is exact up to 24 bits, so one matrix product sums the levels of two blocks at once.
LANE_BITS = 12
LANE_MAX = (1 << LANE_BITS) - 1

# Above this many candidate blocks per requested hit, the highest-priority blocks are scored first.
PIVOTS_PER_HIT = 4

# Number of queries per matrix product. The other steps run in chunks sized to fit the CPU cache.
PRODUCT_QUERIES = 512
WALK_POSTINGS = 1 << 19
PORTION_POSTINGS = 1 << 15
PIVOTS_PER_CHUNK = 128

POSTING_DTYPE = np.dtype([("block", np.uint16), ("level", np.uint16)])


class PostingLists(NamedTuple):
    """Document indices (`texts`) and term frequencies (`counts`) for each of the sorted `terms`."""

    terms: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @staticmethod
    def invert(words: np.ndarray, doc_idx: np.ndarray) -> PostingLists:
        """Build posting lists from word hashes and document indices. Indices must fit 16 bits."""
        keys, terms = pd.factorize(words, sort=True)
        keys <<= 16
        keys |= doc_idx
        keys.sort()
        run_starts = find_run_starts(keys)
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return PostingLists(
            terms, np.bincount(keys >> 16), keys.astype(np.uint16), counts
        )


class QueryBatch(NamedTuple):
    """Each query's distinct words, stored as indices into the sorted `terms` and their `weights`."""

    terms: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    offsets: np.ndarray


class TopKHits:
    """The current top-k documents per query, ordered by descending score, then ascending id."""

    def __init__(self, num_queries: int, k: int):
        self.k = k
        self.scores = np.zeros((num_queries, k))
        self.ids = np.zeros((num_queries, k), np.int64)
        self._start_scores, self._start_ids = (
            self.scores[:, :1].copy(),
            self.ids[:, :1].copy(),
        )

    def start_from(self, query: int, score: float, doc_id: int) -> None:
        """Seed a query with the k-th best hit from other shards, which new hits must outrank."""
        self.scores[query] = self._start_scores[query] = score
        self.ids[query] = self._start_ids[query] = doc_id

    def newcomers(self) -> np.ndarray:
        """Return a (query, rank) mask of the entries added by `offer`."""
        return (self.scores != self._start_scores) | (self.ids != self._start_ids)

    def threshold(self, queries: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[queries, -1], 1)

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.append(self.scores[query], scores)
        ids = np.append(self.ids[query], ids)
        top_idx = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[top_idx], ids[top_idx]


def search_shard(
    posting_lists: PostingLists,
    ids: np.ndarray,
    damping: np.ndarray,
    queries: QueryBatch,
    top_k: TopKHits,
) -> int:
    """Update `top_k` with the shard's documents and return the number of scores computed.

    A term's impact on a document is its weight times `count / (count + damping)`.
    """
    if not len(posting_lists.terms):
        return 0
    shard = _QuantizedShard(posting_lists, ids, damping, queries)
    num_scored = 0
    query_idx = np.arange(len(queries.offsets) - 1)
    for start in range(0, len(query_idx), PRODUCT_QUERIES):
        batch = query_idx[start : start + PRODUCT_QUERIES]
        term_mask = shard.long.as_table(batch)
        lanes = term_mask.astype(np.float32) @ shard.maxima
        for chunk in starmap(
            slice,
            iter_chunk_bounds(
                lengths_to_offsets(shard.walk_sizes[batch]), WALK_POSTINGS
            ),
        ):
            num_scored += _BlockTraversal(
                shard, batch[chunk], term_mask[chunk], lanes[chunk]
            ).improve(top_k)
    return num_scored


class _QueryTerms:
    """Maps each query to its terms within the subset `terms`, as indices into that subset."""

    def __init__(self, queries: QueryBatch, terms: np.ndarray):
        term_idx = np.full(len(queries.terms), -1, np.int32)
        term_idx[terms] = np.arange(len(terms))
        term_idx = term_idx[queries.words]
        matches = np.flatnonzero(term_idx >= 0)
        self.terms = terms
        self._places = term_idx[matches]
        self._offsets = np.searchsorted(matches, queries.offsets)
        self.sizes = np.diff(self._offsets)

    def of(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into `queries` and `self.terms` for each term of each query."""
        sizes = self.sizes[queries]
        term_idx = self._places.take(
            concat_ranges(self._offsets[queries], sizes), mode="clip"
        )
        return np.repeat(np.arange(len(queries)), sizes), term_idx

    def as_table(self, queries: np.ndarray) -> np.ndarray:
        """Return a binary query-term matrix with one row per query."""
        term_mask = np.zeros((len(queries), len(self.terms)), np.uint8)
        term_mask[self.of(queries)] = 1
        return term_mask

    def totals(self, term_values: np.ndarray) -> np.ndarray:
        """Sum `term_values` over each query's terms."""
        return np.diff(
            lengths_to_offsets(term_values[self.terms][self._places])[self._offsets]
        )


class _QuantizedShard:
    """Posting lists for a query batch, quantized to levels of size `step` and split into blocks."""

    def __init__(
        self,
        posting_lists: PostingLists,
        ids: np.ndarray,
        damping: np.ndarray,
        queries: QueryBatch,
    ):
        self.lists = posting_lists
        self.ids = ids
        self._damping = damping
        term_idx = np.minimum(
            np.searchsorted(posting_lists.terms, queries.terms),
            len(posting_lists.terms) - 1,
        )
        self._sizes = np.where(
            posting_lists.terms[term_idx] == queries.terms,
            posting_lists.sizes[term_idx],
            0,
        )
        self.starts = lengths_to_offsets(posting_lists.sizes)[term_idx]
        self._weights = queries.weights * SCORE_SCALE

        long_terms = np.flatnonzero(self._sizes > LONG_LIST_FRACTION * len(ids))
        long_terms = long_terms[np.argsort(-self._sizes[long_terms])[:MAX_LONG_LISTS]]
        short_terms = np.setdiff1d(
            np.flatnonzero(self._sizes), long_terms, assume_unique=True
        )
        self.long = _QueryTerms(queries, long_terms)
        self.short = _QueryTerms(queries, short_terms)
        self.walk_sizes = self.short.totals(self._sizes)

        self._long_counts = np.zeros(
            (len(ids), len(long_terms)), posting_lists.counts.dtype
        )
        impact_sums = np.ones(len(ids))
        for term_idx, doc_idx, counts, impacts in self._postings(long_terms):
            self._long_counts[doc_idx, term_idx] = counts
            impact_sums += np.bincount(doc_idx, impacts, len(ids))
        # Balance blocks by total impact so that their upper bounds are about equally tight.
        self.block_starts = find_run_starts(
            impact_sums.cumsum() // (BLOCK_DOCUMENTS * impact_sums.mean())
        )
        self.block_sizes = np.diff(self.block_starts, append=len(ids))
        self.blocks = np.repeat(np.arange(len(self.block_sizes)), self.block_sizes)

        # Levels must fit 8 bits in a long list, 16 bits in a short list, and 31 bits when summed.
        self.step = 1 + max(
            self._weights[long_terms].max(initial=0) // np.iinfo(np.uint8).max,
            self._weights.max(initial=0) // np.iinfo(np.uint16).max,
            self._weights @ np.minimum(self._sizes, self.block_sizes.max()) // 2**28,
        )
        self.long_levels, self.maxima, self.scales = self._long_tables(impact_sums)
        self.runs = self._short_runs()

    def impacts(
        self, terms: np.ndarray, doc_idx: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        counts = counts.astype(float)
        return np.ceil(
            self._weights.take(terms) * counts / (counts + self._damping.take(doc_idx))
        )

    def long_scores(self, queries: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        """Compute the exact long-list score for each (query, document) pair."""
        scores = np.empty(len(doc_idx))
        for start, stop in iter_chunk_bounds(
            lengths_to_offsets(self.long.sizes[queries]), PORTION_POSTINGS
        ):
            pair_idx, term_idx = self.long.of(queries[start:stop])
            rows = doc_idx[start:stop].take(pair_idx)
            counts = self._long_counts.take(rows * len(self.long.terms) + term_idx)
            matches = np.flatnonzero(counts > 0)
            impacts = self.impacts(
                self.long.terms[term_idx[matches]], rows[matches], counts[matches]
            )
            scores[start:stop] = np.bincount(pair_idx[matches], impacts, stop - start)
        return scores

    def _postings(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of postings as (index into `terms`, document index, count, impact) arrays."""
        sizes = self._sizes[terms]
        list_starts = self.starts[terms]
        for start, stop in iter_chunk_bounds(
            lengths_to_offsets(sizes), PORTION_POSTINGS
        ):
            posting_idx = concat_ranges(list_starts[start:stop], sizes[start:stop])
            term_idx = np.repeat(np.arange(start, stop), sizes[start:stop])
            doc_idx = self.lists.texts.take(posting_idx).astype(np.intp)
            counts = self.lists.counts.take(posting_idx)
            yield term_idx, doc_idx, counts, self.impacts(
                terms.take(term_idx), doc_idx, counts
            )

    def _long_tables(
        self, impact_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the per-document levels, block maxima and block scale factors for the long lists.

        Each block's maxima are scaled so that, after rounding up, their sum fits in one lane. The
        first half of the blocks is packed into the low lanes.
        """
        terms = self.long.terms
        half = -(-len(self.block_sizes) // 2)
        postings_per_block = np.bincount(
            self.blocks, np.count_nonzero(self._long_counts, axis=1), 2 * half
        )
        capacity = (LANE_MAX - np.minimum(postings_per_block, len(terms))) * self.step
        scales = np.bincount(self.blocks, impact_sums, 2 * half) // capacity + 1
        levels = np.zeros(self._long_counts.shape, np.uint8)
        maxima = np.zeros((len(terms), 2, half), np.uint16)
        for term_idx, doc_idx, _, impacts in self._postings(terms):
            blocks = self.blocks.take(doc_idx)
            unrounded = impacts / self.step
            levels[doc_idx, term_idx] = np.ceil(unrounded).astype(np.uint8)
            scaled = np.ceil(unrounded / scales.take(blocks)).astype(np.uint16)
            np.maximum.at(maxima.ravel(), term_idx * (2 * half) + blocks, scaled)
        lanes = maxima[:, 1] * np.float32(1 << LANE_BITS)
        lanes += maxima[:, 0]
        return levels, lanes, scales.astype(np.int32)

    def _short_runs(self) -> pa.Array:
        """Encode each short list as a binary value, so one `take` can concatenate any subset."""
        offsets = lengths_to_offsets(self._sizes[self.short.terms])
        postings = np.empty(offsets[-1], POSTING_DTYPE)
        for term_idx, doc_idx, _, impacts in self._postings(self.short.terms):
            chunk = postings[offsets[term_idx[0]] : offsets[term_idx[-1] + 1]]
            chunk["block"], chunk["level"] = self.blocks.take(doc_idx), np.ceil(
                impacts / self.step
            )
        return to_binary(postings, offsets)


class _BlockTraversal:
    """Concatenated short lists and per-block score upper bounds for a chunk of queries."""

    def __init__(
        self,
        shard: _QuantizedShard,
        queries: np.ndarray,
        term_mask: np.ndarray,
        lanes: np.ndarray,
    ):
        self._shard = shard
        self._queries = queries
        self._asks_for = term_mask
        self._rows, self._places = shard.short.of(queries)
        _, offsets_buffer, data_buffer = shard.runs.take(self._places).buffers()
        self._run_offsets = (
            np.frombuffer(offsets_buffer, np.int32, len(self._rows) + 1)
            // POSTING_DTYPE.itemsize
        )
        postings = np.frombuffer(
            data_buffer or b"", POSTING_DTYPE, self._run_offsets[-1]
        )
        self._blocks = postings["block"]
        levels = postings["level"]
        self._offsets = self._run_offsets[
            lengths_to_offsets(shard.short.sizes[queries])
        ].tolist()

        self._walked = np.zeros((len(queries), len(shard.scales)), np.int32)
        for level_sums, (start, stop) in zip(self._walked, pairwise(self._offsets)):
            blocks = self._blocks[start:stop].astype(np.intp)
            np.add.at(level_sums, blocks, levels[start:stop].astype(np.int32))
        lanes = lanes.astype(np.int32)
        self._bounds = np.empty_like(self._walked)
        low, high = np.hsplit(self._bounds, 2)
        np.bitwise_and(lanes, LANE_MAX, out=low)
        np.right_shift(lanes, LANE_BITS, out=high)
        self._bounds *= shard.scales
        self._bounds += self._walked

    def improve(self, top_k: TopKHits) -> int:
        """Update `top_k` from all candidate blocks and return the number of scores computed."""
        candidate_mask = self._bounds >= self._needed(top_k)[:, None]
        max_blocks = PIVOTS_PER_HIT * top_k.k
        rows_over_limit = [
            row
            for row, blocks in enumerate(candidate_mask)
            if np.count_nonzero(blocks) > max_blocks
        ]
        for row in rows_over_limit:
            blocks = np.flatnonzero(candidate_mask[row])
            # Penalize larger blocks, since their upper bounds are looser.
            priority = self._bounds[row, blocks] / np.sqrt(
                self._shard.block_sizes[blocks]
            )
            candidate_mask[
                row, blocks[np.argpartition(priority, -max_blocks)[:-max_blocks]]
            ] = False
        num_scored = self._offer(candidate_mask, top_k)
        if rows_over_limit:
            remaining_mask = (
                self._bounds >= self._needed(top_k)[:, None]
            ) & ~candidate_mask
            num_scored += self._offer(remaining_mask, top_k)
        return num_scored

    def _needed(self, top_k: TopKHits) -> np.ndarray:
        """Return each query's score threshold in quantization levels, rounded up."""
        levels = -(-top_k.threshold(self._queries) // self._shard.step)
        return np.minimum(levels, np.iinfo(np.int32).max).astype(np.int32)

    def _offer(self, candidate_mask: np.ndarray, top_k: TopKHits) -> int:
        """Score the documents in candidate blocks whose own upper bounds reach the threshold."""
        shard = self._shard
        rows, blocks = np.divmod(
            np.flatnonzero(candidate_mask), candidate_mask.shape[1]
        )
        required_levels = self._needed(top_k)[rows] - self._walked[rows, blocks]
        sizes = shard.block_sizes[blocks]
        rows = rows.repeat(sizes)
        doc_idx = concat_ranges(shard.block_starts[blocks], sizes)
        levels = self._long_levels(rows, doc_idx)
        if not len(pivots := np.flatnonzero(levels >= required_levels.repeat(sizes))):
            return 0

        rows = rows[pivots]
        doc_idx = doc_idx[pivots]
        long_bounds = levels[pivots] * shard.step
        queries = self._queries[rows]
        short_scores = self._short_scores(rows, doc_idx)
        pivots = np.flatnonzero(short_scores + long_bounds >= top_k.threshold(queries))
        queries = queries[pivots]
        doc_idx = doc_idx[pivots]
        scores = short_scores[pivots] + shard.long_scores(queries, doc_idx)

        hits = np.flatnonzero(scores >= top_k.threshold(queries))
        queries = queries[hits]
        scores = scores[hits]
        ids = shard.ids[doc_idx[hits]]
        for start, stop in pairwise([*find_run_starts(queries).tolist(), len(hits)]):
            top_k.offer(queries[start], scores[start:stop], ids[start:stop])
        return len(pivots)

    def _long_levels(self, rows: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        """Sum the quantized long-list impacts for each (query row, document) pair."""
        sums = np.empty(len(rows), np.int32)
        for start in range(0, len(rows), PIVOTS_PER_CHUNK):
            chunk = slice(start, start + PIVOTS_PER_CHUNK)
            levels = self._shard.long_levels.take(doc_idx[chunk], axis=0)
            levels *= self._asks_for.take(rows[chunk], axis=0)
            sums[chunk] = levels.sum(axis=1, dtype=np.int32)
        return sums

    def _short_scores(self, rows: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        """Compute exact short-list scores. The (query row, document) pairs must be ascending."""
        shard, matches = self._shard, []
        block_mask = np.zeros(self._walked.shape, bool)
        block_mask[rows, shard.blocks[doc_idx]] = True
        for row in rows[find_run_starts(rows)].tolist():
            start, stop = self._offsets[row : row + 2]
            posting_mask = block_mask[row].take(
                self._blocks[start:stop].astype(np.intp), mode="clip"
            )
            matches.append(posting_mask.nonzero()[0] + start)
        matches = np.concatenate(matches)
        runs = np.searchsorted(self._run_offsets, matches, "right") - 1
        terms = shard.short.terms[self._places[runs]]
        posting_idx = shard.starts[terms] + matches - self._run_offsets[runs]
        posting_docs = shard.lists.texts[posting_idx]
        pair_keys = rows << 16 | doc_idx
        posting_keys = self._rows[runs] << 16 | posting_docs
        pair_idx = np.searchsorted(pair_keys[:-1], posting_keys)
        impacts = shard.impacts(terms, posting_docs, shard.lists.counts[posting_idx])
        return np.bincount(
            pair_idx, impacts * (pair_keys[pair_idx] == posting_keys), len(pair_keys)
        )
