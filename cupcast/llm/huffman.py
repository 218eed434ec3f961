"""Length-limited canonical Huffman coding of id sequences split into independent blocks."""

from functools import cached_property

import numpy as np

from cupcast.llm.arrays import lengths_to_offsets, find_run_starts

IDS_PER_BLOCK = 256

# Ensures that a code plus any trailing padding fits in 32 bits.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to `max_bits` (package-merge; Larmore and Hirschberg, 1990).

    Unused ids get length 0. If only one id is used, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be coded with a limit of {max_bits} bits"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = counts[ids_by_frequency]
    weights, leaf_masks = leaf_weights[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaf_weights))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(1, 2 * len(leaf_weights) - 2)
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_frequency[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


def count_blocks(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks needed for each sequence size."""
    return -(-sizes // IDS_PER_BLOCK)


def block_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the block sizes of non-empty sequences. Only a sequence's last block may be short."""
    ends = np.cumsum(count_blocks(sizes))
    ids_per_block = np.full(ends[-1], IDS_PER_BLOCK)
    ids_per_block[ends - 1] = (sizes - 1) % IDS_PER_BLOCK + 1
    return ids_per_block


class HuffmanCode:
    """A canonical Huffman code for the given lengths, assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))

    def encode(
        self, ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty id sequences, padding each to a byte boundary.

        Returns the bytes and the checkpoints: each block's starting bit offset, then the end.
        """
        entries = self._codes[ids]
        lengths = entries & 0xFF
        sequence_offsets = lengths_to_offsets(sizes)
        lengths[sequence_offsets[1:] - 1] += (
            -np.add.reduceat(lengths, sequence_offsets[:-1]) & 7
        )
        bit_offsets = lengths_to_offsets(lengths.view(np.int64))

        # Align each code in a 64-bit window that starts at the 32-bit word holding its first bit.
        entries &= 0xFFFFFFFF00000000
        entries >>= (bit_offsets[:-1] & 31).view(np.uint64)
        word_pairs = np.add.reduceat(entries, find_run_starts(bit_offsets[:-1] >> 5))
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        encoded = words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8]
        return encoded, bit_offsets[lengths_to_offsets(block_sizes(sizes))]

    def decode(
        self, encoded: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks starting at `checkpoints` in lockstep, one id per block per step."""
        padded = np.concatenate([encoded, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(encoded) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        order = np.argsort(-sizes, kind="stable")
        bit_offsets = checkpoints[order]
        output_offsets = lengths_to_offsets(sizes)[order]
        ids = np.empty(sizes.sum(), "<u4")
        for num_active in np.searchsorted(
            -sizes[order], -np.arange(sizes.max(initial=0))
        ):
            bit_offsets = bit_offsets[:num_active]
            output_offsets = output_offsets[:num_active]
            lookahead = windows[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            entries = self._table.take(lookahead >> (32 - self._width))
            ids[output_offsets] = entries >> 5
            bit_offsets += entries & 31
            output_offsets += 1
        return ids

    @cached_property
    def _ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical code order, and the number of decoding table entries for each."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Encoding table: a uint64 per id, with the code in the high bits and length in the low."""
        ids, entry_counts = self._ranked
        codes = self.lengths.astype(np.uint64)
        codes[ids] |= lengths_to_offsets(entry_counts)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table: maps each lookahead bit pattern to the next id and its code length."""
        ids, entry_counts = self._ranked
        return np.repeat((ids << 5 | self.lengths[ids]).astype(np.uint32), entry_counts)
