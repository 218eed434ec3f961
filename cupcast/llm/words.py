"""Split batches of texts into lowercase words and hash them using vectorized operations."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupcast.llm.arrays import from_binary, lengths_to_offsets, iter_chunk_bounds, mix64
from cupcast.llm.workers import Batches

SLICE_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each slice has at most `size` bytes of `column`, or a single row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in iter_chunk_bounds(lengths_to_offsets(lengths), size):
            yield batch.slice(start, stop - start)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: lowercased runs of letters, digits and combining marks.

    `content` holds the concatenated texts, each prefixed with a space, and `bounds` holds their
    offsets. `starts` and `lengths` give each word's byte span in `content`.
    """

    content: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Words:
        """Split texts into words. A null text has no words."""
        lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        content, bounds = from_binary(pc.binary_join_element_wise("", lowercased, " "))
        content = np.concatenate([content, np.zeros(8, np.uint8)])
        in_word = _word_byte_mask(content)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        return Words(content, bounds, starts, edges[1::2] - starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.bounds)

    def where(self, selection: np.ndarray) -> Words:
        return Words(
            self.content, self.bounds, self.starts[selection], self.lengths[selection]
        )

    def characters_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `content` to code point offsets within the given texts."""
        text_starts = self.bounds[text_indices] + 1
        continuations = np.flatnonzero(self.content >> 6 == 2)
        extra_bytes = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, text_starts
        )
        return byte_offsets - text_starts - extra_bytes

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        uint64_view = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)
        positions = self.starts
        remaining = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        hashes = mix64(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        indices = np.arange(len(positions))
        while len(active := np.flatnonzero(remaining > 8)):
            indices = indices[active]
            positions = positions[active] + 8
            remaining = remaining[active] - 8
            chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            hashes[indices] = mix64(hashes[indices] ^ chunks)
        return hashes


def code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


@cache
def categories() -> np.ndarray:
    """Return the first letter of each code point's Unicode category, such as b"L" for a letter."""
    major_classes = "".join(
        unicodedata.category(chr(cp))[0] for cp in range(sys.maxunicode + 1)
    )
    return np.frombuffer(major_classes.encode(), "S1")


def _word_byte_mask(content: np.ndarray) -> np.ndarray:
    in_word = ((content | 32) - ord("a") < 26) | (content - ord("0") < 10)
    if len(non_ascii := np.flatnonzero(content > 127)):
        codepoints = code_points(content[non_ascii])
        widths = 2 + (codepoints > 0x7FF) + (codepoints > 0xFFFF)
        in_word[non_ascii] = np.repeat(
            np.isin(categories()[codepoints].view("u1"), list(b"LMN")), widths
        )
    return in_word
