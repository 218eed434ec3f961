"""Tokenize text with a `tokenizers` file, encoding each distinct word once."""

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cupcast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    find_run_starts,
    mix64,
    to_binary,
)

# Cache size per Python worker: 49 MB for 16-bit ids. Words too long for a slot are not cached.
CACHE_SLOTS = 1 << 20
SLOT_BYTES = 24
SLOT_IDS = 12

WORDS_PER_CALL = 64

# Pre-tokenizer split pattern for BPE vocabularies with end-of-word markers.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Bytes that can start a whitespace character in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary:
    """A tokenizer file, loaded once and broadcast. Bare file names resolve in TOKENIZER_DIR."""

    def __init__(self, spark: SparkSession, path: str):
        base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
        tokenizer = Tokenizer.from_file(os.path.join(base_dir, path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size = max(tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())

    def require(self, token_id: int) -> None:
        if not 0 <= token_id < self.size:
            raise ValueError(f"{token_id} is none of the vocabulary's {self.size} ids")

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending `eos_id` to each text.

        Null texts are treated as empty. No other special tokens are added.
        """
        ids, offsets = _get_encoder(self._definition.value, self.dtype).encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))


class _Encoder:
    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._dtype = dtype
        self._by_word = _respects_word_boundaries(json.loads(tokenizer_json))
        self._cache = _WordCache(dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = from_binary(texts)
        boundaries = (
            _find_word_boundaries(content, text_offsets)
            if self._by_word
            else text_offsets[find_run_starts(text_offsets)]
        )
        words = to_binary(content, boundaries).dictionary_encode()
        encoded = self._cache.ids_of(words.dictionary, self._tokenize)
        ids, offsets = from_binary(encoded.take(words.indices), self._dtype)
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        ids, offsets = array(self._dtype.char), [0]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            texts = [word.decode(errors="replace") for word in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return to_binary(np.array(ids, self._dtype), offsets)


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words, indexed by word hash."""

    def __init__(self, dtype: np.dtype):
        self._keys = np.zeros((CACHE_SLOTS, SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros((CACHE_SLOTS, SLOT_IDS), dtype)
        self._counts = np.zeros(CACHE_SLOTS, np.uint8)

    def ids_of(
        self, words: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each non-empty word's token ids as bytes. Only cache misses go to `tokenize`."""
        content, offsets = from_binary(words)
        lengths = np.minimum(np.diff(offsets), SLOT_BYTES)
        key_bytes = _to_padded_rows(content, offsets, SLOT_BYTES)
        key_bytes[:, -1] = lengths
        keys = key_bytes.view(np.uint64)
        hashes = reduce(lambda acc, chunk: mix64(acc ^ chunk), keys.T, 0)
        slots = (hashes % len(self._keys)).astype(np.intp)

        is_cached = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        hit_ids = self._read(slots[hits])
        miss_ids = tokenize(words.take(misses))
        fits_slot = lengths[misses] < SLOT_BYTES
        self._write(
            slots[misses[fits_slot]],
            keys[misses[fits_slot]],
            miss_ids.filter(fits_slot),
        )
        return pa.concat_arrays([hit_ids, miss_ids]).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )

    def _read(self, slots: np.ndarray) -> pa.Array:
        counts = self._counts[slots].astype(np.int64)
        valid_mask = np.arange(SLOT_IDS) < counts[:, None]
        return to_binary(
            self._ids.take(slots, axis=0)[valid_mask], lengths_to_offsets(counts)
        )

    def _write(self, slots: np.ndarray, keys: np.ndarray, encoded: pa.Array) -> None:
        ids, offsets = from_binary(encoded, self._ids.dtype)
        counts = np.diff(offsets)
        cacheable = np.flatnonzero(counts <= SLOT_IDS)
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._keys[slots], self._counts[slots] = keys[selected], counts[selected]
        self._ids[slots] = _to_padded_rows(ids, offsets, SLOT_IDS)[selected]


def _to_padded_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the segments between `offsets` as rows, truncated or zero-padded to `width`."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return rows * (np.arange(width) < np.diff(offsets)[:, None])


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans.

    Within a text, these fall before the last space of a run, and between a letter and a following
    comma or period.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAY_BE_SPACE[content[spaces + 1]]
    before_punctuation = np.flatnonzero(
        (content[1:] == ord(",")) | (content[1:] == ord("."))
    )
    is_boundary[before_punctuation + 1] = (content[before_punctuation] | 32) - ord(
        "a"
    ) < 26
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether splitting at `_find_word_boundaries` is safe for this tokenizer.

    Other tokenizers receive whole texts.
    """
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    uses_byte_level_split = (
        first_step.get("type") == "ByteLevel"
        and first_step["use_regex"]
        and not (first_step["add_prefix_space"] or normalizers)
    )
    uses_word_split = (
        first_step.get("pattern") == {"Regex": WORD_END_PATTERN}
        and (first_step["behavior"], first_step["invert"]) == ("Removed", True)
        and all(
            n["type"] in ("NFC", "Lowercase") or n == collapse_whitespace
            for n in normalizers
        )
    )
    has_spanning_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or {*token["content"]} & {*" ,."}
        for token in config["added_tokens"]
    )
    rest_are_byte_level = all(step["type"] == "ByteLevel" for step in remaining_steps)
    return (
        (uses_byte_level_split or uses_word_split)
        and rest_are_byte_level
        and not has_spanning_tokens
    )
