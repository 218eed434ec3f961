"""Language identification for documents and for spans within mixed-language documents.

A word's candidate languages are those that use its script. Candidates are scored by naive Bayes
over hashed character n-grams. Viterbi decoding over the full text then assigns a language to each
word, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from cupcast.llm.scripts import NO_LETTER, NUM_SCRIPT_CODES, script_codes
from cupcast.llm.words import Words, code_points, slice_batches
from cupcast.llm.workers import Batches, map_batches
from cupcast.sources.literals import create_literal_table

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 16
NO_NGRAM = 1 << NGRAM_HASH_BITS

# Weights take 256 KB per language, so this caps the broadcast at 128 MB.
MAX_LANGUAGES = 512

# Minimum fraction of a language's letters in a script for it to count as using that script.
MIN_SCRIPT_SHARE = 0.01

# Fraction of the probability mass distributed uniformly over all n-grams.
SMOOTHING = 0.02

# Cap on one word's evidence against a candidate, so names and loanwords don't start a new span.
MAX_WORD_EVIDENCE = 4.0
EXCLUDED_SCORE = -1e4

# Budget for labelling one slice, measured as text bytes times the number of languages.
SLICE_WORK_BUDGET = 24 << 20

LANGUAGES_SCHEMA = (
    "doc_id long, lang_pred string, score double, "
    "spans array<struct<lang: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-probabilities (`weights`) and script usage masks (`scripts`)."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    @staticmethod
    def fit(
        examples: DataFrame,
        documents_per_language: int = 10_000,
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageModel:
        """Train a model on `text` and `lang`, skipping rows where either is null.

        A language with more than `documents_per_language` rows is downsampled to about that many
        using a hash of the text. Each language increases the size of the model held by every task,
        so more than `max_languages` raises a ValueError.
        """
        labelled = examples.select("text", "lang").where(F.col("lang").isNotNull())
        doc_counts = sorted(labelled.groupBy("lang").count().take(max_languages + 1))
        if len(doc_counts) > max_languages:
            raise ValueError(f"The column lang has more than {max_languages} values")
        sample_rates = [
            (lang, lang_id, documents_per_language / count)
            for lang_id, (lang, count) in enumerate(doc_counts)
        ]
        rates_df = create_literal_table(
            examples.sparkSession, sample_rates, "lang string, n long, share double"
        )
        sample = labelled.join(F.broadcast(rates_df), "lang").where(
            "pmod(xxhash64(text), 1000000000000) < share * 1000000000000"
        )
        partial_counts = map_batches(
            sample.select("n", "text"),
            _count_features,
            "n long, feature long, k double",
        )
        totals = (
            partial_counts.groupBy("n", "feature").agg(F.sum("k").alias("k")).toArrow()
        )

        counts = np.zeros((len(doc_counts), NO_NGRAM + NUM_SCRIPT_CODES))
        counts[totals["n"].to_numpy(), totals["feature"].to_numpy()] = totals[
            "k"
        ].to_numpy()
        lang_ids = np.flatnonzero(counts.any(axis=1))
        ngram_counts = counts[lang_ids, :NO_NGRAM]
        script_counts = counts[lang_ids, NO_NGRAM:]
        probabilities = (1 - SMOOTHING) * ngram_counts / ngram_counts.sum(
            axis=1, keepdims=True
        ) + SMOOTHING / NO_NGRAM
        return LanguageModel(
            languages=[doc_counts[lang_id].lang for lang_id in lang_ids],
            weights=np.pad(np.log(probabilities), ((0, 0), (0, 1))).astype(np.float32),
            scripts=script_counts
            >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
        )

    def identify(self, docs: DataFrame, switch_penalty: float = 10.0) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `spans` (in code points) for each document.

        `lang_pred` is the language whose spans contain the most letters, with ties broken by name.
        `score` is the fraction of letters in those spans, weighted by each span's confidence.
        A text that is null or has no letters is labelled "und" with score 0 and no spans, as is
        every text if the model has no languages. A word in a script that no language uses inherits
        the language of its neighbours. Rows are processed independently without a shuffle, so
        duplicates are preserved and empty input yields empty output. Other columns are ignored.
        """
        if switch_penalty <= 0:
            raise ValueError("A switch of language must cost something")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batches(batches: Batches) -> Batches:
            model = broadcast_model.value
            for batch in slice_batches(
                batches, size=SLICE_WORK_BUDGET // max(4, len(model.languages))
            ):
                predictions = model._label(batch["text"], switch_penalty)
                yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        return map_batches(texts, predict_batches, LANGUAGES_SCHEMA)

    def _label(self, texts: pa.Array, switch_penalty: float) -> dict[str, pa.Array]:
        features = _WordFeatures.of(texts if self.languages else pa.nulls(len(texts)))
        words = features.words
        scores = self._word_scores(features)
        path = viterbi_decode(scores, features.codes, words.offsets, switch_penalty)

        row_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        first_words = find_run_starts(row_indices * len(self.languages) + path)
        last_words = np.append(first_words, len(path))[1:] - 1
        row_indices = row_indices[first_words]
        span_langs = path[first_words]
        span_letter_counts = np.add.reduceat(
            features.letters.sum(axis=1)[features.codes], first_words
        )
        span_scores = np.add.reduceat(
            scores.take(features.codes, axis=1), first_words, axis=1
        )
        relative_scores = (
            span_scores - span_scores[span_langs, np.arange(len(span_langs))]
        )
        confidence = 1 / np.exp(np.minimum(relative_scores, 0), dtype=np.float64).sum(
            axis=0
        )

        # The last column represents "und" and is the argmax only for rows without letters.
        letter_counts, weighted_counts = np.zeros(
            (2, len(texts), len(self.languages) + 1)
        )
        np.add.at(letter_counts, (row_indices, span_langs), span_letter_counts)
        np.add.at(
            weighted_counts, (row_indices, span_langs), span_letter_counts * confidence
        )
        letter_counts[:, -1] = ~letter_counts.any(axis=1)
        predicted_langs = letter_counts.argmax(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        starts = words.characters_before(words.starts[first_words], row_indices)
        ends = words.characters_before(
            words.starts[last_words] + words.lengths[last_words], row_indices
        )
        spans = pa.record_batch(
            {"lang": labels.take(span_langs), "start": starts, "end": ends}
        )
        span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        return {
            "lang_pred": labels.take(predicted_langs),
            "score": weighted_counts[np.arange(len(texts)), predicted_langs]
            / letter_counts.sum(axis=1),
            "spans": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
        }

    def _word_scores(self, features: _WordFeatures) -> np.ndarray:
        """Score each distinct word per language, relative to that word's best language."""
        scores = np.empty((len(self.languages), len(features.letters)), np.float32)
        for lang_id, weights in enumerate(self.weights):
            scores[lang_id] = np.add.reduceat(
                weights[features.grams].sum(axis=0), features.starts
            )
        is_candidate = self.scripts[:, features.letters.argmax(axis=1)]
        scores -= scores.max(
            axis=0, where=is_candidate, initial=np.finfo(np.float32).min
        )
        evidence = np.maximum(scores / MAX_NGRAM_LENGTH, -MAX_WORD_EVIDENCE)
        return np.where(
            is_candidate,
            evidence,
            np.float32(EXCLUDED_SCORE) * is_candidate.any(axis=0),
        )


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the highest-scoring state paths for a batch of sequences, decoded in lockstep.

    `scores[state, code]` is the emission score for observing `code` in `state`.
    """
    longest_first = np.argsort(-np.diff(offsets))
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()

    # Track each state's score relative to the best state, with the gap capped at the switch penalty.
    relative_scores = np.zeros((len(scores), len(starts)), scores.dtype)
    trellis = []
    for step, num_active in enumerate(active_counts):
        relative_scores = (
            scores.take(codes[starts[:num_active] + step], axis=1)
            + relative_scores[:, :num_active]
        )
        relative_scores -= relative_scores.max(axis=0)
        trellis.append(
            np.maximum(relative_scores, -switch_penalty, out=relative_scores)
        )

    path = np.empty(len(codes), np.int64)
    states = np.zeros(0, np.int64)
    for step, num_active in reversed(list(enumerate(active_counts))):
        relative_scores = trellis.pop()
        switched = (
            relative_scores[states, np.arange(len(states))] <= -switch_penalty
        ).nonzero()[0]
        if len(switched):
            states[switched] = relative_scores[:, switched].argmax(axis=0)
        if num_active > len(states):
            states = np.append(states, relative_scores[:, len(states) :].argmax(axis=0))
        path[starts[:num_active] + step] = states
    return path


@dataclass(frozen=True)
class _WordFeatures:
    """Features of the `words` that contain a letter. `codes` maps each to its distinct word.

    `grams` has one row per n-gram length and one column per character, and `starts` holds each
    distinct word's first column. `letters` counts each distinct word's letters by script.
    """

    words: Words
    codes: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    letters: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> _WordFeatures:
        words = Words.of(texts)
        codes, unique_hashes = pd.factorize(words.hashes())
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        sizes = words.lengths[unique_indices] + 1
        delimited = np.append(
            words.content[concat_ranges(words.starts[unique_indices] - 1, sizes)],
            np.uint8(0),
        )
        delimited[lengths_to_offsets(sizes)] = ord(" ")
        chars = code_points(delimited)

        is_space = chars == ord(" ")
        word_indices = np.cumsum(is_space[:-1]) - 1
        flat_indices = word_indices * NUM_SCRIPT_CODES + script_codes()[chars[:-1]]
        script_counts = np.bincount(
            flat_indices, minlength=len(unique_hashes) * NUM_SCRIPT_CODES
        ).astype(np.int32)
        script_counts = script_counts.reshape(-1, NUM_SCRIPT_CODES)
        script_counts[:, NO_LETTER] = 0
        has_letters = script_counts.any(axis=1)[codes]
        starts = np.flatnonzero(is_space[:-1])
        return _WordFeatures(
            words.where(has_letters),
            codes[has_letters],
            _hash_ngrams(chars),
            starts,
            script_counts,
        )


def _hash_ngrams(chars: np.ndarray) -> np.ndarray:
    """Hash the n-grams starting at each character into buckets, without crossing into other words."""
    count = len(chars) - 1
    padded = np.pad(chars, (0, MAX_NGRAM_LENGTH))
    ngrams = np.empty((MAX_NGRAM_LENGTH, count), np.int32)
    hashes = np.zeros(count, np.uint32)
    crosses_boundary = np.zeros(count, bool)
    for offset in range(MAX_NGRAM_LENGTH):
        last_chars = padded[offset : offset + count]
        hashes = (hashes ^ (hashes >> 15) ^ last_chars) * np.uint32(0x9E3779B1)
        ngrams[offset] = np.where(
            crosses_boundary, NO_NGRAM, hashes >> (32 - NGRAM_HASH_BITS)
        )
        if offset:
            crosses_boundary |= last_chars == ord(" ")
    return ngrams


def _count_features(batches: Batches) -> Batches:
    """Yield a task's feature counts per language: n-gram buckets first, then scripts."""
    counts = defaultdict(lambda: np.zeros(NO_NGRAM + NUM_SCRIPT_CODES))
    for batch in slice_batches(batches):
        for lang_id in pc.unique(batch["n"]).to_pylist():
            features = _WordFeatures.of(
                batch["text"].filter(pc.equal(batch["n"], lang_id))
            )
            word_counts = np.bincount(features.codes, minlength=len(features.letters))
            column_weights = np.repeat(
                word_counts, np.diff(features.starts, append=features.grams.shape[1])
            )
            for ngrams in features.grams:
                counts[lang_id][:NO_NGRAM] += np.bincount(
                    ngrams, column_weights, NO_NGRAM
                )[:NO_NGRAM]
            counts[lang_id][NO_NGRAM:] += word_counts @ features.letters
    for lang_id, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        lang_ids = np.full(len(feature_ids), lang_id)
        yield pa.record_batch(
            {"n": lang_ids, "feature": feature_ids, "k": feature_counts[feature_ids]}
        )
