"""Score documents for toxicity and apply per-language thresholds.

The classifier is trained on a bounded sample of the labelled documents, and the thresholds are
tuned on all of them. A score is computed from the full text and depends on nothing else.

`labels` has columns `doc_id` and `toxic` (0 or 1). Rows with a null in either are ignored, and a
document with multiple labels is toxic if any label is positive.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupcast.llm.arrays import from_binary, to_binary
from cupcast.llm.bloom import BloomFilter
from cupcast.llm.text_cnn import CnnParams, TextCnn, hash_words
from cupcast.llm.words import slice_batches
from cupcast.llm.workers import Batches, map_batches, prepare_tasks
from cupcast.operators.lookups import broadcast_if_small, lookup
from cupcast.scratch import materialize, materialized

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100


class ToxicityModel:
    """A trained classifier, broadcast to executors. Its parameters fix its size at 16 MB."""

    def __init__(self, spark: SparkSession, network: TextCnn):
        prepare_tasks(spark)
        self._shared = spark.sparkContext.broadcast(network)

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_words: int = 6_000_000,
        params: CnnParams = CnnParams(),
    ) -> ToxicityModel:
        """Train on full texts, sampled by id hash up to `max_documents` or `max_words`."""
        sample = (
            lookup(
                _deduplicate_labels(labels),
                docs.select("doc_id"),
                ["doc_id"],
                "left_semi",
            )
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_documents)
        )
        texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        keyed_texts = texts.select(
            F.xxhash64("doc_id", "text").alias("draw"), "toxic", "text"
        )
        hashed = map_batches(
            keyed_texts, _hash_words, "draw long, toxic boolean, words binary"
        )
        with materialized(hashed.dropDuplicates(["draw"])) as examples:
            sizes = examples.selectExpr("draw", "length(words) DIV 8 AS size")
            sizes = (
                sizes.where(F.col("size") <= max_words)
                .orderBy("draw")
                .take(max_documents)
            )
            running_totals = zip(sizes, accumulate(row.size for row in sizes))
            cutoff = max(
                (row.draw for row, total in running_totals if total <= max_words),
                default=None,
            )
            within_budget = (F.col("draw") <= F.lit(cutoff)) & (
                F.length("words") <= 8 * max_words
            )
            table = examples.where(within_budget).toArrow().sort_by("draw")
        words, offsets = from_binary(table["words"], np.uint64)
        network = TextCnn.fit(
            np.split(words, offsets[1:])[:-1], table["toxic"].to_numpy(), params
        )
        return ToxicityModel(docs.sparkSession, network)

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability. Null and empty texts are scored as having no words."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return self._scores(texts)

        return toxicity(text)

    def calibrate(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Score only the labelled documents and run `tune_language_thresholds` on them."""
        labels = materialize(_deduplicate_labels(labels))
        labelled_ids = BloomFilter.of(labels, _id())

        def score_labelled(batches: Batches) -> Batches:
            for batch in batches:
                candidates = batch.filter(labelled_ids.test(batch["key"]))
                scores = self._scores(candidates["text"])
                yield candidates.select(["doc_id", "lang"]).append_column(
                    "score", scores
                )

        keyed_docs = docs.select(
            _id().alias("doc_id"), "lang", "text", F.xxhash64(_id()).alias("key")
        )
        scores = map_batches(
            keyed_docs, score_labelled, "doc_id long, lang string, score double"
        )
        return tune_language_thresholds(scores, labels)

    def drop_toxic(self, docs: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Return the rows of `docs` that score below their `lang` threshold, keeping all columns.

        Rows are filtered independently, so duplicates are preserved and empty input gives no rows.
        """
        scores = docs.select(
            "lang", self.score("text").alias("score"), F.struct("*").alias("row")
        )
        return (
            apply_thresholds(scores, thresholds).where("NOT rejected").select("row.*")
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            words, offsets = hash_words(batch["text"])
            scores.append(
                self._shared.value.probabilities(np.split(words, offsets[1:-1]))
            )
        return pa.array(np.concatenate(scores))


def tune_language_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 30
) -> DataFrame:
    """Return the `threshold` per `lang` that minimizes misclassification cost, in steps of 0.01.

    A false positive costs `DEFAULT_THRESHOLD` and a false negative `1 - DEFAULT_THRESHOLD`, so the
    default is optimal when `score` is a calibrated probability. Ties go to the value closest to the
    default. Null languages and those with fewer than `min_examples` of either class are omitted.
    """
    score_bin = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    histogram = (
        lookup(
            scores.select("doc_id", "lang", score_bin),
            _deduplicate_labels(labels),
            ["doc_id"],
            "inner",
        )
        .where(F.col("lang").isNotNull())
        .groupBy("lang", "step")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )
    candidate_steps = F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1))).alias(
        "cut"
    )
    default_step = round(DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    cost_expr = f"sum(IF(step < cut, {THRESHOLD_STEPS - default_step} * toxic, {default_step} * clean)) AS cost"
    threshold_expr = f"min_by(cut, (cost, abs(cut - {default_step}), cut)) / {THRESHOLD_STEPS} AS threshold"
    return (
        histogram.select("*", candidate_steps)
        .groupBy("lang", "cut")
        .agg(F.expr(cost_expr), F.expr("least(sum(toxic), sum(clean)) AS examples"))
        .where(F.col("examples") >= min_examples)
        .groupBy("lang")
        .agg(F.expr(threshold_expr))
    )


def apply_thresholds(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `threshold` (per `lang`, or the default) and `rejected` (`score >= threshold`)."""
    with_thresholds = lookup(scores, broadcast_if_small(thresholds), ["lang"])
    return with_thresholds.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "rejected", F.col("score") >= F.col("threshold")
    )


def _id() -> Column:
    return F.col("doc_id").cast("long")


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))


def _hash_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = to_binary(*hash_words(batch["text"]))
        yield pa.record_batch(
            {"draw": batch["draw"], "toxic": batch["toxic"], "words": words}
        )
