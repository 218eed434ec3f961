"""Mix sources to target weights without sorting the documents.

Each document gets a sampling hash (`draw`) from its id and text. A source is repeated for as many
full epochs as fit in its target, and documents whose hash is below a threshold get one extra copy.
The threshold is found by summing word counts by source and hash bucket, then refining only the
bucket in which the target is reached. Thresholds grow with the target, so mixtures for different
budgets are nested: a small training run sees a subset of a larger run's data.

A document's size is its word count, split on ASCII whitespace; a null text has size 0. A null
source is treated as a separate source. Each source's sample is within half a document of its
target, counting rows with the same id and text as one document. Empty input yields empty output.
Other columns don't affect sampling and may have any name.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupcast.operators.lookups import broadcast_if_small, lookup
from cupcast.operators.ordering import nulls_last, number_rows
from cupcast.scratch import materialize
from cupcast.sources.literals import create_literal_table

SAMPLE_HASH_BITS = 60
BITS_PER_LEVEL = 12

WeightsFn = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightsFn:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_literal_table(
            sources.sparkSession, rows, "source string, weight double"
        )
        return lookup(
            sources, weights_df.select(_source_join_key(), "weight"), ["key"]
        ).fillna({"weight": 0.0})

    return assign_weights


def round_robin_weights(*cycle: float) -> WeightsFn:
    """Return a function that weights sources round-robin in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, nulls_last("source"), "place", start=0)
        weight = F.lit([float(weight) for weight in cycle])[F.col("place") % len(cycle)]
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


class SourceMixture:
    """Sampling thresholds for each of `budgets`, given as multiples of the word count of `docs`.

    Each budget is allocated by weight. A source is capped at `max_epochs` repetitions, and any
    shortfall is redistributed to the other sources. The texts are read once, and the sources table
    is never collected to the driver, so there is no limit on the number of sources.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightsFn,
        budgets: Sequence[float],
        max_epochs: int,
        seed: int = 0,
    ):
        if not budgets or min(budgets) < 0 or max_epochs < 1:
            raise ValueError(
                "A mix needs budgets that aren't negative, and at least one epoch"
            )
        self._docs = docs
        self._seed = seed
        self._budgets = set(budgets)
        self._sizes = materialize(
            docs.select(
                "doc_id",
                "source",
                _source_join_key(),
                _sample_hash(seed),
                word_count("text").alias("size"),
            )
        )
        source_sizes = self._sizes.groupBy("key", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = materialize(weights(source_sizes))
        targets = [
            _allocate_budget(sources, budget, max_epochs) for budget in self._budgets
        ]
        self.thresholds = _compute_thresholds(
            self._sizes, reduce(DataFrame.unionByName, targets)
        )

    def report(self, budget: float) -> DataFrame:
        """Return each document's `size`, `source_size`, `target`, `copies` and words `taken`."""
        return lookup(self._sizes, self._plan(budget), ["key"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_repeat_count() * F.col("size")).alias("taken"),
            "source",
            _repeat_count().alias("copies"),
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the sampled rows of `docs`, with one row per copy in the mixture."""
        keyed_docs = self._docs.select(
            _source_join_key(), _sample_hash(self._seed), F.struct("*").alias("row")
        )
        repeats = F.explode(F.array_repeat(F.lit(0), _repeat_count().cast("int")))
        return (
            lookup(keyed_docs, self._plan(budget), ["key"])
            .select("row", repeats)
            .select("row.*")
        )

    def _plan(self, budget: float) -> DataFrame:
        if budget not in self._budgets:
            raise ValueError(
                f"The mix was planned for the budgets {sorted(self._budgets)} only"
            )
        return broadcast_if_small(
            self.thresholds.where(F.col("budget") == float(budget))
        )


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _source_join_key() -> Column:
    """Build a non-null join key from the source."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key")


def _sample_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")
    return F.shiftrightunsigned(hashed, 64 - SAMPLE_HASH_BITS).alias("draw")


def _repeat_count() -> Column:
    return F.expr("epochs + IF(draw < threshold, 1, 0)")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    cap = F.col("source_size") * max_epochs
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = F.col("weight") * words_per_weight < cap
        total_words, capped_words, uncapped_weight, num_uncapped, num_negative = (
            sources.agg(
                F.sum("source_size"),
                F.sum(F.when(is_uncapped, 0).otherwise(cap)),
                F.sum(F.when(is_uncapped, F.col("weight").cast("decimal(38, 18)"))),
                F.count_if(is_uncapped),
                F.count_if(F.col("weight") < 0),
            ).first()
        )
        if num_negative:
            raise ValueError("Weights must not be negative")
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            break
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - capped_words) / float(uncapped_weight),
        )
        prev_num_uncapped = num_uncapped
    target = F.least(F.col("weight") * words_per_weight, cap.cast("double"))
    return sources.select(
        "key",
        "source_size",
        F.lit(float(budget)).alias("budget"),
        target.alias("target"),
    )


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the number of full `epochs` and the remainder's sampling `threshold` to `targets`."""
    searches = (
        targets.withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("lacking", F.expr("greatest(target - epochs * source_size, 0)"))
        .selectExpr("*", "0L AS prefix", "IF(lacking = 0, 0L, NULL) AS threshold")
    )
    candidates = doc_sizes.where("size > 0").select("key", "draw", "size")
    for shift in range(SAMPLE_HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        searches = materialize(
            _narrow_searches(searches, _build_histogram(candidates, shift))
        )
        boundary_buckets = searches.where("threshold IS NULL").select("key", "prefix")
        if boundary_buckets.isEmpty():
            break
        bucketed = candidates.withColumn("prefix", F.shiftright("draw", shift))
        boundary_docs = lookup(
            bucketed, boundary_buckets, ["key", "prefix"], "left_semi"
        )
        candidates = materialize(boundary_docs.drop("prefix"))
    return searches.drop("lacking", "prefix")


def _build_histogram(candidates: DataFrame, shift: int) -> DataFrame:
    """Sum words per hash bucket, with an exclusive running total (`before`) per parent bucket."""
    buckets = candidates.groupBy(
        "key", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("least"),
        F.max("draw").alias("most"),
    )
    with_parent = buckets.withColumn("parent", F.shiftright("bucket", BITS_PER_LEVEL))
    running_total = F.sum("words").over(
        Window.partitionBy("key", "parent").orderBy("bucket")
    )
    return with_parent.withColumn(
        "before", running_total - F.col("words")
    ).withColumnRenamed("key", "of")


def _narrow_searches(searches: DataFrame, histogram: DataFrame) -> DataFrame:
    """Narrow each pending search to its boundary bucket; resolve it if one hash value remains."""
    join_condition = F.expr(
        "key = of AND prefix = parent AND threshold IS NULL "
        "AND before <= lacking AND lacking < before + words"
    )
    nearest_threshold = "least + IF(2 * (lacking - before) > words, 1, 0)"
    updates = {
        "threshold": F.expr(
            f"coalesce(threshold, IF(least = most, {nearest_threshold}, NULL))"
        ),
        "prefix": F.expr("coalesce(bucket, prefix)"),
        "lacking": F.expr("lacking - coalesce(before, 0)"),
    }
    return (
        searches.join(histogram, join_condition, "left")
        .withColumns(updates)
        .select(searches.columns)
    )
