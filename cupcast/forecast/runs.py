"""Model scoring runs, each identified by model version, tournament year and scoring time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.functions.casts import round_probability
from cupcast.operators.lookups import broadcast_if_small, canonicalize, lookup
from cupcast.tournament import STAGES

SLICE_KEY = ("model_version", "year")
RUN_KEY = (*SLICE_KEY, "scored_at")


def newest_times(scores: DataFrame) -> DataFrame:
    """Return the latest `scored_at` for each model version and year."""
    return scores.groupBy(*SLICE_KEY).agg(F.max("scored_at").alias("scored_at"))


def get_latest_runs(
    scores: DataFrame, year: int | None = None, version: str | None = None
) -> DataFrame:
    """Return the latest run's rows per model version and year, optionally filtered by either."""
    for column, value in {"year": year, "model_version": version}.items():
        if value is not None:
            scores = scores.where(F.col(column) == value)
    return lookup(
        scores, broadcast_if_small(newest_times(scores)), RUN_KEY, "left_semi"
    )


def get_country_probabilities(scores: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each stage's max score per run and canonical `country_name`, rounded as published."""
    max_scores = [
        round_probability(F.max(target)).alias(stage)
        for target, stage in STAGES.items()
    ]
    canonical_df = canonicalize(
        scores.dropna(subset=["team"]), aliases, country_name="team"
    )
    return canonical_df.groupBy(*RUN_KEY, "country_name").agg(*max_scores)
