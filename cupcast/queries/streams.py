"""Backfill each streaming job from a staged table over several runs and return its output."""

from pyspark.sql import DataFrame, SparkSession

from cupcast.forecast.models import StageModels
from cupcast.scratch import new_scratch_path
from cupcast.sources.staging import Staging
from cupcast.streaming.arrivals import backfill
from cupcast.streaming.intake import FileIngestionJob
from cupcast.streaming.matches import MatchdayTotalsJob, MatchFactsJob
from cupcast.streaming.players import CurrentPlayersJob
from cupcast.streaming.scores import LatestRunsJob, TeamScoringJob


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming files into staging and return the ingestion log."""
    job = FileIngestionJob(spark, new_scratch_path(spark, "staging"))
    return backfill(job, Staging(spark, data_dir).files)


def stream_match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build match facts from a stream of results."""
    staging = Staging(spark, data_dir)
    return backfill(
        MatchFactsJob(staging, new_scratch_path(spark, "match_facts")), staging.matches
    )


def stream_matchday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals per matchday, deduplicating redelivered results."""
    job = MatchdayTotalsJob(spark, new_scratch_path(spark, "matchday_totals"))
    return backfill(job, Staging(spark, data_dir).matches)


def stream_player_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed player updates and return each player's most up-to-date record."""
    staging = Staging(spark, data_dir)
    return backfill(
        CurrentPlayersJob(staging, new_scratch_path(spark, "players")), staging.players
    )


def stream_prediction_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all score rows and return the latest run per model and edition."""
    job = LatestRunsJob(spark, new_scratch_path(spark, "newest_runs"))
    return backfill(job, Staging(spark, data_dir).scores)


def stream_team_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then predict title probabilities for a stream of participating teams."""
    staging = Staging(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    StageModels.fit(staging.train, ["winner"]).save(spark, model_dir)
    return backfill(
        TeamScoringJob(spark, new_scratch_path(spark, "scores"), model_dir),
        staging.test,
    )
