"""Queries that evaluate and compare model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupcast.forecast import metrics
from cupcast.forecast.runs import get_country_probabilities, get_latest_runs
from cupcast.reports import predictions, results, schedule
from cupcast.sources.staging import Staging
from cupcast.tournament import CURRENT_YEAR

PREVIOUS_MODEL = "form_v1"
LEADING_MODEL = "form_v2"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC per model, past edition and target."""
    return metrics.exact_auc(
        _load_outcomes(spark, data_dir), ["model_version", "year", "target"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC-AUC per model and target, pooled over past editions, to within 0.005."""
    return metrics.estimated_auc(
        _load_outcomes(spark, data_dir), ["model_version", "target"]
    )


def score_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss and Brier score per model and target, averaged over past editions."""
    return metrics.losses(_load_outcomes(spark, data_dir), ["model_version", "target"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare past predicted probabilities with observed frequencies, in ten bins."""
    return metrics.calibration(
        _load_outcomes(spark, data_dir), ["model_version", "target"]
    )


def normalised_title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten title scores, normalised by its total over all teams."""
    return predictions.best_title_odds(
        get_latest_runs(Staging(spark, data_dir).scores, CURRENT_YEAR)
    )


def stage_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores in the latest runs where a stage is more likely than the preceding stage."""
    return predictions.stage_order_violations(
        get_latest_runs(Staging(spark, data_dir).scores)
    )


def model_version_comparison(
    spark: SparkSession,
    data_dir: str,
    old_version: str = PREVIOUS_MODEL,
    new_version: str = LEADING_MODEL,
) -> DataFrame:
    """Compare each country's title probability and rank between two model versions."""
    staging = Staging(spark, data_dir)
    probabilities_df = get_country_probabilities(
        get_latest_runs(staging.scores, CURRENT_YEAR), staging.aliases
    )
    return predictions.version_comparison(probabilities_df, old_version, new_version)


def forecast_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each country's title probability between consecutive runs of a model."""
    staging = Staging(spark, data_dir)
    return predictions.forecast_movement(
        get_country_probabilities(staging.scores, staging.aliases)
    )


def fixture_preview(
    spark: SparkSession, data_dir: str, version: str = LEADING_MODEL
) -> DataFrame:
    """Return fixtures with both teams' title probabilities and past-edition head-to-head record."""
    staging = Staging(spark, data_dir)
    past_matches_df = results.get_completed_matches(
        staging.matches.where(F.col("year") < CURRENT_YEAR), staging.aliases
    )
    return schedule.build_fixture_preview(
        results.with_countries(staging.fixtures, staging.aliases),
        get_country_probabilities(
            get_latest_runs(staging.scores, CURRENT_YEAR, version), staging.aliases
        ),
        results.compute_head_to_head(past_matches_df),
    )


def group_outlook(
    spark: SparkSession, data_dir: str, version: str = LEADING_MODEL
) -> DataFrame:
    """Return each group's expected number of quarter-finalists and its favourite."""
    staging = Staging(spark, data_dir)
    latest_run_df = get_latest_runs(staging.scores, CURRENT_YEAR, version)
    return schedule.build_group_outlook(staging.field, latest_run_df, staging.aliases)


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = Staging(spark, data_dir)
    return metrics.past_outcomes(staging.scores, staging.train, staging.aliases)
