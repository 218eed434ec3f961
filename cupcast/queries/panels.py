"""Dashboard panel previews, built from staging without a warehouse refresh."""

from pyspark.sql import DataFrame, SparkSession

from cupcast.reports import players, predictions, teams
from cupcast.reports.inputs import StagingInputs
from cupcast.sources.staging import Staging


def championship_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all known countries by title probability for each model."""
    return predictions.championship_ranking(_load_inputs(spark, data_dir).chances)


def predicted_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's most likely champion and its lead."""
    return predictions.predicted_champion(_load_inputs(spark, data_dir).chances)


def top_contenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten countries, with their probabilities for every stage."""
    return predictions.top_contenders(_load_inputs(spark, data_dir).chances)


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current statistics for each known country."""
    return teams.build_team_profile(_load_inputs(spark, data_dir).team_stats)


def team_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's goals, possession and squad age with those of all teams."""
    return teams.build_team_comparison(_load_inputs(spark, data_dir).team_stats)


def possession_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean possession per confederation and overall."""
    inputs = _load_inputs(spark, data_dir)
    return teams.possession_gauge(inputs.team_stats, inputs.confederations)


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by goals in the current edition."""
    return players.top_scorers(_load_inputs(spark, data_dir).player_lines)


def assist_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by assists in the current edition."""
    return players.get_assist_leaders(_load_inputs(spark, data_dir).player_lines)


def squad_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top three players by goals plus assists."""
    return players.get_squad_leaders(_load_inputs(spark, data_dir).player_lines)


def _load_inputs(spark: SparkSession, data_dir: str) -> StagingInputs:
    return StagingInputs(Staging(spark, data_dir))
