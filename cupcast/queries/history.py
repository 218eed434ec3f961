"""Analyses of the tournament's history."""

from pyspark.sql import DataFrame, SparkSession

from cupcast.reports import network, players, results
from cupcast.sources.staging import Staging
from cupcast.warehouse.dimensions import confederations


def all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's all-time match record and rank."""
    return results.build_all_time_table(_load_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of countries that have played each other."""
    return results.compute_head_to_head(_load_results(spark, data_dir))


def four_year_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's record over the four years preceding each of its match dates."""
    return results.compute_recent_form(_load_results(spark, data_dir))


def knockout_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner of each knockout match, including those decided by a shoot-out."""
    return results.get_knockout_winners(_load_results(spark, data_dir))


def edition_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches and goals by edition and stage, with subtotals and hosts."""
    staging = Staging(spark, data_dir)
    return results.compute_stage_totals(staging.matches, staging.editions)


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each confederation's record at home, away and at neutral venues."""
    staging = Staging(spark, data_dir)
    aliases_df = staging.aliases
    matches_df = results.get_completed_matches(staging.matches, aliases_df)
    return results.compute_home_advantage(
        matches_df, aliases_df, confederations(staging.field, aliases_df)
    )


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct opponents and venues for each country."""
    staging = Staging(spark, data_dir)
    return results.estimate_distinct_counts(
        results.get_valid_matches(staging.matches, staging.aliases)
    )


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the match graph, within which results are comparable."""
    staging = Staging(spark, data_dir)
    return network.find_opponent_components(
        results.with_countries(staging.matches, staging.aliases)
    )


def strength_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each country by its results and the strength of its opponents."""
    return network.compute_strength_ratings(_load_results(spark, data_dir))


def scorer_history_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current players who have matched or beaten each past edition's top scorer."""
    staging = Staging(spark, data_dir)
    tallies_df = players.get_goal_tallies(staging.players, staging.aliases)
    return players.build_scorer_benchmark(staging.top_scorers, tallies_df)


def _load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = Staging(spark, data_dir)
    return results.get_completed_matches(staging.matches, staging.aliases)
