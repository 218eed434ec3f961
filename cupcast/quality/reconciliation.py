"""Reconciliation checks for values reported by multiple sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.functions.casts import cast_column
from cupcast.operators.lookups import canonicalize
from cupcast.operators.members import union_all
from cupcast.reports.players import get_goal_tallies
from cupcast.sources.staging import Staging


def reconcile_squad_goals(staging: Staging) -> DataFrame:
    """Compare each country's total player goals with the goals in its team statistics."""
    tallies_df = get_goal_tallies(staging.players, staging.aliases)
    teams_df = canonicalize(staging.teams, staging.aliases, country_name="team_country")
    totals_df = (
        union_all(
            [tallies_df, teams_df.selectExpr("country_name", "goals AS team_goals")]
        )
        .where("country_name IS NOT NULL")
        .groupBy("country_name")
        .agg(
            F.count("player").alias("players"),
            F.expr(
                "coalesce(sum(goals) FILTER (WHERE player IS NOT NULL), 0) AS player_goals"
            ),
            F.max("team_goals").alias("team_goals"),
        )
    )
    status_expr = """
        CASE WHEN team_goals IS NULL THEN 'no_team_total' WHEN players = 0 THEN 'no_players'
             WHEN player_goals = team_goals THEN 'equal' ELSE 'different' END"""
    return totals_df.withColumn("status", F.expr(status_expr))


def find_rank_mismatches(staging: Staging) -> DataFrame:
    """Find countries with conflicting world ranks across the field, scoring input and fixtures."""
    scoring_rank = cast_column(staging.test, "rank_pre_tournament", "bigint").alias(
        "rank"
    )
    sources = {
        "field_rank": staging.field.selectExpr("team", "world_rank AS rank"),
        "scoring_rank": staging.test.select("team", scoring_rank),
        "fixture_rank": staging.fixtures.selectExpr(
            "stack(2, team1, team1_world_rank, team2, team2_world_rank) AS (team, rank)"
        ),
    }
    ranks_df = union_all(
        df.dropna().distinct().withColumn(source, F.col("rank"))
        for source, df in sources.items()
    )
    return (
        canonicalize(ranks_df, staging.aliases, country_name="team")
        .groupBy("country_name")
        .agg(
            *(F.min(source).alias(source) for source in sources),
            F.count_distinct("rank").alias("distinct_ranks"),
            F.expr("max(rank) - min(rank) AS spread"),
        )
        .where("distinct_ranks > 1")
    )
