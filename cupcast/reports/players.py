"""Player page reports. `stats_df` holds player facts with `player_name` and `country_name`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupcast.operators.lookups import canonicalize
from cupcast.operators.members import union_all
from cupcast.operators.ordering import add_running_totals, top_n_per_group

PLAYER_KEY_COLUMNS = ("player_name", "country_name")


def top_scorers(stats_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top players by goals, summed across their clubs."""
    measures = ["goals", "assists", "penalties", "matches_played"]
    return _build_leaderboard(stats_df, measures, "goal_rank", top_n)


def get_assist_leaders(stats_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top players by assists, summed across their clubs."""
    return _build_leaderboard(
        stats_df, ["assists", "goals", "matches_played"], "assist_rank", top_n
    )


def get_squad_leaders(stats_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each country's top players by goals plus assists, with their share of its goals."""
    measures = ["goals", "assists", "matches_played"]
    totals_df = stats_df.groupingSets(
        [PLAYER_KEY_COLUMNS, ["country_name"]], *PLAYER_KEY_COLUMNS
    ).agg(*_sum_columns(measures))
    # Sort the country subtotal (null player_name) first, so a single top-N window returns both
    # the subtotal and the top players.
    sort_order = [
        F.isnotnull("player_name"),
        F.expr("goals + assists").desc(),
        F.desc("goals"),
        "player_name",
    ]
    squad_goals = F.first("goals").over(
        Window.partitionBy("country_name").orderBy("place")
    )
    return (
        top_n_per_group(totals_df, ["country_name"], sort_order, top_n + 1)
        .withColumn("goal_share", F.try_divide("goals", squad_goals))
        .where("place > 1")
        .selectExpr(
            "country_name", "place - 1 AS place", "player_name", *measures, "goal_share"
        )
    )


def get_goal_tallies(players_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return the max `goals` per `player` and `country_name`, as goals accumulate over matchdays."""
    return (
        canonicalize(players_df, aliases_df, country_name="team_country")
        .groupBy("player", "country_name")
        .agg(F.max("goals").alias("goals"))
    )


def build_scorer_benchmark(
    past_scorers_df: DataFrame, tallies_df: DataFrame
) -> DataFrame:
    """Count the current players who have matched or beaten each past edition's top scorer.

    Unions the edition maximums with the current tallies and takes a running total of players in
    descending goal order, which avoids a cross join between editions and players.
    """
    edition_max_df = (
        past_scorers_df.dropna(subset=["year", "goals"])
        .groupBy("year")
        .agg(F.max("goals").alias("goals"))
    )
    goal_dfs = [
        tallies_df.dropna().selectExpr("goals", "1 AS players"),
        edition_max_df.select("goals"),
    ]
    histogram_df = (
        union_all(goal_dfs)
        .groupBy("goals")
        .agg(F.count("players").alias("players_level"))
    )
    cumulative_df = add_running_totals(
        histogram_df, [F.desc("goals")], {"reached": "players_level"}
    )
    return edition_max_df.join(cumulative_df, "goals").selectExpr(
        "year",
        "goals AS record_goals",
        "players_level",
        "reached - players_level AS players_above",
    )


def _build_leaderboard(
    stats_df: DataFrame, measures: Sequence[str], rank_column: str, top_n: int
) -> DataFrame:
    """Return the top players, ranked by the first column in `measures`.

    Ranking after the limit is safe because every higher-ranked player is also in the result.
    """
    sort_key = F.desc(measures[0])
    leaders_df = (
        stats_df.groupBy(*PLAYER_KEY_COLUMNS)
        .agg(*_sum_columns(measures))
        .orderBy(sort_key, *PLAYER_KEY_COLUMNS)
        .limit(top_n)
    )
    leaderboard_df = leaders_df.agg(F.collect_list(F.struct("*")).alias("board"))
    num_ahead_expr = (
        f"size(filter(board, other -> other.{measures[0]} > {measures[0]}))"
    )
    return leaderboard_df.selectExpr("inline(board)", "board").selectExpr(
        *leaders_df.columns, f"1 + {num_ahead_expr} AS {rank_column}"
    )


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]
