"""Builders for the three fact tables. Rows with no dimension match are kept with a null key.

Facts use their staging row position, `source_row`, as the surrogate key. It is unique, stable
across reruns and traceable to the source, and it avoids sorting the largest tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.functions.casts import cast_column
from cupcast.operators.lookups import lookup
from cupcast.operators.ordering import add_running_totals
from cupcast.operators.screening import ValidationResult, validate_rows
from cupcast.warehouse.schema import (
    FACT_MATCHES,
    FACT_PLAYER_STATS,
    FACT_TEAM_STATS,
    TableSpec,
)

# Staging column -> target column, for each fact table.
MEASURES: Mapping[TableSpec, Mapping[str, str]] = {
    FACT_MATCHES: {
        "date": "match_date",
        "score1": "home_score",
        "score2": "away_score",
    },
    FACT_PLAYER_STATS: {
        "goals": "goals",
        "assists": "assists",
        "pens_made": "penalties",
        "games": "matches_played",
    },
    FACT_TEAM_STATS: {
        "goals": "goals_for",
        "goals_against": "goals_against",
        "shots": "shots",
        "possession": "possession_pct",
        "cards_yellow": "yellow_cards",
        "cards_red": "red_cards",
        "avg_age": "squad_age_avg",
    },
}


def get_measure_types(spec: TableSpec) -> dict[str, str]:
    """Map each staging measure column to its data type in the fact table."""
    return {
        source_col: spec.fields[target_col].data_type.simpleString()
        for source_col, target_col in MEASURES[spec].items()
    }


def validate_measures(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Cast and rename staged measures to match `spec`, rejecting rows that can't be cast."""
    accepted, rejected = validate_rows(df, get_measure_types(spec))
    renames = dict(MEASURES[spec])
    conflicting_cols = set(renames.values()) - set(renames)
    return ValidationResult(
        accepted.drop(*conflicting_cols).withColumnsRenamed(renames), rejected
    )


def match_facts(
    matches: DataFrame, country_keys: DataFrame, editions: DataFrame
) -> ValidationResult:
    """Build match facts with an edition key, home and away country keys and a parsed date."""
    facts, rejected = validate_measures(matches, FACT_MATCHES)
    facts = facts.withColumn("year", cast_column(facts, "year", "int"))
    facts = lookup(facts, editions.select("year", "edition_id"), ["year"])
    for team, key in {"team1": "home_country_id", "team2": "away_country_id"}.items():
        facts = lookup(
            facts, country_keys.withColumnRenamed("country_id", key), {team: "spelling"}
        )
    facts = facts.withColumn("match_id", F.col("source_row"))
    return ValidationResult(facts.select(*FACT_MATCHES.fields), rejected)


def build_player_facts(
    players: DataFrame, country_keys: DataFrame, dim_player: DataFrame, edition_id: int
) -> ValidationResult:
    """Build player facts by left joining to the player dimension on name and country.

    The source can't distinguish two players with the same name from one who changed clubs, so the
    join fans out for those rows. The extra rows get IDs above the range used by the staged rows.
    """
    accepted, rejected = validate_measures(players, FACT_PLAYER_STATS)
    join_keys = ["player_name", "country_id"]
    members = dim_player.dropna(subset=["country_id"]).select(*join_keys, "player_id")
    facts = lookup(
        lookup(accepted, country_keys, {"team_country": "spelling"}),
        add_running_totals(members, ["player_id"], {"copy": F.lit(1)}, by=join_keys),
        {"player": "player_name", "country_id": "country_id"},
    ).select(
        F.expr(f"source_row + coalesce(copy - 1, 0) * {players.count()}L AS stat_id"),
        "player_id",
        F.lit(edition_id).alias("edition_id"),
        *MEASURES[FACT_PLAYER_STATS].values(),
    )
    return ValidationResult(facts, rejected)


def team_facts(
    teams: DataFrame, country_keys: DataFrame, edition_id: int
) -> ValidationResult:
    """Build team facts, using `team_country` rather than the display name as the join key."""
    accepted, rejected = validate_measures(teams, FACT_TEAM_STATS)
    facts = lookup(accepted, country_keys, {"team_country": "spelling"}).select(
        F.col("source_row").alias("team_stat_id"),
        "country_id",
        F.lit(edition_id).alias("edition_id"),
        *MEASURES[FACT_TEAM_STATS].values(),
    )
    return ValidationResult(facts, rejected)
