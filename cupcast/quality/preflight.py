"""Preflight checks of staged data against the warehouse's constraints and column types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.functions.casts import cast_column, is_missing, number
from cupcast.operators.constraints import (
    count_nulls,
    find_orphan_keys,
    find_duplicate_keys,
)
from cupcast.operators.lookups import canonicalize, lookup
from cupcast.operators.members import union_all
from cupcast.operators.reshape import summarize_columns
from cupcast.quality.names import count_spellings
from cupcast.sources.staging import ALIASES_TABLE, Staging
from cupcast.tournament import CURRENT_YEAR
from cupcast.warehouse.dimensions import get_known_countries
from cupcast.warehouse.facts import get_measure_types
from cupcast.warehouse.schema import FACT_MATCHES, FACT_PLAYER_STATS, FACT_TEAM_STATS

REQUIRED_COLUMNS = {
    "stg_field": ["team"],
    "stg_players": ["player"],
    "stg_editions": ["year"],
    ALIASES_TABLE: ["raw_name", "canonical_name"],
}
COUNTRY_FK_COLUMNS = (
    "stg_players.team_country",
    "stg_teams.team_country",
    "model_scores.team",
)
EDITION_CHILD_TABLES = ("stg_matches", "model_scores")
FACT_BY_STAGING_TABLE = {
    "stg_matches": FACT_MATCHES,
    "stg_players": FACT_PLAYER_STATS,
    "stg_teams": FACT_TEAM_STATS,
}


def count_missing_required(staging: Staging) -> DataFrame:
    """Count the nulls in each required column."""
    return union_all(
        count_nulls(staging.table(table), columns).selectExpr(
            f"'{table}.' || column_name AS checked_column",
            "row_count",
            "null_rows",
            "null_rows = 0 AS passed",
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def find_duplicate_natural_keys(staging: Staging) -> DataFrame:
    """Find duplicate country, edition and alias keys, with their row and variant counts."""
    field_df = canonicalize(staging.field, staging.aliases, team="team")
    edition_attributes = ["host", "champion", "runner_up", "goals", "attendance"]
    rules = {
        "country": (field_df, "team", ["confederation", "world_rank"]),
        "edition": (staging.editions, "year", edition_attributes),
        "alias": (staging.aliases, "raw_name", ["canonical_name"]),
    }
    return union_all(
        find_duplicate_keys(df, key, attributes).selectExpr(
            f"'{rule}' AS rule", f"string({key}) AS key_value", "row_count", "variants"
        )
        for rule, (df, key, attributes) in rules.items()
    )


def find_missing_parents(staging: Staging, year: int = CURRENT_YEAR) -> DataFrame:
    """Find orphan country and year references that would have no matching dimension row."""
    spellings_df = count_spellings(staging, COUNTRY_FK_COLUMNS)
    country_refs_df = (
        canonicalize(spellings_df, staging.aliases, orphan_value="raw_name")
        .groupBy(F.col("source_column").alias("child_column"), "orphan_value")
        .agg(F.sum("row_count").alias("row_count"))
    )
    known_df = get_known_countries(staging)
    orphan_countries_df = lookup(
        country_refs_df, known_df, {"orphan_value": "country_name"}, "left_anti"
    )
    orphan_year_dfs = (
        find_orphan_keys(
            staging.table(table).where(F.col("year") != year),
            "year",
            staging.editions,
            "year",
        ).selectExpr(
            f"'{table}.year' AS child_column",
            "string(year) AS orphan_value",
            "row_count",
        )
        for table in EDITION_CHILD_TABLES
    )
    return union_all([orphan_countries_df, *orphan_year_dfs])


def count_cast_outcomes(staging: Staging) -> DataFrame:
    """Count the missing, rejected, rounded and exact values for each cast column."""

    def count_table_outcomes(table: str, column_types: dict[str, str]) -> DataFrame:
        df = staging.unchecked(table)
        aggregates = {}
        for name, sql_type in column_types.items():
            missing = is_missing(df, name)
            cast_value = cast_column(df, name, sql_type)
            is_rounded = (
                F.lit(False) if sql_type == "date" else cast_value != number(df, name)
            )
            aggregates[name] = {
                "missing_values": F.count_if(missing),
                "refused_values": F.count_if(~missing) - F.count(cast_value),
                "rounded_values": F.count_if(is_rounded),
                "exact_values": F.count(cast_value) - F.count_if(is_rounded),
            }
        summary_df = summarize_columns(df, "column_name", aggregates)
        return summary_df.select(F.lit(table).alias("table_name"), "*")

    types_by_table = {
        table: get_measure_types(fact) for table, fact in FACT_BY_STAGING_TABLE.items()
    }
    types_by_table["stg_teams"] = {
        name: types_by_table["stg_teams"][name] for name in ("possession", "avg_age")
    }
    return union_all(
        count_table_outcomes(table, column_types)
        for table, column_types in types_by_table.items()
    )


def find_ambiguous_players(staging: Staging) -> DataFrame:
    """Find players with multiple dimension rows, and their fact row count after join fan-out."""
    players_df = canonicalize(
        staging.players, staging.aliases, country_name="team_country"
    )
    variants_df = (
        players_df.where("player IS NOT NULL")
        .groupBy(
            F.col("player").alias("player_name"), "country_name", "position", "club"
        )
        .count()
    )
    ambiguous_df = (
        variants_df.groupBy("player_name", "country_name")
        .agg(F.sum("count").alias("source_rows"), F.count("*").alias("dimension_rows"))
        .where("dimension_rows > 1")
        .withColumn("joined_rows", F.expr("source_rows * dimension_rows"))
    )
    return lookup(
        ambiguous_df, get_known_countries(staging), ["country_name"], "left_semi"
    )
