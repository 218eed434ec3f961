"""Data quality checks on country names, used to maintain the alias table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.functions.text import repaired
from cupcast.operators.graphs import follow_pointers
from cupcast.operators.lookups import canonicalize, lookup
from cupcast.operators.members import union_all
from cupcast.operators.similarity import find_nearest_names
from cupcast.sources.staging import Staging
from cupcast.tournament import NAME_REPAIRS
from cupcast.warehouse.dimensions import get_known_countries

MATCH_TEAM_COLUMNS = ("stg_matches.team1", "stg_matches.team2")
NAME_COLUMNS = (
    "stg_field.team",
    "stg_train.team",
    "stg_test.team",
    *MATCH_TEAM_COLUMNS,
    "stg_players.team_country",
    "stg_teams.team_country",
)


def count_spellings(staging: Staging, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each non-null `raw_name` per `source_column` ('table.column')."""

    def count_values(table: str, column: str) -> DataFrame:
        counts = (
            staging.table(table).where(f"{column} IS NOT NULL").groupBy(column).count()
        )
        return counts.selectExpr(
            f"'{table}.{column}' AS source_column",
            f"{column} AS raw_name",
            "count AS row_count",
        )

    return union_all(count_values(*column.split(".")) for column in columns)


def profile_spellings(staging: Staging) -> DataFrame:
    """Return each spelling per source column with its canonical name, mapping type and row count."""
    return lookup(
        count_spellings(staging, NAME_COLUMNS), staging.aliases, ["raw_name"]
    ).selectExpr(
        "source_column",
        "raw_name",
        "coalesce(canonical_name, raw_name) AS canonical_name",
        """CASE WHEN canonical_name IS NULL THEN 'unlisted'
                WHEN canonical_name = raw_name THEN 'identity'
                ELSE 'renamed' END AS mapping""",
        "row_count",
    )


def find_unmatched_teams(
    staging: Staging, repairs: Mapping[str, str] = NAME_REPAIRS
) -> DataFrame:
    """Return test rows whose team matches no known country after applying repairs and aliases."""
    teams = staging.test.select(
        "row_no", "team", repaired(F.col("team"), repairs).alias("mended")
    )
    canonical_teams = canonicalize(
        teams, staging.aliases, canonical_name="mended"
    ).drop("mended")
    return lookup(
        canonical_teams,
        get_known_countries(staging),
        {"canonical_name": "country_name"},
        "left_anti",
    )


def suggest_aliases(staging: Staging) -> DataFrame:
    """Suggest aliases for match teams that aren't current entrants but are within one edit of one."""
    entrants = staging.field.dropna(subset=["team"])
    entrant_names = (
        canonicalize(entrants, staging.aliases, name="team").select("name").distinct()
    )
    teams = (
        canonicalize(
            count_spellings(staging, MATCH_TEAM_COLUMNS),
            staging.aliases,
            name="raw_name",
        )
        .groupBy("name")
        .agg(F.sum("row_count").alias("appearances"))
    )
    unmatched_teams = lookup(teams, entrant_names, ["name"], "left_anti")
    return find_nearest_names(unmatched_teams, entrant_names).selectExpr(
        "name AS stray_name",
        "nearest AS suggested_name",
        "distance",
        "candidates",
        "appearances",
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve aliases transitively. Loads follow only one hop, so they leave chains partly resolved."""
    renames = aliases.where("raw_name != canonical_name")
    terminals = follow_pointers(
        renames.selectExpr("raw_name AS node", "canonical_name AS target")
    )
    resolved = terminals.selectExpr(
        "node AS raw_name",
        "end AS final_name",
        "int(hops) AS hops",
        """CASE WHEN hops IS NULL THEN 'cycle'
                WHEN hops = 1 THEN 'direct'
                ELSE 'chain' END AS status""",
    )
    identities = aliases.where("raw_name = canonical_name").selectExpr(
        "raw_name", "raw_name AS final_name", "0 AS hops", "'identity' AS status"
    )
    return resolved.unionByName(identities)
