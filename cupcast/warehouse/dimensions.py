"""Builders for the country, edition and player dimensions, derived from staging tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupcast.functions.casts import cast_column
from cupcast.operators.lookups import (
    expand_aliases,
    canonicalize,
    lookup,
    drop_identity_aliases,
)
from cupcast.operators.members import (
    first_per_key,
    build_new_members,
    union_by_priority,
    union_all,
)
from cupcast.operators.ordering import number_rows
from cupcast.operators.screening import ValidationResult, validate_rows
from cupcast.sources.literals import create_literal_table
from cupcast.sources.staging import Staging
from cupcast.sources.tables import Table
from cupcast.tournament import UPCOMING_HOSTS


def get_country_sources(staging: Staging) -> list[DataFrame]:
    """Return the four sources of `team` names for the country dimension, in priority order.

    Only the first source, the current tournament's teams, provides additional country attributes.
    """
    rank = cast_column(staging.field, "world_rank", "int").alias("world_rank")
    return [
        staging.field.select("team", "confederation", rank),
        staging.train.select("team"),
        staging.matches.selectExpr("team1 AS team"),
        staging.matches.selectExpr("team2 AS team"),
    ]


def get_known_countries(staging: Staging) -> DataFrame:
    """Return the distinct `country_name` values that the country dimension would contain."""
    teams = union_all(source.select("team") for source in get_country_sources(staging))
    return _canonicalize_countries(teams, staging.aliases).distinct()


def get_known_spellings(staging: Staging) -> DataFrame:
    """Map every `spelling` of a known country to its canonical `country_name`."""
    alias_targets = _get_alias_targets(staging.aliases)
    sources = [
        source.selectExpr("team", "true AS seen")
        for source in get_country_sources(staging)
    ]
    names = union_all(
        [*sources, alias_targets.selectExpr("country_name AS team", "false AS seen")]
    )
    return (
        names.dropna()
        .groupBy("team")
        .agg(F.bool_or("seen").alias("seen"))
        .join(alias_targets, "team", "full")
        .withColumn("country_name", F.coalesce("country_name", "team"))
        .withColumn("known", F.bool_or("seen").over(Window.partitionBy("country_name")))
        .where("known")
        .selectExpr("team AS spelling", "country_name")
    )


def confederations(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the `confederation` that the dimension assigns to each participating country."""
    countries = canonicalize(teams, aliases, country_name="team")
    return countries.groupBy("country_name").agg(
        F.min("confederation").alias("confederation")
    )


def build_country_dimension(
    staging: Staging, aliases: DataFrame | None = None
) -> ValidationResult:
    """Build one row per known country, with IDs ordered by source priority and then name.

    Names are canonicalized with `aliases`, which defaults to the staged alias table.
    """
    sources = enumerate(get_country_sources(staging), 1)
    teams = union_all(
        df.withColumn("priority", F.lit(priority)) for priority, df in sources
    )
    members = first_per_key(
        _canonicalize_countries(teams, staging.aliases if aliases is None else aliases),
        ["country_name"],
        ["priority", "confederation", "world_rank"],
    )
    return ValidationResult(
        accepted=number_rows(members, ["priority", "country_name"], "country_id").drop(
            "priority"
        ),
        rejected=validate_rows(
            staging.numbered("stg_field"), {}, required=["team"]
        ).rejected,
    )


def append_new_countries(
    dimension: Table, teams: DataFrame, aliases: DataFrame
) -> None:
    """Append countries in `teams` that aren't in the dimension, leaving existing rows unchanged."""
    existing = dimension.read()
    new_members = build_new_members(
        existing, _canonicalize_countries(teams, aliases), "country_name", "country_id"
    )
    dimension.append(union_all([existing.limit(0), new_members]))


def build_edition_dimension(editions: DataFrame, year: int) -> ValidationResult:
    """Build one row per historical edition year, followed by a row for `year` if it is missing."""
    accepted, rejected = validate_rows(editions, {"year": "int"}, required=["year"])
    history = accepted.select(
        "year",
        F.col("host").alias("host_nation"),
        "champion",
        "runner_up",
        cast_column(accepted, "goals", "int").alias("total_goals"),
        cast_column(accepted, "attendance", "bigint").alias("attendance"),
    )
    upcoming = create_literal_table(
        editions.sparkSession,
        [(year, UPCOMING_HOSTS.get(year))],
        "year int, host_nation string",
    )
    members = union_by_priority([history, upcoming], "year", history.columns[1:])
    numbered = number_rows(members, ["priority", "year"], "edition_id")
    return ValidationResult(numbered.drop("priority"), rejected)


def build_player_dimension(
    players: DataFrame, country_keys: DataFrame
) -> ValidationResult:
    """Build one row per distinct player name, country, position and club.

    Unmatched countries get a null `country_id`. This dimension is as large as a fact table, so each
    member uses its lowest `source_row` as its surrogate key.
    """
    accepted, rejected = validate_rows(players, {}, required=["player"])
    members = (
        lookup(accepted, country_keys, {"team_country": "spelling"})
        .groupBy(F.col("player").alias("player_name"), "country_id", "position", "club")
        .agg(F.min("source_row").alias("player_id"))
    )
    return ValidationResult(members, rejected)


def build_country_key_lookup(countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map every `spelling` of a country in the dimension to its `country_id`."""
    return expand_aliases(countries, "country_name", aliases).select(
        "spelling", "country_id"
    )


def _canonicalize_countries(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve `team` to `country_name`, deduplicating first to avoid a fact-sized join input."""
    distinct_teams = teams.dropna(subset=["team"]).distinct()
    joined = distinct_teams.join(_get_alias_targets(aliases), "team", "left")
    return joined.withColumn("country_name", F.coalesce("country_name", "team")).drop(
        "team"
    )


def _get_alias_targets(aliases: DataFrame) -> DataFrame:
    return drop_identity_aliases(aliases).selectExpr(
        "raw_name AS team", "canonical_name AS country_name"
    )
