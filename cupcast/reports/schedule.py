"""Reports on upcoming fixtures and groups, based on forecasts and historical results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.functions.casts import parse_date
from cupcast.operators.lookups import canonicalize, lookup


def build_fixture_preview(
    fixtures: DataFrame, forecast: DataFrame, head_to_head: DataFrame
) -> DataFrame:
    """Join fixtures to title probabilities from a single model run and to head-to-head records."""
    previews = fixtures.withColumns(
        {
            "match_date": parse_date(F.col("date")),
            "country_a": F.least("home_country", "away_country"),
            "country_b": F.greatest("home_country", "away_country"),
        }
    )
    for side in ("home", "away"):
        title_probabilities = forecast.selectExpr(
            "country_name", f"champion AS {side}_probability"
        )
        previews = lookup(
            previews, title_probabilities, {f"{side}_country": "country_name"}
        )
    return lookup(previews, head_to_head, ["country_a", "country_b"]).selectExpr(
        "stage",
        "match_date",
        "home_country",
        "away_country",
        "home_probability",
        "away_probability",
        "coalesce(played, 0) AS meetings",
        "coalesce(IF(home_country = country_a, wins_a, wins_b), 0) AS home_wins",
        "coalesce(IF(home_country = country_a, wins_b, wins_a), 0) AS away_wins",
    )


def build_group_outlook(
    teams: DataFrame, run_scores: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each group's expected quarter-finalist count and favourite for a single model run."""
    members = (
        canonicalize(teams, aliases, country_name="team")
        .select("group_name", "country_name")
        .dropna()
        .distinct()
    )
    probabilities = (
        canonicalize(run_scores, aliases, country_name="team")
        .groupBy("country_name")
        .agg(F.max("quarter_finalist").alias("chance"))
    )
    sort_key = F.when(F.isnotnull("chance"), F.struct(-F.col("chance"), "country_name"))
    return (
        lookup(members, probabilities, ["country_name"])
        .groupBy("group_name")
        .agg(
            F.count("*").alias("members"),
            F.count("chance").alias("scored_members"),
            F.zeroifnull(F.sum("chance")).alias("expected_quarterfinalists"),
            F.min_by("country_name", sort_key).alias("favourite"),
            F.max("chance").alias("favourite_chance"),
        )
    )
