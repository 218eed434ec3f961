"""Reports for the team page. `stats` holds team fact rows, each with a known `country_name`.

`countries` is the page's country filter; if it is None, a panel covers all countries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupcast.operators.lookups import lookup
from cupcast.operators.reshape import summarize_columns

COUNT_COLUMNS = ("goals_for", "goals_against", "shots", "yellow_cards", "red_cards")
MEAN_COLUMNS = ("possession_pct", "squad_age_avg")
COMPARISON_METRICS = {
    "goals": "goals_for",
    "possession": "possession_pct",
    "avg_age": "squad_age_avg",
}


def build_team_profile(
    stats: DataFrame, countries: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate totals, mean possession and mean squad age per country."""
    return (
        _filter_countries(stats, countries)
        .groupBy("country_name")
        .agg(
            F.count("*").alias("stat_rows"),
            *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
            *(_mean(column).alias(column) for column in MEAN_COLUMNS),
        )
    )


def build_team_comparison(
    stats: DataFrame, countries: Sequence[str] | None = None
) -> DataFrame:
    """Compare each country's mean goals, possession and squad age with the mean over all teams."""

    def build_mean_exprs(alias: str) -> dict[str, dict[str, Column]]:
        return {
            metric: {alias: _mean(column)}
            for metric, column in COMPARISON_METRICS.items()
        }

    filtered = _filter_countries(stats, countries)
    means = summarize_columns(
        filtered, "metric", build_mean_exprs("value"), by=["country_name"]
    )
    overall_means = summarize_columns(stats, "metric", build_mean_exprs("field_mean"))
    comparison = lookup(means, F.broadcast(overall_means), ["metric"])
    return comparison.withColumn("ratio_to_field", F.try_divide("value", "field_mean"))


def possession_gauge(
    stats: DataFrame, confederations: DataFrame, countries: Sequence[str] | None = None
) -> DataFrame:
    """Compute mean possession for the selected countries, per confederation and overall."""
    per_country = (
        _filter_countries(stats, countries)
        .groupBy("country_name")
        .agg(
            _exact_sum("possession_pct").alias("total"),
            F.count("possession_pct").alias("values"),
        )
    )
    metrics = [
        F.count("*").alias("countries"),
        F.try_divide(F.sum("total").cast("double"), F.sum("values")).alias(
            "possession_pct"
        ),
    ]
    joined = per_country.join(confederations, "country_name", "left")
    subtotals = joined.groupBy(
        F.lit("confederation").alias("scope"), "confederation"
    ).agg(*metrics)
    overall = per_country.agg(F.lit("all").alias("scope"), *metrics)
    return subtotals.unionByName(overall, allowMissingColumns=True)


def _filter_countries(stats: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    return (
        stats
        if countries is None
        else stats.where(F.col("country_name").isin(list(countries)))
    )


def _exact_sum(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(18,2)"))


def _mean(column: str) -> Column:
    """Return the mean as a double, since Spark's decimal average keeps only four extra places."""
    return F.try_divide(_exact_sum(column).cast("double"), F.count(column))
