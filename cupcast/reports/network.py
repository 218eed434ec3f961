"""Graph analyses with countries as nodes and matches as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.operators.graphs import connected_components, damped_average
from cupcast.operators.lookups import lookup
from cupcast.reports.results import POINTS_EXPR, unpivot_matches
from cupcast.scratch import materialize

OPPONENT_WEIGHT = 0.5


def find_opponent_components(matches_df: DataFrame) -> DataFrame:
    """Return each country's connected component in the match graph and that component's size.

    Each component is labelled with the country name that sorts first.
    """
    edges_df = matches_df.selectExpr("home_country AS a", "away_country AS b")
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "country_name"
    )
    sizes_df = components_df.groupBy("component").agg(
        F.count("*").alias("component_size")
    )
    return lookup(components_df, sizes_df, ["component"])


def compute_strength_ratings(
    completed_matches_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each country's rating as 1 + points per match + half its opponents' mean rating."""
    edges_df = materialize(
        unpivot_matches(completed_matches_df)
        .groupBy(
            F.col("country_name").alias("node"), F.col("opponent").alias("neighbour")
        )
        .agg(F.count("*").alias("weight"), F.expr(f"sum({POINTS_EXPR}) AS points"))
    )
    nodes_df = (
        edges_df.groupBy("node")
        .agg(
            F.sum("weight").alias("played"),
            F.expr("sum(points) / sum(weight) AS points_per_match"),
        )
        .withColumn("base", 1 + F.col("points_per_match"))
    )
    return damped_average(nodes_df, edges_df, OPPONENT_WEIGHT, tolerance).selectExpr(
        "node AS country_name", "played", "points_per_match", "value AS rating"
    )
