"""Column profiling to detect inputs that are empty, constant or on a different scale."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from cupcast.forecast.features import get_numeric_features
from cupcast.functions.casts import to_finite_number, quoted
from cupcast.operators.members import union_all
from cupcast.operators.reshape import summarize_columns
from cupcast.sources.literals import create_literal_table

DECILES = tuple(range(10, 100, 10))

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the missing count, exact distinct count, min, max and mean of each numeric column.

    Non-finite values are treated as missing.
    """
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    integral_columns = [
        field.name for field in fields if isinstance(field.dataType, IntegralType)
    ]
    fractional_columns = [
        field.name for field in fields if field.name not in integral_columns
    ]
    # Profile integers separately: distinct large integers can become equal when cast to double.
    columns_by_type = {"bigint": integral_columns, "double": fractional_columns}
    return union_all(
        _profile_columns(df, names, sql_type)
        for sql_type, names in columns_by_type.items()
        if names
    )


def profile_features_by_edition(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Compute missing and zero counts, mean and stddev per `frame`, `version` and numeric feature."""
    features = get_numeric_features(*dfs_by_name.values())
    features_df = union_all(
        df.select(
            F.lit(name).alias("frame"),
            "version",
            *_finite_feature_columns(df, features),
        )
        for name, df in dfs_by_name.items()
    )
    exploded_features = F.posexplode(F.array(*map(quoted, features))).alias(
        "feature", "value"
    )
    return (
        features_df.select("frame", "version", exploded_features)
        .groupBy("frame", "version", "feature")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(value IS NULL) AS missing_values"),
            F.expr("count_if(value = 0) AS zero_values"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("stddev_value"),
        )
        .withColumn("feature", F.get(F.lit(features), "feature"))
    )


def estimate_feature_quantiles(
    df: DataFrame, percentiles: Sequence[int] = DECILES
) -> DataFrame:
    """Estimate each numeric feature's percentiles in a single scan using fixed-size sketches."""
    features = get_numeric_features(df)
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    aggregates = {
        feature: {
            "value_count": F.count(quoted(feature)),
            "estimates": F.percentile_approx(
                quoted(feature), probabilities, QUANTILE_ACCURACY
            ),
        }
        for feature in features
    }
    return (
        summarize_columns(
            df.select(_finite_feature_columns(df, features)), "feature", aggregates
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("position", "percentile")
        )
        .selectExpr(
            "feature", "percentile", "value_count", "estimates[position] AS estimate"
        )
    )


def _finite_feature_columns(df: DataFrame, features: Sequence[str]) -> list[Column]:
    return [to_finite_number(df, name).alias(name) for name in features]


def _profile_columns(df: DataFrame, columns: Sequence[str], sql_type: str) -> DataFrame:
    cast_exprs = ", ".join(
        f"CAST({quoted(column)} AS {sql_type})" for column in columns
    )
    is_finite = F.abs(F.col("cell").cast("double")) < float("inf")
    stats_df = (
        df.selectExpr(f"posexplode(array({cast_exprs})) AS (position, cell)")
        .groupBy("position", F.when(is_finite, F.col("cell")).alias("value"))
        .count()
        .groupBy("position")
        .agg(
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS missing_values"),
            F.count("value").alias("distinct_values"),
            F.min("value").cast("double").alias("min_value"),
            F.max("value").cast("double").alias("max_value"),
            F.expr(
                "sum(double(value) * count) / sum(nvl2(value, count, NULL)) AS mean_value"
            ),
        )
    )
    column_names_df = create_literal_table(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    profile_df = column_names_df.join(stats_df, "position", "left").drop("position")
    return profile_df.fillna(0, ["missing_values", "distinct_values"])
