"""Integrity constraint checks, implemented as queries because Parquet enforces no constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.operators.reshape import summarize_columns


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total `row_count` and the number of `null_rows` for each `column_name`."""
    counts = {
        column: {"row_count": F.count("*"), "null_rows": F.count_if(F.isnull(column))}
        for column in columns
    }
    return summarize_columns(df, "column_name", counts)


def find_duplicate_keys(
    df: DataFrame, key: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate non-null keys with their `row_count` and number of attribute `variants`."""
    variants = df.dropna(subset=[key]).groupBy(key, *attributes).count()
    return (
        variants.groupBy(key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .where("row_count > 1")
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign key values missing from `parent_df`, with their `row_count`."""
    key_counts = (
        df.dropna(subset=[foreign_key])
        .groupBy(foreign_key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(
        parent_df.select(F.col(parent_key).alias(foreign_key)), foreign_key, "left_anti"
    )
