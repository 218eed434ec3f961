"""Union and deduplication by key, using partial aggregation before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.operators.lookups import lookup
from cupcast.operators.ordering import number_rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `order_by` columns of the first row per key, sorted ascending with nulls last."""
    sort_fields = [
        field for c in order_by for field in (F.isnull(c).alias(f"_no_{c}"), c)
    ]
    first_rows = df.groupBy(*keys).agg(F.min(F.struct(*sort_fields)).alias("_first"))
    return first_rows.select(*keys, *(f"_first.{column}" for column in order_by))


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `order_by` columns of the maximum row per key, with nulls sorting lowest."""
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("_greatest"))
    return max_rows.select(*keys, "_greatest.*")


def union_by_priority(
    sources: Sequence[DataFrame], key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key from the first source that has it, whose 1-based index is `priority`."""
    tagged = (
        source.withColumn("priority", F.lit(n)) for n, source in enumerate(sources, 1)
    )
    return first_per_key(union_all(tagged), [key], ["priority", *attributes])


def next_surrogate_key(existing: DataFrame, id_column: str) -> int:
    """Return the highest existing surrogate key plus one, or 1 if there is none."""
    return (existing.agg(F.max(id_column)).first()[0] or 0) + 1


def build_new_members(
    existing: DataFrame, incoming: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Return one row per new non-null key, with surrogate keys continuing from the existing ones."""
    new_rows = lookup(
        incoming.dropna(subset=[key]), existing.select(key), [key], "left_anti"
    )
    attributes = [column for column in incoming.columns if column != key]
    members = (
        first_per_key(new_rows, [key], attributes)
        if attributes
        else new_rows.distinct()
    )
    return number_rows(
        members, [key], id_column, next_surrogate_key(existing, id_column)
    )
