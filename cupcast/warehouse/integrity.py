"""Validation of the not-null, unique and foreign key constraints in a table specification."""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupcast.operators.members import union_all
from cupcast.warehouse.schema import TEXT, Field, TableSpec

ParentTables = Mapping[TableSpec, DataFrame]


class IntegrityError(Exception):
    """Raised when rows violate a table constraint."""


def find_violations(spec: TableSpec, df: DataFrame, parents: ParentTables) -> DataFrame:
    """Return one row per violated `rule`, with the number of violating rows in `row_count`.

    All constraints share a single scan and aggregation, which counts each checked value and
    matches it to its parent key, if any.
    """
    constrained = {
        name: f for name, f in spec.fields.items() if f.required or f.unique or f.parent
    }
    has_text_key = any(
        field.unique and field.data_type == TEXT for field in constrained.values()
    )
    common_type = "string" if has_text_key else "bigint"

    def to_comparable(name: str, field: Field) -> Column:
        value = (
            F.col(name)
            if field.unique or field.parent
            else F.when(F.isnotnull(name), 0)
        )
        return value.cast(common_type)

    values = F.posexplode(F.array(*starmap(to_comparable, constrained.items()))).alias(
        "column", "value"
    )
    dfs = [df.select(values, F.lit(1).alias("use"))]
    rules = []
    for index, (name, field) in enumerate(constrained.items()):
        is_column = F.col("column") == index
        is_null = F.isnull("value")
        if field.required:
            rules.append(F.when(is_column & is_null, f"{name} is null"))
        if field.unique:
            rules.append(
                F.when(
                    is_column & ~is_null & (F.col("uses") > 1), f"{name} is repeated"
                )
            )
        if parent := field.parent:
            parent_key = F.col(parent.primary_key).cast(common_type).alias("value")
            dfs.append(parents[parent].select(F.lit(index).alias("column"), parent_key))
            is_orphan = is_column & ~is_null & ~F.col("known")
            rules.append(F.when(is_orphan, f"{name} is not in {parent.name}"))
    grouped = union_all(dfs).groupBy("column", "value")
    return (
        grouped.agg(
            F.count("use").alias("uses"), F.expr("bool_or(use IS NULL) AS known")
        )
        .groupBy(F.coalesce(*rules).alias("rule"))
        .agg(F.sum("uses").alias("row_count"))
        .where("rule IS NOT NULL AND row_count > 0")
    )


def has_valid_integer_keys(
    spec: TableSpec, df: DataFrame, parents: ParentTables
) -> bool:
    """Return whether all of the table's keys are integers and `df` satisfies every constraint.

    Like `find_violations`, this check is exact, but it doesn't count violations. Keys are packed
    into 64-bit bitmaps, so consecutive surrogate keys shuffle one row instead of 64.
    """
    keys = {
        name: field
        for name, field in spec.fields.items()
        if field.unique or field.parent
    }
    if any(field.data_type == TEXT for field in keys.values()):
        return False
    null_check = " OR ".join(
        f"{name} IS NULL" for name, field in spec.fields.items() if field.required
    )
    values = F.posexplode(F.array(*(F.col(name).cast("bigint") for name in keys)))
    row_flags = (F.lit(True).alias("use"), F.expr(null_check or "false").alias("gap"))
    dfs = [df.select(values.alias("column", "value"), *row_flags)]
    violation_conditions = ["gap"]
    for index, field in enumerate(keys.values()):
        if field.unique:
            violation_conditions.append(f"column = {index} AND uses > bit_count(used)")
        if parent := field.parent:
            parent_key = F.col(parent.primary_key).cast("bigint").alias("value")
            dfs.append(parents[parent].select(F.lit(index).alias("column"), parent_key))
            violation_conditions.append(f"column = {index} AND (used & ~known) != 0")
    bitmask = "shiftleft(1L, int(value & 63))"
    buckets = union_all(dfs).groupBy("column", F.shiftright("value", 6))
    bitmaps = buckets.agg(
        F.count("use").alias("uses"),
        F.bool_or("gap").alias("gap"),
        F.expr(f"bit_or(IF(use, {bitmask}, NULL)) AS used"),
        F.expr(f"bit_or(IF(use, 0L, {bitmask})) AS known"),
    )
    return bitmaps.where(" OR ".join(violation_conditions)).count() == 0


def enforce_constraints(spec: TableSpec, df: DataFrame, parents: ParentTables) -> None:
    """Raise `IntegrityError` if `df` violates a not-null, unique or foreign key constraint."""
    if has_valid_integer_keys(spec, df, parents):
        return
    if violations := sorted(find_violations(spec, df, parents).collect()):
        details = "; ".join(f"{rule} in {count} rows" for rule, count in violations)
        raise IntegrityError(f"{spec.name}: {details}")
