"""Row-level validation that splits input into accepted and rejected rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.functions.casts import cast_column, is_missing


class ValidationResult(NamedTuple):
    """Accepted rows ready to load, and rejected rows with their original values and a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(
    df: DataFrame, types: Mapping[str, str], required: Sequence[str] = ()
) -> ValidationResult:
    """Cast columns to `types`, rejecting rows that lack a `required` value or fail a cast.

    Missing optional values are accepted as null. `reason` reports a row's first failed check.
    """
    typed_columns = {
        name: cast_column(df, name, sql_type) for name, sql_type in types.items()
    }
    errors = [F.when(is_missing(df, name), f"{name} is missing") for name in required]
    errors += [
        F.when(
            value.isNull() & ~is_missing(df, name), f"{name} is no valid {types[name]}"
        )
        for name, value in typed_columns.items()
    ]
    flagged = df.withColumn("reason", F.coalesce(*errors, F.lit(None).cast("string")))
    return ValidationResult(
        accepted=flagged.where("reason IS NULL")
        .drop("reason")
        .withColumns(typed_columns),
        rejected=flagged.where("reason IS NOT NULL"),
    )
