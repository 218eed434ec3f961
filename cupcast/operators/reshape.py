"""Unpivot operators that support multiple value columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cases = Mapping[str, Mapping[str, Column]]


def unpivot_cases(label_column: str, cases: Cases) -> Column:
    """Generate one row per case, with its name in `label_column` and one column per value."""
    return F.inline(_to_struct_array(label_column, cases))


def summarize_columns(
    df: DataFrame, label_column: str, aggregates: Cases, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate multiple columns in a single scan, returning one row per column and `by` group."""
    aggregated = df.groupBy(*by).agg(
        _to_struct_array(label_column, aggregates).alias("_cases")
    )
    return aggregated.select(*by, F.inline("_cases"))


def _to_struct_array(label_column: str, cases: Cases) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(case).alias(label_column),
                *(v.alias(name) for name, v in values.items())
            )
            for case, values in cases.items()
        )
    )
