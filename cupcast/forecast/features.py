"""Team features for the classifiers: numeric columns and a one-hot encoded continent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupcast.forecast.params import MAX_CATEGORIES
from cupcast.functions.casts import to_finite_number, truncate_to_integer
from cupcast.operators.members import union_all
from cupcast.operators.ordering import number_rows
from cupcast.tournament import TARGETS

CATEGORY_COLUMN = "continent"
ONE_HOT_PREFIX = "cont_"

# Every other column of the training and scoring tables is a numeric feature.
EXCLUDED_COLUMNS = frozenset({"row_no", "version", "team", CATEGORY_COLUMN, *TARGETS})


def get_numeric_features(*dfs: DataFrame) -> list[str]:
    """Return the numeric feature columns found in any of the DataFrames, in schema order."""
    columns = dict.fromkeys(column for df in dfs for column in df.columns)
    return [column for column in columns if column not in EXCLUDED_COLUMNS]


def binary_label(target: str) -> Column:
    """Return 1 if the team is known to have reached the target stage, otherwise 0."""
    return truncate_to_integer(F.col(target)).eqNullSafe(1).cast("int")


@dataclass(frozen=True)
class FeatureLayout:
    """Maps each position in a feature vector to a numeric column or a category."""

    numeric: list[str]
    categories: list[str]

    @classmethod
    def of(cls, *dfs: DataFrame, max_categories: int = MAX_CATEGORIES) -> FeatureLayout:
        """Build a layout covering the columns and categories of all the DataFrames."""
        categories_df = (
            union_all(df.select(CATEGORY_COLUMN) for df in dfs).dropna().distinct()
        )
        categories = sorted(
            value for (value,) in categories_df.take(max_categories + 1)
        )
        if len(categories) > max_categories:
            raise ValueError(
                f"Column {CATEGORY_COLUMN} has more than {max_categories} different values"
            )
        return cls(get_numeric_features(*dfs), categories)

    @property
    def origins(self) -> list[str]:
        """The source column for each vector position."""
        return self.numeric + [CATEGORY_COLUMN] * len(self.categories)

    def vector(self, df: DataFrame) -> Column:
        """Build the feature array, with null for missing, non-numeric or non-finite values.

        Columns absent from `df` default to 0. A null or unseen category is encoded as all zeros.
        """
        columns = set(df.columns)
        numeric_cols = [
            to_finite_number(df, c) if c in columns else F.lit(0.0)
            for c in self.numeric
        ]
        one_hot_cols = [
            F.col(CATEGORY_COLUMN).eqNullSafe(c).cast("double") for c in self.categories
        ]
        return F.array(*numeric_cols, *one_hot_cols)


def build_feature_matrices(train: DataFrame, test: DataFrame) -> DataFrame:
    """Build `features` for both tables using a shared layout, plus `labels` for training rows."""
    layout = FeatureLayout.of(train, test)
    labels = F.array(
        *(F.coalesce(truncate_to_integer(F.col(t)), F.lit(0)) for t in TARGETS)
    )

    def build_matrix(split_name: str, df: DataFrame, *extra_cols: Column) -> DataFrame:
        features = layout.vector(df).alias("features")
        return df.select(
            F.lit(split_name).alias("frame"), "row_no", features, *extra_cols
        )

    return union_all(
        [
            build_matrix("train", train, labels.alias("labels")),
            build_matrix("test", test),
        ]
    )


def build_category_vocabulary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return each one-hot indicator with its position and its train and test row counts."""
    categories_df = train.selectExpr(CATEGORY_COLUMN, "true AS trains").union(
        test.selectExpr(CATEGORY_COLUMN, "false")
    )
    counts_df = (
        categories_df.dropna()
        .groupBy(CATEGORY_COLUMN)
        .agg(
            F.expr("count_if(trains) AS train_rows"),
            F.expr("count_if(NOT trains) AS test_rows"),
        )
    )
    return number_rows(counts_df, [CATEGORY_COLUMN], "position").select(
        F.concat(F.lit(ONE_HOT_PREFIX), CATEGORY_COLUMN).alias("indicator"),
        F.col("position").cast("int").alias("indicator_position"),
        "train_rows",
        "test_rows",
    )
