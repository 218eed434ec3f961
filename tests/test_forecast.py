"""Test the model queries on data with edge-case values, where team success correlates with rank."""

import math
import re

import pandas as pd
import pytest

from cupcast.forecast.features import FeatureLayout
from cupcast.sources.staging import Staging
from cupcast.tournament import STAGES
from tests import datasets

FEATURES = datasets.get_arrow_schema("stg_train").names[4:21]
RANK_COLUMN = "rank_pre_tournament"


@pytest.fixture
def staging(spark, awkward_dir):
    return Staging(spark, awkward_dir)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    differences = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels != 1].to_numpy()
    )
    return (differences > 0).mean() + (differences == 0).mean() / 2


def with_rank(predictions, teams) -> pd.DataFrame:
    joined_pdf = predictions.join(
        teams.select("row_no", RANK_COLUMN), "row_no"
    ).toPandas()
    assert joined_pdf.row_no.is_unique
    return joined_pdf


def rank_correlation(predictions: pd.DataFrame, column: str) -> float:
    return predictions[[column, RANK_COLUMN]].dropna().rank().corr().iloc[0, 1]


def to_finite_float(value) -> float | None:
    if isinstance(value, str):
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip()
        )
        value = float(value) if is_number else None
    return float(value) if value is not None and math.isfinite(value) else None


def test_missing_feature_column_defaults_to_zero(table):
    train_df = table("continent string, a int, b int", [("X", None, 2)])
    test_df = table("continent string, c int, a int", [("Y", 3, 1)])
    layout = FeatureLayout.of(train_df, test_df)
    vectors = [df.select(layout.vector(df)).first()[0] for df in (train_df, test_df)]
    assert vectors == [[None, 2, 0, 1, 0], [1, 0, 3, 0, 1]]
