"""Input DataFrames for the dashboard pages, read from the warehouse or directly from staging.

Both sources return the same rows, so a single page can be previewed without a warehouse refresh.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.forecast.runs import get_country_probabilities, get_latest_runs
from cupcast.operators.lookups import lookup
from cupcast.sources.staging import Staging
from cupcast.tournament import CURRENT_YEAR, STAGES
from cupcast.warehouse import dimensions, views
from cupcast.warehouse.facts import validate_measures
from cupcast.warehouse.schema import (
    DIM_COUNTRY,
    FACT_PLAYER_STATS,
    FACT_TEAM_STATS,
    TableSpec,
)
from cupcast.warehouse.store import Snapshot


class WarehouseInputs:
    def __init__(self, snapshot: Snapshot, year: int = CURRENT_YEAR):
        self.snapshot = snapshot
        self.year = year

    @cached_property
    def chances(self) -> DataFrame:
        predictions_df = views.predictions(self.snapshot).where(
            F.col("year") == self.year
        )
        max_probability_exprs = (
            F.expr(
                f"max(win_probability) FILTER (WHERE predicted_stage = '{stage}') AS {stage}"
            )
            for stage in STAGES.values()
        )
        return predictions_df.groupBy("model_version", "country_name").agg(
            *max_probability_exprs
        )

    @cached_property
    def team_stats(self) -> DataFrame:
        return views.team_stats(self.snapshot).dropna(subset=["country_name"])

    @cached_property
    def player_lines(self) -> DataFrame:
        return views.player_lines(self.snapshot)

    @cached_property
    def confederations(self) -> DataFrame:
        return self.snapshot.read(DIM_COUNTRY).select("country_name", "confederation")


class StagingInputs:
    def __init__(self, staging: Staging, year: int = CURRENT_YEAR):
        self.staging = staging
        self.year = year

    @cached_property
    def chances(self) -> DataFrame:
        latest_runs_df = get_latest_runs(self.staging.scores, self.year)
        probabilities_df = get_country_probabilities(
            latest_runs_df, self.staging.aliases
        )
        known_df = dimensions.get_known_countries(self.staging)
        return probabilities_df.join(known_df, "country_name", "left_semi").select(
            probabilities_df.columns
        )

    @cached_property
    def team_stats(self) -> DataFrame:
        return self._facts(self.staging.teams, FACT_TEAM_STATS)

    @cached_property
    def player_lines(self) -> DataFrame:
        players_df = self.staging.players.where("player IS NOT NULL")
        return self._facts(players_df, FACT_PLAYER_STATS).withColumnRenamed(
            "player", "player_name"
        )

    @cached_property
    def confederations(self) -> DataFrame:
        return dimensions.confederations(self.staging.field, self.staging.aliases)

    def _facts(self, df: DataFrame, fact_spec: TableSpec) -> DataFrame:
        """Validate measures, then resolve country names and drop unknown countries in one join."""
        spellings_df = dimensions.get_known_spellings(self.staging)
        valid_df = validate_measures(df, fact_spec).accepted.drop("country_name")
        return lookup(valid_df, spellings_df, {"team_country": "spelling"}, "inner")
