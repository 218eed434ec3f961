"""Maintain the current title scores for each model version and edition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupcast.forecast.runs import RUN_KEY, SLICE_KEY
from cupcast.functions.casts import PROBABILITY_TYPE, round_probability
from cupcast.operators.lookups import lookup
from cupcast.scratch import materialize
from cupcast.sources.folders import Folder
from cupcast.sources.literals import create_literal_table
from cupcast.sources.tables import PartitionedTable

TITLE_SCORES_SCHEMA = f"""
    model_version string, year bigint, scored_at timestamp_ntz, team string,
    win_probability {PROBABILITY_TYPE}"""


class TitleScores:
    """Title scores from the last applied run of each model version and edition."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.table = PartitionedTable(
            Folder(spark, location), SLICE_KEY, TITLE_SCORES_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def apply_run(self, model_version: str, year: int, scores: DataFrame) -> None:
        """Overwrite the partition for a model version and year. An empty run clears it."""
        schema = "model_version string, year bigint"
        self._replace(
            scores, create_literal_table(self.spark, [(model_version, year)], schema)
        )

    def apply_runs(self, scores: DataFrame) -> None:
        """Apply every run in `scores`, in chronological order per model version and year.

        Partitions are independent, so runs are batched: one scan for the first run of every
        partition, one for the second, and so on.
        """
        run_number = F.row_number().over(
            Window.partitionBy(*SLICE_KEY).orderBy("scored_at")
        )
        runs = materialize(
            scores.select(*RUN_KEY).distinct().withColumn("turn", run_number)
        )
        for batch_index in range(runs.agg(F.max("turn")).first()[0] or 0):
            batch_runs = runs.where(F.col("turn") == batch_index + 1)
            self._replace(lookup(scores, batch_runs, RUN_KEY, "left_semi"))

    def _replace(self, scores: DataFrame, partitions: DataFrame | None = None) -> None:
        probability = round_probability("winner").alias("win_probability")
        self.table.replace(scores.select(*RUN_KEY, "team", probability), partitions)
