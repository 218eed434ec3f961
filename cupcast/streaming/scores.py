"""Streaming jobs that ingest scores from other models or score incoming teams."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cupcast.forecast.models import StageModels
from cupcast.forecast.runs import RUN_KEY, newest_times
from cupcast.functions.casts import PROBABILITY_TYPE, round_probability
from cupcast.operators.lookups import broadcast_if_small, lookup
from cupcast.sources.batch_tables import BatchTable
from cupcast.sources.folders import Folder
from cupcast.streaming.sinks import for_each_batch
from cupcast.tournament import STAGES

TIMES_SCHEMA = "model_version string, year bigint, scored_at timestamp_ntz"
RUNS_SCHEMA = f"""
    {TIMES_SCHEMA}, team string, {", ".join(f"{stage} {PROBABILITY_TYPE}" for stage in STAGES.values())}
"""
TEAM_SCORES_SCHEMA = "row_no bigint, team string, probability double"


class LatestRunsJob:
    """Keeps only the latest run per model version and edition, even when rows arrive out of order.

    A small table tracks the latest run timestamps, so a micro-batch doesn't need to read stored
    scores. Superseded runs are filtered out on read immediately and removed during compaction.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.scores = BatchTable(Folder(spark, location) / "scores", RUNS_SCHEMA)
        self.times = BatchTable(Folder(spark, location) / "times", TIMES_SCHEMA)

    def writer(self, scores: DataFrame) -> DataStreamWriter:
        probabilities = (
            round_probability(target).alias(stage) for target, stage in STAGES.items()
        )
        return for_each_batch(
            scores.select(*RUN_KEY, "team", *probabilities), self._store
        )

    def read(self) -> DataFrame:
        return _make_run_filter(newest_times(self.times.read()))(self.scores.read())

    def _store(self, scores: DataFrame, batch_name: str) -> None:
        """Append the scores, then their run timestamps.

        Readers use the previous timestamps until the new ones are committed, so the scores of the
        previous runs must be retained.
        """
        previous_runs = newest_times(self.times.read())
        latest_runs = newest_times(scores.select(*RUN_KEY).union(previous_runs))
        self.scores.append(
            scores, batch_name, _make_run_filter(latest_runs.union(previous_runs))
        )
        self.times.append(scores.select(*RUN_KEY), batch_name, newest_times)


def _make_run_filter(runs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    return partial(lookup, table=broadcast_if_small(runs), on=RUN_KEY, how="left_semi")


class TeamScoringJob:
    """Scores each incoming team row with a saved model and appends the predicted probability."""

    def __init__(
        self, spark: SparkSession, location: str, model_dir: str, target: str = "winner"
    ):
        self.spark = spark
        self.location = location
        self.models = StageModels.load(spark, model_dir)
        self.target = target
        if target not in self.models.targets:
            raise ValueError(f"The model in {model_dir} doesn't predict {target}")

    def writer(self, teams: DataFrame) -> DataStreamWriter:
        probability = F.col(self.target).alias("probability")
        scores = self.models.score(teams).select("row_no", "team", probability)
        return scores.writeStream.format("parquet").option("path", self.location)

    def read(self) -> DataFrame:
        return self.spark.read.schema(TEAM_SCORES_SCHEMA).parquet(self.location)
