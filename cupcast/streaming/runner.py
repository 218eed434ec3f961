"""Entry point for running a streaming job by name, as a scheduler would."""

from pyspark.sql import DataFrame, SparkSession

from cupcast.sources.staging import SCHEMAS, Staging
from cupcast.streaming.arrivals import (
    StreamingJob,
    run_available_now,
    read_parquet_stream,
    read_csv_path_stream,
)
from cupcast.streaming.intake import FileIngestionJob
from cupcast.streaming.matches import MatchdayTotalsJob, MatchFactsJob
from cupcast.streaming.players import CurrentPlayersJob
from cupcast.streaming.scores import LatestRunsJob, TeamScoringJob

# Job name -> table whose schema its input Parquet files use. File ingestion reads CSV instead.
JOB_INPUT_TABLES = {
    "file_intake": None,
    "match_facts": "stg_matches",
    "matchday_totals": "stg_matches",
    "current_players": "stg_players",
    "newest_runs": "model_scores",
    "team_scoring": "stg_test",
}


def run_stream(
    spark: SparkSession,
    job_name: str,
    landing_dir: str,
    output_dir: str,
    staging_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Process the files that arrived since the job's last run and return its full output.

    The checkpoint is stored inside `output_dir` so that it always stays with the output.
    """
    input_table = JOB_INPUT_TABLES[job_name]
    job = _create_job(spark, job_name, output_dir, staging_dir, model_dir)
    if input_table is None:
        stream = read_csv_path_stream(spark, landing_dir)
    else:
        stream = read_parquet_stream(spark, landing_dir, SCHEMAS[input_table])
    run_available_now(job.writer(stream), f"{output_dir}/_progress")
    return job.read()


def _create_job(
    spark: SparkSession,
    job_name: str,
    output_dir: str,
    staging_dir: str | None,
    model_dir: str | None,
) -> StreamingJob:
    if job_name == "team_scoring":
        if model_dir is None:
            raise ValueError(f"{job_name} needs the location of a saved model")
        return TeamScoringJob(spark, output_dir, model_dir)
    lookup_jobs = {"match_facts": MatchFactsJob, "current_players": CurrentPlayersJob}
    if job_name in lookup_jobs:
        if staging_dir is None:
            raise ValueError(
                f"{job_name} needs a staging location to take the aliases from"
            )
        return lookup_jobs[job_name](Staging(spark, staging_dir), output_dir)
    standalone_jobs = {
        "file_intake": FileIngestionJob,
        "matchday_totals": MatchdayTotalsJob,
        "newest_runs": LatestRunsJob,
    }
    return standalone_jobs[job_name](spark, output_dir)
