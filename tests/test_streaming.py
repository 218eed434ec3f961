"""Streaming job tests: a crash between writing a batch and checkpointing must not duplicate it."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from cupcast.scratch import materialize
from cupcast.sources import batch_tables
from cupcast.sources.batch_tables import BatchTable
from cupcast.sources.staging import ALIASES_TABLE, Staging
from cupcast.streaming.arrivals import (
    backfill,
    run_available_now,
    read_parquet_stream,
    read_csv_path_stream,
)
from cupcast.streaming.intake import FileIngestionJob
from cupcast.streaming.matches import MatchdayTotalsJob, MatchFactsJob
from cupcast.streaming.players import CurrentPlayersJob
from cupcast.streaming.scores import LatestRunsJob
from tests.comparison import assert_same_table, get_expected_rows, collect_sorted_rows


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Run a job over three micro-batches, crashing after the second is written to force a replay."""
    monkeypatch.setattr(batch_tables, "PARTS_PER_MERGE", 2)
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "progress")

    def inject_failure_after(write):
        def write_and_fail(*args):
            write(*args)
            raise ConnectionError("lost after the write")

        return write_and_fail

    def run(job, df):
        def run_stream():
            run_available_now(
                job.writer(read_parquet_stream(spark, landing_dir, df.schema, 1)),
                checkpoint_dir,
            )

        first_batch, *remaining_batches = (
            df.where(f"_metadata.row_index % 3 = {n}") for n in range(3)
        )
        first_batch.write.parquet(landing_dir)
        run_stream()
        assert not job.read().isEmpty()
        for batch in remaining_batches:
            batch.write.mode("append").parquet(landing_dir)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "append", inject_failure_after(BatchTable.append))
            run_stream()
        run_stream()
        return job.read().toArrow()

    return run


@pytest.fixture
def staging(spark, awkward_dir):
    return Staging(spark, awkward_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_match_facts(run_with_a_crash, staging, output, awkward_dir):
    job = MatchFactsJob(staging, output)
    facts = run_with_a_crash(job, staging.matches)
    assert_same_table(facts, get_expected_rows("stream_match_facts", awkward_dir))
    rejected_count = job.rejected.read().where("reason IS NOT NULL").count()
    assert facts.num_rows + rejected_count == staging.matches.count()


def test_matchday_totals(run_with_a_crash, spark, staging, output, awkward_dir):
    totals = run_with_a_crash(MatchdayTotalsJob(spark, output), staging.matches)
    assert_same_table(totals, get_expected_rows("stream_matchday_totals", awkward_dir))


def test_current_players(run_with_a_crash, staging, output, awkward_dir):
    players = run_with_a_crash(CurrentPlayersJob(staging, output), staging.players)
    assert_same_table(players, get_expected_rows("stream_player_upsert", awkward_dir))


def test_latest_runs(run_with_a_crash, spark, staging, output, awkward_dir):
    runs = run_with_a_crash(LatestRunsJob(spark, output), staging.scores)
    assert_same_table(runs, get_expected_rows("stream_prediction_slices", awkward_dir))


@pytest.mark.parametrize("microseconds", [(0, 417), (417, 0)])
def test_latest_run_is_kept_regardless_of_arrival_order(
    spark, staging, output, awkward_dir, microseconds
):
    job = LatestRunsJob(spark, output)
    for microsecond in microseconds:
        backfill(
            job,
            staging.scores.where(f"date_part('s', scored_at) * 1e6 = {microsecond}"),
            1,
        )
    assert_same_table(
        job.read().toArrow(), get_expected_rows("stream_prediction_slices", awkward_dir)
    )


def test_player_upsert_writes_only_updated_rows(spark, staging, output):
    def make_players(count: int, games: int):
        return materialize(
            spark.range(count).selectExpr(
                *(
                    "string(id) AS player",
                    "string(id % 50) AS team_country",
                    "'FC' AS club",
                ),
                *(
                    f"{games}L AS games",
                    "id AS goals",
                    "0D AS assists",
                    "0L AS pens_made",
                ),
            )
        )

    job = CurrentPlayersJob(staging, output)
    backfill(job, make_players(10_000, games=1), deliveries=1)
    current_df = backfill(job, make_players(30, games=2), deliveries=1)
    assert collect_sorted_rows(current_df.groupBy("games").count()) == [
        (1, 9970),
        (2, 30),
    ]
    assert spark.read.parquet(f"{output}/batch-*").count() == 10_030


def test_score_batch_does_not_read_existing_scores(spark, staging, output):
    job = LatestRunsJob(spark, output)
    backfill(job, staging.scores, deliveries=1)
    for file in Path(output).glob("scores/batch-*/*.parquet"):
        file.write_text("made unreadable for the test")
    backfill(job, staging.scores, deliveries=1)
    assert job.scores.manifest().number == 2


def test_job_with_new_checkpoint_appends_to_existing_output(staging, output):
    job = MatchFactsJob(staging, output)
    initial_count = backfill(job, staging.matches, deliveries=1).count()
    assert backfill(job, staging.matches, deliveries=1).count() == 2 * initial_count


def test_landing_files_are_staged_exactly_once(spark, output, tmp_path):
    job = FileIngestionJob(spark, output)
    landing_dir = tmp_path / "landing, 100% ä"
    landing_dir.mkdir()
    file_encodings = {
        "entrants_1": "utf-8",
        "referees": "utf-8",
        "entrants_[2]": "latin-1",
    }
    for name, encoding in file_encodings.items():
        (landing_dir / f"{name}.csv").write_text("team,world_rank\nÉmor,3\n", encoding)
        path_stream = read_csv_path_stream(
            spark, str(landing_dir), {"field": "entrants"}
        )
        run_available_now(job.writer(path_stream), str(tmp_path / "progress"))
    assert collect_sorted_rows(Staging(spark, output).field) == [("Émor", 3)] * 2
    assert collect_sorted_rows(job.read().drop("file_id")) == [
        ("field", "loaded", "latin-1", 1),
        ("field", "loaded", "utf-8", 1),
        (None, "ignored", None, 0),
    ]
