"""Queries that build the full warehouse or individual tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupcast.operators.members import union_all
from cupcast.operators.ordering import nulls_last, number_rows
from cupcast.plans.dashboard import refresh_dashboard
from cupcast.plans.increment import load_increment
from cupcast.plans.publish import publish_latest_runs
from cupcast.plans.refresh import refresh_warehouse
from cupcast.plans.setup import set_up_warehouse
from cupcast.scratch import new_scratch_path
from cupcast.session import run_concurrently
from cupcast.sources.folders import Folder, get_current_version
from cupcast.sources.literals import create_literal_table
from cupcast.sources.staging import ALIASES_TABLE, STAGED_PREFIX, Staging
from cupcast.sources.tables import Table, read_parquet
from cupcast.warehouse import views
from cupcast.warehouse.dimensions import append_new_countries, get_country_sources
from cupcast.warehouse.schema import (
    DIM_COUNTRY,
    DIM_EDITION,
    DIM_PLAYER,
    FACT_MATCHES,
    FACT_PLAYER_STATS,
    FACT_TEAM_STATS,
    FACTS,
    TABLES,
    TableSpec,
)
from cupcast.warehouse.store import Snapshot, Warehouse


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the empty tables and the alias table, then read back their columns and row counts."""
    staging_folder = Folder(spark, new_scratch_path(spark, "staging"))
    aliases_df = Staging(spark, data_dir).aliases
    snapshot = set_up_warehouse(
        spark, staging_folder.path, new_scratch_path(spark, "warehouse"), aliases_df
    )
    table_folders = {spec.name: snapshot.folder / spec.name for spec in TABLES}
    table_folders[ALIASES_TABLE] = get_current_version(staging_folder / ALIASES_TABLE)

    def describe_table(name: str) -> DataFrame:
        df = read_parquet([table_folders[name]])
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(sorted(df.columns))).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    return union_all(run_concurrently(spark, describe_table, table_folders))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all dimensions and facts, and count each table's rows and failed lookups."""
    return _build_snapshot(spark, data_dir, *FACTS).sizes()


def warehouse_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged, then late-arriving rows into an empty warehouse, and count additions per load."""
    location = new_scratch_path(spark, "warehouse")
    return union_all(
        load_increment(spark, data_dir, location, prefix=prefix).select(
            F.lit(load_no).alias("load_no"), "*"
        )
        for load_no, prefix in enumerate((STAGED_PREFIX, "late_"), 1)
    )


def rejected_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and count rejected staged rows by table and reason."""
    return _build_snapshot(spark, data_dir, *FACTS).rejections()


def dim_country_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension: one row per known country, under its canonical name."""
    return _build_snapshot(spark, data_dir, DIM_COUNTRY).read(DIM_COUNTRY)


def dim_edition_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edition dimension: one row per past edition, plus the current one."""
    return _build_snapshot(spark, data_dir, DIM_EDITION).read(DIM_EDITION)


def dim_player_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension and return it with each player's country name."""
    return views.players(_build_snapshot(spark, data_dir, DIM_PLAYER))


def fact_matches_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match facts and resolve their foreign keys to years and countries."""
    return views.matches(_build_snapshot(spark, data_dir, FACT_MATCHES))


def fact_player_stats_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current edition's player facts and resolve their foreign keys to players."""
    return views.player_stats(_build_snapshot(spark, data_dir, FACT_PLAYER_STATS))


def fact_team_stats_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current edition's team facts and resolve their foreign keys to countries."""
    return views.team_stats(_build_snapshot(spark, data_dir, FACT_TEAM_STATS))


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: refresh, interrupt a second refresh, restart and count matches per country."""
    location = new_scratch_path(spark, "warehouse")

    def inject_failure(_: Snapshot) -> None:
        raise InterruptedError("Refresh stopped between dimensions and facts")

    refresh_warehouse(spark, data_dir, location, tables=[FACT_MATCHES])
    with suppress(InterruptedError):
        refresh_warehouse(
            spark,
            data_dir,
            location,
            tables=[FACT_MATCHES],
            before_facts=inject_failure,
        )
    refresh_warehouse(spark, data_dir, location, tables=[FACT_MATCHES])
    return views.country_activity(Warehouse(spark, location).current())


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's latest run for the current edition and return the predictions table."""
    return views.predictions(
        _build_published_snapshot(spark, data_dir, DIM_COUNTRY, DIM_EDITION)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's source tables, then write and list the panels for its three pages."""
    snapshot = _build_published_snapshot(
        spark, data_dir, FACT_PLAYER_STATS, FACT_TEAM_STATS
    )
    return refresh_dashboard(
        spark, snapshot.folder.parent.path, new_scratch_path(spark, "dashboard")
    )


def dim_country_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the country dimension incrementally by source, recording the `batch` that added each row."""
    staging = Staging(spark, data_dir)
    schema = DIM_COUNTRY.schema.add("batch", "integer")
    dimension = Table(Folder(spark, new_scratch_path(spark, DIM_COUNTRY.name)), schema)
    dimension.replace(create_literal_table(spark, [], schema))
    for batch, teams_df in enumerate(get_country_sources(staging), 1):
        append_new_countries(
            dimension, teams_df.withColumn("batch", F.lit(batch)), staging.aliases
        )
    return dimension.read()


def match_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic row numbers to all matches, ordered by column values."""
    columns = ("year", "date", "team1", "team2", "score1", "score2")
    matches_df = Staging(spark, data_dir).matches.select(*columns)
    return number_rows(matches_df, nulls_last(*columns), "match_no").select(
        "match_no", *columns
    )


def _build_snapshot(spark: SparkSession, data_dir: str, *tables: TableSpec) -> Snapshot:
    return refresh_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse"), tables=tables
    )


def _build_published_snapshot(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Snapshot:
    staging = Staging(spark, data_dir)
    snapshot = _build_snapshot(spark, data_dir, *tables)
    publish_latest_runs(snapshot, staging.scores, staging.aliases)
    return snapshot
