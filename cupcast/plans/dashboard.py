"""Dashboard job: build the tables for all three pages from a single warehouse snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupcast.reports import players, predictions, teams
from cupcast.reports.inputs import WarehouseInputs
from cupcast.scratch import materialize
from cupcast.session import run_concurrently
from cupcast.sources.folders import Folder, get_current_version, next_version
from cupcast.sources.literals import create_literal_table
from cupcast.sources.tables import read_parquet
from cupcast.tournament import CURRENT_YEAR
from cupcast.warehouse.store import Warehouse

REPORT_SCHEMA = "page string, panel string, row_count bigint, warehouse_version string"


def refresh_dashboard(
    spark: SparkSession,
    warehouse_dir: str,
    dashboard_dir: str,
    year: int = CURRENT_YEAR,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Write all panels, publish them atomically and return their row counts.

    `countries` optionally filters the teams page.
    """
    snapshot = Warehouse(spark, warehouse_dir).current()
    inputs = WarehouseInputs(snapshot, year)
    probabilities, team_stats, player_stats = run_concurrently(
        spark, materialize, [inputs.chances, inputs.team_stats, inputs.player_lines]
    )
    confederations = inputs.confederations
    panels = [
        (
            "predictions",
            "championship_ranking",
            predictions.championship_ranking(probabilities),
        ),
        (
            "predictions",
            "predicted_champion",
            predictions.predicted_champion(probabilities),
        ),
        ("predictions", "top_contenders", predictions.top_contenders(probabilities)),
        ("teams", "team_profile", teams.build_team_profile(team_stats, countries)),
        (
            "teams",
            "team_comparison",
            teams.build_team_comparison(team_stats, countries),
        ),
        (
            "teams",
            "possession_gauge",
            teams.possession_gauge(team_stats, confederations, countries),
        ),
        ("players", "top_scorers", players.top_scorers(player_stats)),
        ("players", "assist_leaders", players.get_assist_leaders(player_stats)),
        ("players", "squad_leaders", players.get_squad_leaders(player_stats)),
    ]
    with next_version(Folder(spark, dashboard_dir)) as version:

        def write_panel(entry: tuple[str, str, DataFrame]) -> tuple:
            page, panel, df = entry
            df.write.parquet((version / panel).path)
            written_df = read_parquet([version / panel], df.schema)
            return page, panel, written_df.count(), snapshot.folder.name

        report = run_concurrently(spark, write_panel, panels)
    return create_literal_table(spark, report, REPORT_SCHEMA)


def read_panel(spark: SparkSession, dashboard_dir: str, panel: str) -> DataFrame:
    """Read a panel from the latest completed refresh."""
    return read_parquet([get_current_version(Folder(spark, dashboard_dir)) / panel])
