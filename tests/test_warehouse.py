from datetime import date, datetime

import pytest
from cupcast.queries import warehouse as queries
from cupcast.sources.folders import Folder
from cupcast.sources.staging import ALIASES_TABLE, SCHEMAS
from cupcast.sources.tables import Table
from cupcast.warehouse.dimensions import append_new_countries
from cupcast.warehouse.integrity import IntegrityError
from cupcast.warehouse.schema import (
    DIM_COUNTRY,
    DIM_EDITION,
    DIM_PLAYER,
    TABLES,
)
from cupcast.warehouse.store import Warehouse
from tests import datasets
from tests.comparison import collect_sorted_rows

LOADED_AT = datetime(2026, 6, 30, 23, 59)
KEY_DIMENSIONS = [DIM_COUNTRY, DIM_EDITION]


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def scores(table):
    """Build a DataFrame from (version, team, score) tuples, using the same score for all stages."""
    schema = """model_version string, team string, winner double, finalist double,
        semi_finalist double, quarter_finalist double"""
    return lambda *rows: table(
        schema, [(version, team, *[p] * 4) for version, team, p in rows]
    )


def test_warehouse_setup_reports_columns_and_row_counts(spark, awkward_dir):
    expected = [(spec.name, ",".join(sorted(spec.fields)), 0) for spec in TABLES]
    expected.append((ALIASES_TABLE, "canonical_name,raw_name", len(datasets.ALIASES)))
    assert collect_sorted_rows(queries.warehouse_setup(spark, awkward_dir)) == sorted(
        expected
    )


def test_existing_edition_is_not_duplicated(spark, staged):
    editions_df = queries.dim_edition_build(
        spark, staged(stg_editions=[{"year": 2026, "goals": 9}])
    )
    assert collect_sorted_rows(editions_df, "year", "host_nation", "total_goals") == [
        (2026, None, 9)
    ]


def test_snapshot_with_integrity_violation_is_not_published(spark, table, location):
    warehouse = Warehouse(spark, location)
    players_df = table(
        "player_id int, player_name string, country_id int", [(1, "Ann Oak", 9)]
    )
    with pytest.raises(IntegrityError, match="country_id is not in dim_country"):
        with warehouse.rebuild() as snapshot:
            snapshot.write(DIM_PLAYER, players_df)
    assert not warehouse.exists()


def test_rejected_row_summary(spark, staged):
    data_dir = staged(
        stg_field=[{"team": "A"}, {"team": None}],
        stg_editions=[{"year": None}, {"year": 2**40}],
        stg_matches=[
            {"date": None},
            {"date": "June"},
            {"score2": 2**31},
            {"date": "June"},
        ],
        stg_players=[{"player": None, "games": 2**31}],
        stg_teams=[{"avg_age": datasets.NAN}, {"possession": 5290.0}],
    )
    assert collect_sorted_rows(queries.rejected_row_summary(spark, data_dir)) == [
        ("dim_country", "team is missing", 1, 2),
        ("dim_player", "player is missing", 1, 1),
        ("dim_tournament_edition", "year is missing", 1, 1),
        ("dim_tournament_edition", "year is no valid int", 1, 2),
        ("fact_matches", "date is no valid date", 2, 2),
        ("fact_matches", "score2 is no valid int", 1, 3),
        ("fact_player_stats", "games is no valid int", 1, 1),
        ("fact_team_stats", "possession is no valid decimal(5,2)", 1, 2),
    ]


def test_append_new_countries_is_idempotent(spark, table, location):
    dimension = Table(Folder(spark, location), DIM_COUNTRY.schema)
    dimension.replace(table(DIM_COUNTRY.schema, [(7, "B", "North", 1)]))
    teams_df = table(
        "team string, confederation string", [("Bee", "South"), ("A", "South")]
    )
    for _ in range(2):
        append_new_countries(
            dimension, teams_df, table(SCHEMAS[ALIASES_TABLE], [("Bee", "B")])
        )
        assert collect_sorted_rows(dimension.read()) == [
            (7, "B", "North", 1),
            (8, "A", "South", None),
        ]
