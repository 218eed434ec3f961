"""Combine the current edition's players and past editions' top scorers into one table."""

from datetime import datetime

from pyspark.sql import DataFrame

from cupcast.operators.members import union_all
from cupcast.sources.folders import Folder
from cupcast.sources.staging import Staging
from cupcast.sources.tables import Table
from cupcast.warehouse.inserts import create_table, insert_rows
from cupcast.warehouse.schema import SCORER_REGISTER


def build_scorer_register(
    staging: Staging, location: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Write and return the scorer register. Each source supplies only a subset of the columns."""
    folder = Folder(staging.spark, location)
    register = create_table(folder / SCORER_REGISTER.name, SCORER_REGISTER)
    current = staging.players.selectExpr(
        "'current' AS origin",
        "player AS player_name",
        "club",
        "goals",
        "pens_made AS penalties",
    )
    historical = staging.top_scorers.selectExpr(
        "'history' AS origin",
        "player AS player_name",
        "goals",
        "assists",
        "matches_played",
    )
    rejected = [
        insert_rows(register, SCORER_REGISTER, df, loaded_at)
        for df in (current, historical)
    ]
    Table(folder / "rejected").replace(union_all(rejected))
    return register.read()
