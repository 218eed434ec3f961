"""Streaming job that maintains player totals from matchday updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cupcast.operators.lookups import canonicalize
from cupcast.operators.members import max_per_key
from cupcast.sources.batch_tables import BatchTable
from cupcast.sources.folders import Folder
from cupcast.sources.staging import Staging
from cupcast.streaming.sinks import for_each_batch

SCHEMA = """
    player_name string, country_name string, club string, games bigint, goals bigint,
    assists double, pens_made bigint"""

# Totals never decrease, so a player's latest record is the one that sorts highest by these columns.
ORDERING_COLUMNS = ("games", "goals", "assists", "pens_made", "club")


class CurrentPlayersJob:
    """Maintains the latest record for each player, even when updates arrive out of order.

    Each micro-batch writes only the players it contains. Superseded records are filtered out on
    read and removed during compaction.
    """

    def __init__(self, staging: Staging, location: str):
        self.aliases = staging.aliases
        self.players = BatchTable(Folder(staging.spark, location), SCHEMA)

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            updates.dropna(subset=["player", "team_country"]), self._store
        )

    def read(self) -> DataFrame:
        return _get_latest_per_player(self.players.read())

    def _store(self, updates: DataFrame, batch_name: str) -> None:
        players = canonicalize(
            updates, self.aliases, country_name="team_country"
        ).select(
            F.col("player").alias("player_name"),
            "country_name",
            "club",
            "games",
            "goals",
            F.nanvl("assists", F.lit(None)).alias("assists"),
            "pens_made",
        )
        self.players.append(players, batch_name, _get_latest_per_player)


def _get_latest_per_player(rows: DataFrame) -> DataFrame:
    return max_per_key(rows, ["player_name", "country_name"], ORDERING_COLUMNS).select(
        rows.columns
    )
