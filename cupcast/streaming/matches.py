"""Streaming jobs for match results."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cupcast.functions.casts import cast_column, parse_date
from cupcast.operators.lookups import broadcast_if_small, lookup
from cupcast.reports.results import with_countries
from cupcast.sources.batch_tables import BatchTable
from cupcast.sources.folders import Folder
from cupcast.sources.literals import create_literal_table
from cupcast.sources.staging import SCHEMAS, Staging
from cupcast.streaming.sinks import append_once, for_each_batch
from cupcast.tournament import CURRENT_YEAR
from cupcast.warehouse.facts import validate_measures
from cupcast.warehouse.schema import FACT_MATCHES

FACTS_SCHEMA = """
    year int, home_country string, away_country string, home_score int, away_score int,
    stage string, match_date date"""
TOTALS_SCHEMA = (
    "match_date date, matches bigint, goals bigint, draws bigint, widest_margin bigint"
)


class MatchFactsJob:
    """Appends valid results as facts, including late arrivals, and quarantines invalid rows.

    Facts use names and years instead of surrogate keys, so they stay valid across warehouse
    refreshes.
    """

    def __init__(self, staging: Staging, location: str, year: int = CURRENT_YEAR):
        folder = Folder(staging.spark, location)
        self.facts = BatchTable(folder / "facts", FACTS_SCHEMA)
        self.rejected = BatchTable(
            folder / "rejected", f"{SCHEMAS['stg_matches']}, reason string"
        )
        self.aliases = staging.aliases
        years = create_literal_table(staging.spark, [(year,)], "edition int").union(
            staging.editions.select(cast_column(staging.editions, "year", "int"))
        )
        self.editions = broadcast_if_small(
            years.distinct().selectExpr("*", "edition AS year")
        )

    def writer(self, matches: DataFrame) -> DataStreamWriter:
        return for_each_batch(matches, self._store)

    def read(self) -> DataFrame:
        return self.facts.read()

    def _store(self, matches: DataFrame, batch_name: str) -> None:
        accepted, rejected = validate_measures(matches, FACT_MATCHES)
        facts = lookup(
            with_countries(accepted, self.aliases), self.editions, ["year"]
        ).selectExpr(
            "edition AS year",
            "home_country",
            "away_country",
            "home_score",
            "away_score",
            "stage",
            "match_date",
        )
        append_once({self.facts: facts, self.rejected: rejected}, batch_name)


class MatchdayTotalsJob:
    """Maintains totals per matchday, handling late and duplicate results.

    Arbitrarily late results are accepted, so there is no watermark and the deduplication state
    keeps a small row for every match seen. Sessions created by `build_session` store this state in
    RocksDB, off the executor heap.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.totals = BatchTable(Folder(spark, location), TOTALS_SCHEMA)

    def writer(self, matches: DataFrame) -> DataStreamWriter:
        row_hash = F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest")
        match_date = parse_date(F.col("date")).alias("match_date")
        results = _deduplicate_within_batches(
            matches.select(row_hash, match_date, "score1", "score2").dropna()
        )
        return for_each_batch(results.dropDuplicates(["digest"]), self._store)

    def read(self) -> DataFrame:
        return _aggregate_by_day(self.totals.read())

    def _store(self, new_matches: DataFrame, batch_name: str) -> None:
        if self.totals.manifest().batch_name == batch_name:
            # An earlier attempt already wrote this batch, but it must still be consumed for Spark
            # to commit its state.
            new_matches.count()
            return
        increments = new_matches.selectExpr(
            "match_date",
            "1 AS matches",
            "score1 + score2 AS goals",
            "int(score1 = score2) AS draws",
            "abs(score1 - score2) AS widest_margin",
        )
        self.totals.append(increments, batch_name, _aggregate_by_day)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch so that streaming `dropDuplicates` shuffles fewer rows."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _aggregate_by_day(totals: DataFrame) -> DataFrame:
    sums = [F.sum(column).alias(column) for column in ("matches", "goals", "draws")]
    return totals.groupBy("match_date").agg(
        *sums, F.max("widest_margin").alias("widest_margin")
    )
