"""Warehouse table definitions, including keys and default values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
DATE = DateType()


class Default(Enum):
    """The default value for a column omitted from an insert."""

    ZERO = "0"
    LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column's data type and constraints. `parent` makes it a foreign key to that table."""

    data_type: DataType
    primary: bool = False
    unique: bool = False
    required: bool = False
    parent: TableSpec | None = None
    default: Default | None = None

    @property
    def metadata(self) -> dict[str, str | bool]:
        """The column metadata that records these constraints in stored files."""
        constraints = {
            "primary_key": self.primary,
            "unique": self.unique,
            "required": self.required,
            "foreign_key": self.parent
            and f"{self.parent.name}.{self.parent.primary_key}",
            "default_value": self.default and self.default.value,
        }
        return {name: value for name, value in constraints.items() if value}


@dataclass(frozen=True, eq=False)
class TableSpec:
    name: str
    fields: Mapping[str, Field]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, f.data_type, True, f.metadata)
                for name, f in self.fields.items()
            ]
        )

    @property
    def primary_key(self) -> str:
        return next(name for name, field in self.fields.items() if field.primary)

    @property
    def foreign_keys(self) -> dict[str, TableSpec]:
        return {
            name: field.parent for name, field in self.fields.items() if field.parent
        }

    def complete(self, df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
        """Conform `df` to the schema. Missing columns get defaults; existing nulls are kept."""
        input_cols = set(df.columns)
        if unknown_cols := input_cols - self.fields.keys():
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_cols))}"
            )
        load_timestamp = (
            (loaded_at or datetime.now(UTC)).replace(tzinfo=None).isoformat()
        )
        defaults = {Default.ZERO: 0, Default.LOAD_TIME: load_timestamp, None: None}

        def build_column(name: str, field: Field) -> Column:
            source = (
                F.col(name) if name in input_cols else F.lit(defaults[field.default])
            )
            return source.cast(field.data_type).alias(name, metadata=field.metadata)

        return df.select(
            *(build_column(name, field) for name, field in self.fields.items())
        )


def with_parents(tables: Iterable[TableSpec]) -> set[TableSpec]:
    """Return the given tables and all of their transitive foreign key dependencies."""
    return {
        spec for t in tables for spec in (t, *with_parents(t.foreign_keys.values()))
    }


SURROGATE_KEY = Field(BIGINT, primary=True, unique=True, required=True)
PLAYER_COUNT = Field(INT, default=Default.ZERO)
LOAD_DATE = Field(DATE, default=Default.LOAD_TIME)

COUNTRY_ALIASES = TableSpec(
    "country_name_map",
    {
        "raw_name": Field(TEXT, primary=True, unique=True, required=True),
        "canonical_name": Field(TEXT, required=True),
    },
)
DIM_COUNTRY = TableSpec(
    "dim_country",
    {
        "country_id": SURROGATE_KEY,
        "country_name": Field(TEXT, unique=True, required=True),
        "confederation": Field(TEXT),
        "world_rank": Field(INT),
    },
)
DIM_EDITION = TableSpec(
    "dim_tournament_edition",
    {
        "edition_id": SURROGATE_KEY,
        "year": Field(INT, unique=True, required=True),
        "host_nation": Field(TEXT),
        "champion": Field(TEXT),
        "runner_up": Field(TEXT),
        "total_goals": Field(INT),
        "attendance": Field(BIGINT),
    },
)
COUNTRY_KEY = Field(BIGINT, parent=DIM_COUNTRY)
EDITION_KEY = Field(BIGINT, parent=DIM_EDITION)

DIM_PLAYER = TableSpec(
    "dim_player",
    {
        "player_id": SURROGATE_KEY,
        "player_name": Field(TEXT, required=True),
        "country_id": COUNTRY_KEY,
        "position": Field(TEXT),
        "club": Field(TEXT),
        "date_of_birth": Field(DATE),
    },
)
FACT_MATCHES = TableSpec(
    "fact_matches",
    {
        "match_id": SURROGATE_KEY,
        "edition_id": EDITION_KEY,
        "home_country_id": COUNTRY_KEY,
        "away_country_id": COUNTRY_KEY,
        "home_score": Field(INT),
        "away_score": Field(INT),
        "stage": Field(TEXT),
        "venue": Field(TEXT),
        "match_date": Field(DATE),
        "notes": Field(TEXT),
    },
)
FACT_PLAYER_STATS = TableSpec(
    "fact_player_stats",
    {
        "stat_id": SURROGATE_KEY,
        "player_id": Field(BIGINT, parent=DIM_PLAYER),
        "edition_id": EDITION_KEY,
        "goals": PLAYER_COUNT,
        "assists": PLAYER_COUNT,
        "penalties": PLAYER_COUNT,
        "matches_played": PLAYER_COUNT,
        "stat_date": LOAD_DATE,
    },
)
FACT_TEAM_STATS = TableSpec(
    "fact_team_stats",
    {
        "team_stat_id": SURROGATE_KEY,
        "country_id": COUNTRY_KEY,
        "edition_id": EDITION_KEY,
        "goals_for": Field(INT),
        "goals_against": Field(INT),
        "shots": Field(INT),
        "possession_pct": Field(DecimalType(5, 2)),
        "yellow_cards": Field(INT),
        "red_cards": Field(INT),
        "squad_age_avg": Field(DecimalType(4, 1)),
        "market_value": Field(DecimalType(12, 2)),
        "stat_date": LOAD_DATE,
    },
)
PREDICTIONS = TableSpec(
    "predictions",
    {
        "prediction_id": SURROGATE_KEY,
        "country_id": COUNTRY_KEY,
        "edition_id": EDITION_KEY,
        "predicted_stage": Field(TEXT),
        "win_probability": Field(DecimalType(5, 4)),
        "model_version": Field(TEXT),
        "predicted_at": Field(TimestampNTZType(), default=Default.LOAD_TIME),
    },
)

DIMENSIONS = (DIM_COUNTRY, DIM_EDITION, DIM_PLAYER)
FACTS = (FACT_MATCHES, FACT_PLAYER_STATS, FACT_TEAM_STATS)
TABLES = (*DIMENSIONS, *FACTS, PREDICTIONS)

# Not part of the star schema. Combines current-edition players with past editions' top scorers.
SCORER_REGISTER = TableSpec(
    "scorer_register",
    {
        "origin": Field(TEXT),
        "player_name": Field(TEXT),
        "club": Field(TEXT),
        "goals": PLAYER_COUNT,
        "assists": PLAYER_COUNT,
        "penalties": PLAYER_COUNT,
        "matches_played": PLAYER_COUNT,
        "stat_date": LOAD_DATE,
    },
)
