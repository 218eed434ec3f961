"""The staging layer: raw source data, before any cleaning."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cupcast.functions.casts import cast_column
from cupcast.operators.ordering import number_rows_in_file_order
from cupcast.sources.batch_tables import BatchTable
from cupcast.sources.folders import Folder
from cupcast.sources.literals import create_literal_table
from cupcast.sources.tables import Table, read_parquet

# Sources expected in each delivery. Each is staged as `stg_<source>`.
SOURCES = (
    "players",
    "teams",
    "test",
    "fixtures",
    "field",
    "editions",
    "train",
    "matches",
    "top_scorers",
)
STAGED_PREFIX = "stg_"
ALIASES_TABLE = "country_name_map"

# Metadata column holding each record's 1-based row number within its source.
POSITION_COLUMN = "_position"

# Only the identifier columns of these tables are cast. The model reads the other columns as
# staged, and accepts additional feature columns.
MODEL_INPUTS = ("stg_train", "stg_test")
TEAM_ID_COLUMNS = ("row_no", "version", "team", "continent")

_TEAM_FEATURES = """
    row_no bigint, version bigint, team string, continent string, is_host bigint,
    goals_scored_last_4y bigint, goals_received_last_4y bigint, wins_last_4y bigint,
    losses_last_4y bigint, draws_last_4y bigint, titles_before bigint,
    squad_total_market_value_eur string, rank_pre_tournament bigint, points_pre_tournament double,
    squad_avg_age double, appearances_before bigint, groups_passed_before bigint,
    round16_before bigint, quarterfinals_before bigint, semifinals_before bigint,
    finals_before bigint"""

# Expected schema of each table, covering the columns that jobs read.
SCHEMAS = {
    "stg_matches": """
        year bigint, stage string, team1 string, score1 bigint, score2 bigint, team2 string,
        venue string, city string, country string, date string, notes string""",
    "stg_players": """
        player string, team_country string, position string, club string, goals bigint,
        assists double, pens_made bigint, games bigint""",
    "stg_teams": """
        team_country string, avg_age double, possession double, goals bigint, cards_yellow bigint,
        cards_red bigint, goals_against bigint, shots bigint""",
    "stg_train": f"""{_TEAM_FEATURES},
        winner bigint, finalist bigint, semi_finalist bigint, quarter_finalist bigint""",
    "stg_test": f"""{_TEAM_FEATURES},
        winner double, finalist double, semi_finalist double, quarter_finalist double""",
    "stg_field": "team string, group_name string, confederation string, world_rank bigint",
    "stg_fixtures": """
        group_name string, stage string, team1 string, team2 string, date string,
        team1_world_rank bigint, team2_world_rank bigint""",
    "stg_editions": """
        year bigint, host string, champion string, runner_up string, goals bigint,
        attendance bigint""",
    "stg_top_scorers": """
        year bigint, player string, position string, goals bigint, assists bigint,
        matches_played bigint""",
    ALIASES_TABLE: "raw_name string, canonical_name string",
    "model_scores": """
        model_version string, year bigint, scored_at timestamp_ntz, team string, winner double,
        finalist double, semi_finalist double, quarter_finalist double""",
    "raw_files": "file_id bigint, source string, file_name string, content binary",
}


def table_of(source: str) -> str:
    return STAGED_PREFIX + source


def get_file_stems(overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Map each source to its file name prefix, which is the source name unless overridden."""
    overrides = overrides or {}
    if unknown := set(overrides) - set(SOURCES):
        raise ValueError(f"No such source: {', '.join(sorted(unknown))}")
    return {source: overrides.get(source, source) for source in SOURCES}


def _table_property(name: str) -> property:
    return property(lambda staging: staging.table(name))


class Staging:
    """Provides access to the tables in a staging location.

    A table is written by either the load job or streaming file ingestion, with an external
    `<name>.parquet` as the fallback. Each table is opened once, so a job sees a consistent snapshot
    despite concurrent loads. A job fails if a column or table it uses is missing, except that
    missing `optional` tables are read as empty. If a location holds several sets of sources,
    `prefix` selects the one to read instead of 'stg_'.
    """

    matches = _table_property("stg_matches")
    players = _table_property("stg_players")
    teams = _table_property("stg_teams")
    train = _table_property("stg_train")
    test = _table_property("stg_test")
    field = _table_property("stg_field")
    fixtures = _table_property("stg_fixtures")
    editions = _table_property("stg_editions")
    top_scorers = _table_property("stg_top_scorers")
    aliases = _table_property(ALIASES_TABLE)
    scores = _table_property("model_scores")
    files = _table_property("raw_files")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        optional: Collection[str] = (),
        prefix: str = STAGED_PREFIX,
    ):
        if unknown := set(optional) - set(SCHEMAS):
            raise ValueError(f"No such table: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.folder = Folder(spark, location)
        self.optional = optional
        self.prefix = prefix
        self._opened: dict[str, DataFrame] = {}

    def loaded(self, name: str) -> Table:
        return Table(self.folder / self._stored_name(name))

    def streamed(self, name: str) -> BatchTable:
        return BatchTable(self.folder / f"{self._stored_name(name)}.batches")

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def stored(self, name: str) -> DataFrame:
        """Read a table with all its source columns, without casting."""
        return self._require(name).drop(POSITION_COLUMN)

    def table(self, name: str) -> DataFrame:
        """Read a table and cast it to the expected types. Values that fail to cast become null.

        If `row_no` is expected but missing from the source, it is set to the row's position.
        """
        df, fields = self._open(name), _expected_fields(name)
        if name in MODEL_INPUTS:
            df = df if "row_no" in df.columns else _with_row_position(df, "row_no")
            fields = [field for field in fields if field.name in TEAM_ID_COLUMNS]
        return _conform_to_schema(df.drop(POSITION_COLUMN), fields)

    def unchecked(self, name: str) -> DataFrame:
        """Read a table without casting its numeric columns, so invalid values can be detected."""
        return _conform_to_schema(
            self._open(name).drop(POSITION_COLUMN), _text_fields(name)
        )

    def numbered(self, name: str) -> DataFrame:
        """Return the `unchecked` table with each row's position as `source_row`."""
        return _conform_to_schema(
            _with_row_position(self._open(name), "source_row"), _text_fields(name)
        )

    def _stored_name(self, name: str) -> str:
        source = name.removeprefix(STAGED_PREFIX)
        return name if source == name else self.prefix + source

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name in self.optional and not self.has(name):
                return create_literal_table(self.spark, [], SCHEMAS[name])
            self._opened.setdefault(name, self._require(name))
        return self._opened[name]

    def _require(self, name: str) -> DataFrame:
        df = self._find(name)
        if df is None:
            raise FileNotFoundError(
                f"No table {self._stored_name(name)} in {self.folder.path}"
            )
        return df

    def _find(self, name: str) -> DataFrame | None:
        candidates = (self.loaded(name), self.streamed(name))
        existing = [
            table for table in candidates if table.folder.exists() and table.exists()
        ]
        if len(existing) > 1:
            raise ValueError(
                f"{name} was both loaded and streamed into {self.folder.path}"
            )
        if existing:
            return existing[0].read()
        external_path = self.folder / f"{self._stored_name(name)}.parquet"
        return read_parquet([external_path]) if external_path.exists() else None


def _expected_fields(name: str) -> list[StructField]:
    return StructType.fromDDL(SCHEMAS[name]).fields


def _text_fields(name: str) -> list[StructField]:
    return [
        field
        for field in _expected_fields(name)
        if isinstance(field.dataType, StringType)
    ]


def _with_row_position(df: DataFrame, output_column: str) -> DataFrame:
    """Add each row's source row number, falling back to file order for external tables."""
    if POSITION_COLUMN in df.columns:
        return df.withColumnRenamed(POSITION_COLUMN, output_column)
    return number_rows_in_file_order(df, output_column)


def _conform_to_schema(df: DataFrame, fields: list[StructField]) -> DataFrame:
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: cast_column(df, field.name, field.dataType.simpleString())
        for field in fields
        if actual_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df
