"""Incremental load job: append rows to the warehouse without modifying existing data."""

import hashlib
import logging
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StringType

from cupcast.functions.casts import quoted
from cupcast.operators.lookups import lookup
from cupcast.operators.members import next_surrogate_key, union_all
from cupcast.operators.screening import ValidationResult
from cupcast.plans.refresh import Build
from cupcast.scratch import materialize
from cupcast.sources.staging import STAGED_PREFIX, Staging, table_of
from cupcast.tournament import CURRENT_YEAR
from cupcast.warehouse.schema import (
    DIM_COUNTRY,
    DIM_EDITION,
    DIM_PLAYER,
    FACTS,
    TableSpec,
)
from cupcast.warehouse.store import Snapshot, Warehouse

log = logging.getLogger(__name__)

INPUTS = tuple(
    map(table_of, ("field", "train", "matches", "editions", "players", "teams"))
)

# The columns that identify a member of each dimension.
NATURAL_KEYS = {
    DIM_COUNTRY: ["country_name"],
    DIM_EDITION: ["year"],
    DIM_PLAYER: ["player_name", "country_id", "position", "club"],
}

# Prefix for load ids derived from `_hash_row_values`.
VALUE_HASH_PREFIX = "values-"


def load_increment(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str,
    year: int = CURRENT_YEAR,
    prefix: str = STAGED_PREFIX,
    aliases: DataFrame | None = None,
    load_name: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load the staged tables (`<prefix>matches` etc.) and return `rows_added` per `table_name`.

    At least one source must be present. Dimensions receive only new members; facts receive every
    valid row, including duplicates. New surrogate keys follow the existing ones and nothing is
    rewritten, so published predictions stay valid. The warehouse is created if it doesn't exist.
    If `aliases` is omitted, the alias table must be staged alongside the new data.

    A load is committed atomically after validation, so an interrupted job is safe to rerun.
    Loads are idempotent: repeating one only returns its row counts. A load is identified by
    `load_name` or, if unnamed, by its content and `year`.
    """
    staging = Staging(spark, staging_dir, optional=INPUTS, prefix=prefix)
    staged_tables = [table for table in INPUTS if staging.has(table)]
    if not staged_tables:
        raise FileNotFoundError(
            f"{staging_dir} has no source whose name starts with {prefix}"
        )
    aliases = staging.aliases if aliases is None else aliases

    def hash_content(row_hash: Callable[[DataFrame], Column]) -> str:
        return _digest(
            f"{year} {_fingerprint_tables(staging, staged_tables, row_hash)}"
        )

    load_id = (
        _digest(load_name)
        if load_name
        else VALUE_HASH_PREFIX + hash_content(_hash_row_values)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists():
        warehouse.create()
    base_snapshot = warehouse.current()
    candidate_ids = [load_id]
    # Earlier versions identified unnamed loads by a JSON row hash. Check it too to avoid reloading.
    if not (
        load_name
        or all(
            stored_id.startswith(VALUE_HASH_PREFIX)
            for stored_id in base_snapshot.loads()
        )
    ):
        candidate_ids.append(hash_content(_hash_row_json))
    if existing_id := next(filter(base_snapshot.increment_of, candidate_ids), None):
        log.warning("The warehouse already has this load, and stays as it is")
        return base_snapshot.rows_added(existing_id)
    with base_snapshot.extend(load_id) as new_snapshot:
        timestamp = loaded_at or datetime.now(UTC)
        build = _IncrementalLoad(
            staging, new_snapshot, year, timestamp, aliases, before=base_snapshot
        )
        for tables in ({DIM_COUNTRY, DIM_EDITION}, {DIM_PLAYER}, set(FACTS)):
            build.store(tables)
    return new_snapshot.rows_added(load_id)


@dataclass(kw_only=True)
class _IncrementalLoad(Build):
    """Build rows as in a full refresh, then skip members already in `before` and offset the keys."""

    before: Snapshot

    def rows(self, spec: TableSpec) -> ValidationResult:
        accepted, rejected = super().rows(spec)
        existing = self.before.read(spec)
        key = spec.primary_key
        if spec in NATURAL_KEYS and not existing.isEmpty():
            members = self._named_players if spec is DIM_PLAYER else existing
            join_condition = [
                accepted[c].eqNullSafe(members[c]) for c in NATURAL_KEYS[spec]
            ]
            accepted = accepted.join(members, join_condition, "left_anti")
        return ValidationResult(
            accepted.withColumn(
                key, F.col(key) + next_surrogate_key(existing, key) - 1
            ),
            rejected,
        )

    def players(self) -> DataFrame:
        """Return only the players referenced by this load, to avoid sorting the whole dimension."""
        return (
            Snapshot(self.snapshot.parts[-1])
            .read(DIM_PLAYER)
            .unionByName(self._named_players)
        )

    @cached_property
    def _named_players(self) -> DataFrame:
        """Existing players whose name appears in this load, computed once for all its tables."""
        existing = self.before.read(DIM_PLAYER)
        if existing.isEmpty():
            return existing
        staged_names = self.staging.players.select("player").distinct()
        return materialize(
            lookup(existing, staged_names, {"player_name": "player"}, "left_semi")
        )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _hash_row_values(rows: DataFrame) -> Column:
    """Hash the names and values of each row's non-null columns."""
    hash_inputs = []
    for name in sorted(rows.columns):
        value_expr = quoted(name)
        data_type = rows.schema[name].dataType
        hash_inputs.append(
            f"IF({value_expr} IS NULL, NULL, {zlib.crc32(name.encode())}L)"
        )
        if isinstance(data_type, IntegralType):
            value_expr = f"bigint({value_expr})"
        elif not isinstance(data_type, StringType | DoubleType):
            value_expr = f"IF({value_expr} IS NULL, NULL, to_json(array({value_expr})))"
        hash_inputs.append(value_expr)
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")


def _hash_row_json(rows: DataFrame) -> Column:
    return F.xxhash64(F.to_json(F.struct(*map(quoted, sorted(rows.columns)))))


def _fingerprint_tables(
    staging: Staging, tables: list[str], row_hash: Callable[[DataFrame], Column]
) -> list[tuple[str, int, int]]:
    """Return each table's row count and a checksum independent of row order and file layout."""

    def summarize_table(table: str) -> DataFrame:
        df = staging.unchecked(table)
        checksum = F.sum(row_hash(df).cast("decimal(28)")).alias("checksum")
        return df.agg(F.lit(table).alias("table"), F.count("*").alias("rows"), checksum)

    summaries = union_all(map(summarize_table, tables)).collect()
    return sorted(
        (table, row_count, int(checksum or 0))
        for table, row_count, checksum in summaries
    )
