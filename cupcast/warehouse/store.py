"""Snapshot-based storage for the warehouse.

A full refresh reassigns all surrogate keys, so dimensions from one refresh must never be joined
with facts or predictions from another. All tables are therefore stored in one snapshot, which is
published atomically after validation. Incremental loads preserve the keys and are stored next to
the snapshot's tables as increments, each of which is published in the same way.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupcast.functions.casts import cast_column
from cupcast.operators.members import union_all
from cupcast.session import run_concurrently
from cupcast.sources.folders import (
    Folder,
    list_complete_versions,
    get_current_version,
    next_version,
)
from cupcast.sources.literals import create_literal_table
from cupcast.sources.tables import PartitionedTable, read_parquet
from cupcast.warehouse.integrity import enforce_constraints
from cupcast.warehouse.schema import (
    DIM_EDITION,
    DIMENSIONS,
    FACTS,
    PREDICTIONS,
    TABLES,
    TableSpec,
)

REJECTED_DIR = "rejected"
INCREMENTS_DIR = "increments"
LOAD_MARKER = "_LOAD-"


class WarehouseTables(ABC):
    """Storage-independent interface to warehouse tables with consistent surrogate keys."""

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Return all rows of a table."""

    def edition_id(self, year: int) -> int:
        """Return the surrogate key of an edition, or raise LookupError if it does not exist."""
        row = (
            self.read(DIM_EDITION)
            .where(F.col("year") == year)
            .select("edition_id")
            .first()
        )
        if row is None:
            raise LookupError(f"The warehouse has no edition of {year}")
        return row.edition_id


class Snapshot(WarehouseTables):
    """A consistent view of the warehouse. Tables that were not written are read as empty.

    `parts` lists the full refresh folder and the increments that were committed when the snapshot
    was opened. Writes go to the last part.
    """

    def __init__(self, folder: Folder, parts: list[Folder] | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.parts = parts or [folder, *list_complete_versions(folder / INCREMENTS_DIR)]
        self.predictions = PartitionedTable(
            folder / PREDICTIONS.name,
            ["model_version", "edition_id"],
            PREDICTIONS.schema,
        )

    def holds(self, spec: TableSpec) -> bool:
        return bool(self._folders(spec.name))

    def read(self, spec: TableSpec) -> DataFrame:
        if spec is PREDICTIONS:
            return self.predictions.read()
        if folders := self._folders(spec.name):
            return read_parquet(folders, spec.schema)
        return create_literal_table(self.spark, [], spec.schema)

    def write(
        self, spec: TableSpec, df: DataFrame, loaded_at: datetime | None = None
    ) -> None:
        spec.complete(df, loaded_at).write.parquet((self.parts[-1] / spec.name).path)

    def set_aside(self, spec: TableSpec, rejected_df: DataFrame) -> None:
        """Quarantine a table's rejected staging rows."""
        rejected_df.write.parquet((self.parts[-1] / REJECTED_DIR / spec.name).path)

    def rejected(self, spec: TableSpec) -> DataFrame:
        """Return rejected rows from all loads, casting columns with conflicting types to string."""
        load_dfs = [
            read_parquet([folder])
            for folder in self._folders(f"{REJECTED_DIR}/{spec.name}")
        ]
        if not load_dfs:
            raise FileNotFoundError(f"{spec.name} was not built in {self.folder.path}")
        types = dict(column for df in load_dfs for column in df.dtypes)
        conflicting_cols = {
            name for df in load_dfs for name, dtype in df.dtypes if dtype != types[name]
        }
        return union_all(
            df.withColumns(
                {
                    c: cast_column(df, c, "string")
                    for c in df.columns
                    if c in conflicting_cols
                }
            )
            for df in load_dfs
        )

    def validate(self, spec: TableSpec, df: DataFrame | None = None) -> None:
        """Enforce a table's constraints on all its rows, or only on `df` if given."""
        parents = {
            parent: self.read(parent) for parent in set(spec.foreign_keys.values())
        }
        enforce_constraints(spec, self.read(spec) if df is None else df, parents)

    @contextmanager
    def extend(self, load_id: str) -> Iterator[Snapshot]:
        """Yield this snapshot with a new increment to write to. New ids must exceed existing ones.

        The increment becomes visible to readers only if the block succeeds and validation passes.
        """
        with next_version(self.folder / INCREMENTS_DIR) as increment:
            extended = Snapshot(self.folder, [*self.parts, increment])
            yield extended
            increment_snapshot = Snapshot(increment)

            def validate(spec: TableSpec) -> None:
                # New rows can conflict with existing rows only on a natural key.
                has_natural_key = any(
                    f.unique and not f.primary for f in spec.fields.values()
                )
                extended.validate(
                    spec, None if has_natural_key else increment_snapshot.read(spec)
                )

            run_concurrently(
                self.spark, validate, filter(increment_snapshot.holds, TABLES)
            )
            increment.touch(LOAD_MARKER + load_id)

    def loads(self) -> list[str]:
        """Return the ids of all committed incremental loads."""
        markers = (
            marker for part in self.parts for marker in part.glob(f"{LOAD_MARKER}*")
        )
        return [marker.name.removeprefix(LOAD_MARKER) for marker in markers]

    def increment_of(self, load_id: str) -> Folder | None:
        """Return the increment folder for `load_id`, or None if the load has not been committed."""
        return next(
            (part for part in self.parts if (part / (LOAD_MARKER + load_id)).exists()),
            None,
        )

    def rows_added(self, load_id: str) -> DataFrame:
        """Count the rows that `load_id` inserted into each dimension and fact table."""
        increment_snapshot = Snapshot(self.increment_of(load_id))
        return union_all(
            increment_snapshot.read(spec).selectExpr(
                f"'{spec.name}' AS table_name", "count(*) AS rows_added"
            )
            for spec in (*DIMENSIONS, *FACTS)
        )

    def sizes(self) -> DataFrame:
        """Return each table's `row_count` and `null_key_rows` (rows with a null foreign key)."""

        def count_rows(spec: TableSpec) -> DataFrame:
            has_null_key = (
                " OR ".join(f"{key} IS NULL" for key in spec.foreign_keys) or "false"
            )
            return self.read(spec).selectExpr(
                f"'{spec.name}' AS table_name",
                "count(*) AS row_count",
                f"count_if({has_null_key}) AS null_key_rows",
            )

        return union_all(count_rows(spec) for spec in TABLES)

    def rejections(self) -> DataFrame:
        """Return the rejected row count and first source row for each table and `reason`."""
        rejected_df = union_all(
            self.rejected(spec).selectExpr(
                f"'{spec.name}' AS table_name", "reason", "source_row"
            )
            for spec in TABLES
            if self._folders(f"{REJECTED_DIR}/{spec.name}")
        )
        return rejected_df.groupBy("table_name", "reason").agg(
            F.count("*").alias("row_count"),
            F.min("source_row").alias("first_source_row"),
        )

    def _folders(self, name: str) -> list[Folder]:
        return [part / name for part in self.parts if (part / name).exists()]


class Warehouse:
    """Manages the snapshots at a warehouse location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def exists(self) -> bool:
        return bool(list_complete_versions(self.folder))

    def current(self) -> Snapshot:
        return Snapshot(get_current_version(self.folder))

    def create(self) -> None:
        """Create a snapshot of empty tables, each stored with its schema and constraints."""
        with next_version(self.folder) as version:
            snapshot = Snapshot(version)
            run_concurrently(
                self.spark,
                lambda spec: snapshot.write(spec, snapshot.read(spec)),
                TABLES,
            )

    @contextmanager
    def rebuild(self) -> Iterator[Snapshot]:
        """Yield an empty snapshot, published only if the block succeeds and validation passes."""
        with next_version(self.folder) as version:
            snapshot = Snapshot(version)
            yield snapshot
            run_concurrently(
                self.spark, snapshot.validate, filter(snapshot.holds, TABLES)
            )
