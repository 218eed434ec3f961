"""Versioned Parquet tables that are overwritten by writing a new version alongside the old one.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. With
versioning, a failed write leaves the table unchanged, and a job can overwrite a table it reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupcast.sources.folders import (
    VERSION_GLOB,
    Folder,
    list_complete_versions,
    get_current_version,
    next_version,
)
from cupcast.sources.literals import create_literal_table


class Table:
    """A versioned table that reads from its latest complete version."""

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.folder = folder
        self.schema = schema

    def exists(self) -> bool:
        return bool(list_complete_versions(self.folder))

    def read(self) -> DataFrame:
        return read_parquet([get_current_version(self.folder)], self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, and return the newly written version."""
        with next_version(self.folder) as version:
            df.write.parquet(version.path)
        return read_parquet([version], df.schema)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(get_current_version(self.folder).path)


class PartitionedTable:
    """A versioned table, partitioned by `slice_by`, that supports partition-level overwrites.

    Each version contains a folder for every partition it overwrites, and reads use the latest
    folder of each partition. Partitions can be any size because each task writes its own files.
    """

    def __init__(
        self,
        folder: Folder,
        slice_by: Sequence[str],
        schema: StructType | str | None = None,
    ):
        self.folder = folder
        self.slice_by = slice_by
        self.schema = schema

    def exists(self) -> bool:
        return bool(_get_partition_folders(self.folder))

    def read(self, partitions: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions listed in `partitions`."""
        stored = _get_partition_folders(self.folder)
        selected = (
            stored.keys()
            if partitions is None or not stored
            else self._names(partitions)
        )
        folders = [folder for name, folder in stored.items() if name in selected]
        if not folders:
            return create_literal_table(self.folder.spark, [], self.schema)
        return read_parquet(folders, self.schema)

    def replace(self, df: DataFrame, partitions: DataFrame | None = None) -> None:
        """Atomically overwrite the partitions present in `df` or listed in `partitions`.

        A partition that is listed in `partitions` but has no rows in `df` is cleared.
        """
        partition_names = set() if partitions is None else self._names(partitions)
        with next_version(self.folder) as version:
            df.withColumn("slice", self._name()).write.partitionBy("slice").parquet(
                version.path
            )
            for name in partition_names:
                (version / f"slice={name}").touch("_REPLACED")

    def _name(self) -> Column:
        """Build a path-safe partition name from a readable prefix and a hash of the key values."""
        prefix = F.regexp_replace(F.concat_ws("-", *self.slice_by), r"[^\w-]", "")
        return F.concat_ws(
            "-", prefix.substr(1, 60), F.md5(F.to_json(F.struct(*self.slice_by)))
        )

    def _names(self, partitions: DataFrame) -> set[str]:
        names = partitions.select(*self.slice_by).distinct().select(self._name())
        return {name for (name,) in names.collect()}


def list_superseded_versions(folder: Folder) -> list[Folder]:
    """List the versions of a table, warehouse or dashboard that new readers no longer need.

    Jobs never delete them, because only the operator knows when existing readers have finished.
    """
    current = get_current_version(folder)
    in_use = {
        partition.parent.name for partition in _get_partition_folders(folder).values()
    }
    return [
        v
        for v in folder.glob(VERSION_GLOB)
        if v.name < current.name and v.name not in in_use
    ]


def read_parquet(
    folders: Sequence[Folder], schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet folders. Passing a schema avoids a schema inference job."""
    reader = folders[0].spark.read
    return (reader.schema(schema) if schema else reader).parquet(
        *(f.path for f in folders)
    )


def _get_partition_folders(table: Folder) -> dict[str, Folder]:
    """Map each partition name to its latest complete folder."""
    complete_versions = {version.name for version in list_complete_versions(table)}
    return {
        folder.name.removeprefix("slice="): folder
        for folder in table.glob(f"{VERSION_GLOB}/slice=*")
        if folder.parent.name in complete_versions
    }
