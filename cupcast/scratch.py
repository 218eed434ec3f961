"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from cupcast.session import is_local_mode
from cupcast.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each shared base directory to this process's scratch subdirectory.
_scratch_dirs: dict[str, str] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `spark.checkpoint.dir` that is deleted on application exit."""
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    if base_dir not in _scratch_dirs:
        process_dir = Folder(spark, base_dir) / f"cupcast-{uuid4().hex}"
        process_dir.create_temporary()
        _scratch_dirs[base_dir] = process_dir.path
    return f"{_scratch_dirs[base_dir]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, freezes partition-dependent values, and gives Spark accurate size
    statistics, so that a later join broadcasts the result only if it is small.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the context exits."""
    with closing(ScratchTable()) as scratch_table:
        yield scratch_table.store(rows)


class ScratchTable:
    """A replaceable scratch table, e.g. for loop state. Each `store` deletes the previous table."""

    def __init__(self) -> None:
        self._removals: list[Callable[[], None]] = []

    def store(self, rows: DataFrame) -> DataFrame:
        folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, "rows"))
        self._removals.append(folder.create_temporary())
        stored_df = _store(rows, (folder / "table").path)
        while len(self._removals) > 1:
            self._removals.pop(0)()
        return stored_df

    def close(self) -> None:
        """Delete the table now instead of on application exit."""
        while self._removals:
            self._removals.pop()()


def checkpoint(cached_rdd: RDD, spark: SparkSession) -> None:
    """Mark an RDD for checkpointing to shared storage on the next job, truncating its lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    cached_rdd.checkpoint()


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
