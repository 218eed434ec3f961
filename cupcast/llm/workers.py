"""Helpers for Python workers: package distribution, shared storage access and task sizing."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cupcast.scratch import new_scratch_path
from cupcast.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

PACKAGE_DIR = Path(__file__).parents[1]

# Keep batches small: the JVM and Python hold several copies of each and are slow to free the memory.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without installing it.

    Skipped if the package was imported from an archive, as `--py-files` has already shipped it.
    """
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts or not PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        name = f"{PACKAGE_DIR.name}-tasks.zip"
        folder.touch(name, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / name).uri)
        _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with this package available on the executors."""
    prepare_tasks(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks and would otherwise retain freed buffers in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `applyInArrow` with this package available on the executors. Group size must be bounded."""
    prepare_tasks(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(key).applyInArrow(apply, schema)


def choose_task_count(
    spark: SparkSession, total_work: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the shuffle partition count, adjusted to keep the work per task within the bounds."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        min(shuffle_partitions, total_work // min_per_task),
        math.ceil(total_work / max_per_task),
    )


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)
