"""Streaming file sources that read from a landing directory, and helpers to run jobs on them."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from cupcast.scratch import new_scratch_path
from cupcast.sources.csv_files import file_identity
from cupcast.sources.staging import get_file_stems

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StreamingJob(Protocol):
    def writer(self, stream: DataFrame, /) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and checkpoint location."""

    def read(self) -> DataFrame:
        """Read the output that the job has written so far."""


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files in `landing_dir`, up to `max_files` files per micro-batch."""
    return _build_stream_reader(spark, schema, max_files).parquet(landing_dir)


def read_csv_path_stream(
    spark: SparkSession,
    landing_dir: str,
    stems: Mapping[str, str] | None = None,
    max_files: int = 10_000,
) -> DataFrame:
    """Stream the paths of CSV files in `landing_dir`, up to `max_files` files per micro-batch."""
    reader = _build_stream_reader(spark, BINARY_FILE_SCHEMA, max_files).option(
        "pathGlobFilter", "*.csv"
    )
    files = reader.format("binaryFile").load(landing_dir)
    return files.select(*file_identity(get_file_stems(stems)), "path")


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()


def backfill(job: StreamingJob, source_df: DataFrame, deliveries: int = 3) -> DataFrame:
    """Replay a stored table through a streaming job and return the job's output.

    The rows are split round-robin into `deliveries` batches. For each batch, the job resumes from
    its checkpoint and then stops, as it would in a scheduled run.
    """
    spark = source_df.sparkSession
    landing_dir = new_scratch_path(spark, "landing")
    checkpoint_dir = new_scratch_path(spark, "progress")
    for batch_index in range(deliveries):
        batch_df = source_df.where(
            F.col("_metadata.row_index") % deliveries == batch_index
        )
        batch_df.write.mode("append").parquet(landing_dir)
        run_available_now(
            job.writer(read_parquet_stream(spark, landing_dir, source_df.schema)),
            checkpoint_dir,
        )
    return job.read()


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
