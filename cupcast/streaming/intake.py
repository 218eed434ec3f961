"""Streaming ingestion of CSV files into staging tables."""

from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cupcast.operators.lookups import lookup
from cupcast.plans.load import listed_files, parsed_once
from cupcast.scratch import ScratchTable
from cupcast.sources.batch_tables import BatchTable
from cupcast.sources.csv_files import file_records, path_records
from cupcast.sources.csv_types import read_source, source_layouts, with_positions
from cupcast.sources.staging import POSITION_COLUMN, Staging, table_of
from cupcast.streaming.sinks import append_once, for_each_batch

LOG_SCHEMA = (
    "file_id bigint, source string, status string, encoding string, row_count bigint"
)


class FileIngestionJob:
    """Appends each file's records to its source's staging table exactly once, and logs the file.

    Each input row has a `file_id`, a `source` and either the file's `content` or its `path`, which
    supports files of any size. Values are staged as strings because a later file could invalidate
    a type inferred from earlier ones. Downstream jobs cast them on read.
    """

    def __init__(self, spark: SparkSession, staging_dir: str):
        self.staging = Staging(spark, staging_dir)
        self.log = BatchTable(self.staging.folder / "intake_log", LOG_SCHEMA)

    def writer(self, files: DataFrame) -> DataStreamWriter:
        return for_each_batch(files, self._store)

    def read(self) -> DataFrame:
        """Read the ingestion log, which has one row per file received."""
        return self.log.read()

    def _store(self, files: DataFrame, batch_name: str) -> None:
        blocks = ScratchTable()
        has_path = "path" in files.columns
        read_records = (
            partial(path_records, store=blocks.store) if has_path else file_records
        )
        with closing(blocks), parsed_once(read_records(listed_files(files))) as records:
            appends = {self.log: _build_log_entries(files, records)}
            positioned = with_positions(records)
            for source, layout in source_layouts(
                records.where("record_no = 0")
            ).items():
                df = read_source(
                    positioned, source, [(name, "string") for name, _ in layout.columns]
                )
                table = self.staging.streamed(table_of(source))
                row_offset = sum(table.manifest().parts.values())
                appends[table] = df.withColumn(
                    POSITION_COLUMN, F.col(POSITION_COLUMN) + row_offset
                )
            append_once(appends, batch_name)


def _build_log_entries(files: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy("file_id", "encoding").agg(
        F.expr("count_if(record_no > 0) AS records")
    )
    return lookup(files.select("file_id", "source"), counts, ["file_id"]).selectExpr(
        "file_id",
        "source",
        "IF(records IS NULL, 'ignored', 'loaded') AS status",
        "encoding",
        "coalesce(records, 0) AS row_count",
    )
