"""The "warc" Spark data source for reading and writing web archives.

Each row is one record. Common headers are columns, and the rest are in the `headers` map with
lowercase keys. For HTTP messages, the record block is split into `http_head` and `payload`. Filters
on header columns are pushed down, so the blocks of non-matching records are not decoded.
"""

import io
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, starmap
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cupcast.llm.arrays import lengths_to_offsets, iter_chunk_bounds
from cupcast.llm.warc_records import (
    END_OF_HEADERS,
    WarcRecord,
    format_record,
    gzip_member,
    read_records,
)
from cupcast.llm.workers import Batches, create_file, prepare_tasks
from cupcast.sources.folders import Folder

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
MANDATORY_COLUMNS = ("record_type", "record_id", "date")

SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

TASK_BYTES = 128 << 20
BATCH_RECORDS = 4096
BATCH_BYTES = 8 << 20

_FILTER_OPERATORS: dict[type, Callable] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    blocks: bool = True,
    split: bool = True,
) -> DataFrame:
    """Read records matching `where` from the file `path`, or the .warc and .warc.gz files under it.

    Each task reads about `spark.sql.files.maxPartitionBytes`: several small files, or one split of
    a large file. The read fails if a split starts inside a payload that is itself a large archive;
    `split=False` reads files whole. With `blocks=False`, only headers are decoded, and `http_head`
    and `payload` are null. Missing headers are null, a folder without archives returns no rows,
    and a corrupt record fails the read.
    """
    _register_data_source(spark)
    task_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    reader = spark.read.format("warc").options(
        blocks=blocks, split=split, task_bytes=task_bytes
    )
    # Spark 4.1 reuses the filters last pushed to a Python source for all later uses of the
    # DataFrame, which would drop rows. A filter it can't reorder limits pushdown to `where`.
    return (
        reader.load(Folder(spark, path).uri)
        .where(where)
        .where(F.spark_partition_id() >= 0)
    )


def write_warc(
    records: DataFrame, path: str, file_bytes: int = 1 << 30, level: int = 3
) -> None:
    """Append .warc.gz files to the folder `path`, rolling over to a new file after `file_bytes`.

    `records` must have the `MANDATORY_COLUMNS`. Null headers are omitted and a null payload is
    written as empty. Files are committed by rename only after all tasks succeed, so retries don't
    duplicate records.
    """
    _register_data_source(records.sparkSession)
    writer = records.write.format("warc").options(file_bytes=file_bytes, level=level)
    writer.mode("append").save(Folder(records.sparkSession, path).uri)


def _register_data_source(spark: SparkSession) -> None:
    prepare_tasks(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> api.DataSourceReader:
        blocks, split = (
            self.options.get(name, "true") == "true" for name in ("blocks", "split")
        )
        task_bytes = int(self.options.get("task_bytes", TASK_BYTES))
        return WarcReader(self.options["path"], blocks, task_bytes, split)

    def writer(self, schema: StructType, overwrite: bool) -> api.DataSourceArrowWriter:
        if overwrite:
            raise ValueError("Archives are only ever added to")
        options = self.options
        return WarcWriter(
            options["path"], int(options["file_bytes"]), int(options["level"])
        )


@dataclass
class WarcReader(api.DataSourceReader):
    uri: str
    blocks: bool
    task_bytes: int
    split: bool = True
    conditions: tuple[api.Filter, ...] = ()

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.conditions = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[api.InputPartition]:
        file_system, path = FileSystem.from_uri(self.uri)
        files = [file_system.get_file_info(path)]
        if files[0].type != FileType.File:
            entries = file_system.get_file_info(FileSelector(path, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        splits = sorted(chain.from_iterable(map(self._pieces, files)), reverse=True)
        sizes = np.array([size for size, _, _ in splits], np.int64)
        split_groups = [
            splits[start:stop]
            for start, stop in iter_chunk_bounds(
                lengths_to_offsets(sizes), self.task_bytes
            )
        ]
        return [api.InputPartition(group) for group in split_groups or [[]]]

    def read(self, partition: api.InputPartition) -> Batches:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(starmap(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row["payload"] or b"")
            if len(rows) == BATCH_RECORDS or batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    def _pieces(self, file: FileInfo) -> Iterator[tuple[int, str, int]]:
        """Yield (size, path, start offset) for each split of a file."""
        split_size = self.task_bytes if self.split else max(1, file.size)
        for start in range(0, file.size, split_size):
            yield min(split_size, file.size - start), file.path, start

    def _rows(self, size: int, path: str, start: int) -> Iterator[dict]:
        def matches_filters(headers: dict[str, str]) -> bool:
            return all(
                _evaluate_filter(condition, headers) for condition in self.conditions
            )

        with FileSystem.from_uri(self.uri)[0].open_input_file(path) as file:
            buffered = io.BufferedReader(file, 1 << 18)
            try:
                for record in read_records(
                    buffered, matches_filters, self.blocks, start, start + size
                ):
                    yield _record_to_row(path, record)
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    uri: str
    file_bytes: int
    level: int

    def write(self, iterator: Batches) -> _WarcCommitMessage:
        self._folder()
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        members = (gzip_member(_row_to_record(row), self.level) for row in rows)
        file_names = []
        for first_member in members:
            file_names.append(f"part-{uuid4().hex}.warc.gz")
            with create_file(f"{self.uri}/{file_names[-1]}.open") as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, path = self._folder()
        for file_name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{path}/{file_name}.open", f"{path}/{file_name}")

    def _folder(self) -> tuple[FileSystem, str]:
        file_system, path = FileSystem.from_uri(self.uri)
        file_system.create_dir(path)
        return file_system, path


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (api.IsNull, api.IsNotNull, *_FILTER_OPERATORS)
    )
    return is_supported and condition.attribute[0] in HEADER_COLUMNS


def _evaluate_filter(condition: api.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate a filter with SQL three-valued logic: comparing a missing header returns None."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(headers, condition.attribute[0])
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(condition)](value, condition.value)
    )


def _get_header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(HEADER_COLUMNS[column].lower())
    return int(value) if column == "content_length" else value


_MAPPED_HEADERS = {name.lower() for name in HEADER_COLUMNS.values()}


def _record_to_row(path: str, record: WarcRecord) -> dict:
    row = {
        column: _get_header_value(record.headers, column) for column in HEADER_COLUMNS
    }
    http_head, payload = None, record.block
    if payload is not None and (row["content_type"] or "").startswith(
        "application/http"
    ):
        http_head, _, payload = payload.partition(END_OF_HEADERS)
    row["headers"] = [
        field for field in record.headers.items() if field[0] not in _MAPPED_HEADERS
    ]
    return dict(
        row, file=path, offset=record.offset, http_head=http_head, payload=payload
    )


def _row_to_record(row: dict) -> bytes:
    if missing := [column for column in MANDATORY_COLUMNS if row.get(column) is None]:
        raise ValueError(f"A WARC record needs {', '.join(missing)}")
    fields = [(name, row.get(column)) for column, name in HEADER_COLUMNS.items()]
    fields += row.get("headers") or []
    headers = {name: value for name, value in fields if value is not None}
    http_head = (
        b"" if row.get("http_head") is None else row["http_head"] + END_OF_HEADERS
    )
    return format_record(headers, http_head + (row.get("payload") or b""))
