"""Store a corpus as files of Huffman-encoded token ids, sorted by ascending `doc_id`.

Folder layout:

- `code_lengths`: one byte per token id, used to reconstruct the canonical Huffman code.
- `part-*.tokens`: frames of whole documents. A frame contains one `DOCUMENT_DTYPE` record per
  document, then the bit length of each block (two bytes each), then the encoded data. The prefix
  sums of these lengths are checkpoints, so each block of up to 256 ids decodes independently.
- `index`: a Parquet table with one row per frame. It is written last and is the source of truth
  for the corpus contents, so orphaned files from failed tasks are harmless.
"""

import zlib
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupcast.llm.arrays import from_binary, lengths_to_offsets, to_binary
from cupcast.llm.huffman import (
    HuffmanCode,
    block_sizes,
    count_blocks,
    compute_code_lengths,
)
from cupcast.llm.tokenization import Vocabulary
from cupcast.llm.words import slice_batches
from cupcast.llm.workers import (
    Batches,
    create_file,
    map_batches,
    open_file,
    choose_task_count,
)
from cupcast.operators.ordering import add_running_totals
from cupcast.scratch import materialized
from cupcast.sources.folders import Folder

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
FRAME_BYTES = 1 << 20
MIN_TASK_TOKENS = 1 << 20
MAX_TASK_TOKENS = 1 << 28

FRAMES_SCHEMA = (
    "part int, file string, position long, bytes long, checksum long, n_documents long, "
    "n_tokens long"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    max_code_bits: int = 18,
) -> None:
    """Tokenize each text, append `eos_id`, and write the token ids to a new folder at `path`.

    The Huffman code is built from corpus-wide token counts. Texts are tokenized once and compressed
    before the shuffle. A null or empty text produces only `eos_id`, and a document is never split
    across frames. Rows with duplicate `doc_id` values are all written, adjacent but in unspecified
    order; null ids sort last. Empty input produces a folder that reads back as empty. Other columns
    are dropped.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    vocabulary = Vocabulary(spark, tokenizer_path)
    vocabulary.require(eos_id)
    if folder.exists():
        raise FileExistsError(path)

    def tokenize(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ids = to_binary(*vocabulary.encode(batch["text"], eos_id))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with materialized(
        map_batches(texts, tokenize, "doc_id long, ids binary")
    ) as tokens:
        counts = _count_token_ids(tokens, vocabulary)
        code = HuffmanCode(compute_code_lengths(counts, max_code_bits))
        folder.touch("code_lengths", code.lengths.tobytes())
        num_partitions = choose_task_count(
            spark, int(counts.sum()), MIN_TASK_TOKENS, MAX_TASK_TOKENS
        )
        sorted_docs = _encode_and_range_partition(
            tokens, vocabulary.dtype, code, num_partitions
        )
        with materialized(
            map_batches(
                sorted_docs, partial(_write_partition, folder.uri), FRAMES_SCHEMA
            )
        ) as frames:
            index = add_running_totals(
                frames, ["part", "position"], {"end": "n_tokens"}
            )
            index.write.parquet((folder / "index").path)


def read_token_files(
    spark: SparkSession, path: str, first: int = 0, stop: int | None = None
) -> DataFrame:
    """Return one row per document: `doc_id`, `start`, `n_tokens` and `ids` (32-bit little-endian).

    `start` is the document's token offset in the corpus. Only documents that overlap the token
    range [`first`, `stop`) are decoded.
    """
    folder = Folder(spark, path)
    index = spark.read.parquet((folder / "index").path).where(F.col("end") > first)
    if stop is not None:
        index = index.where(F.col("end") - F.col("n_tokens") < stop)
    num_tokens, end = index.selectExpr(
        "coalesce(sum(n_tokens), 0)", "coalesce(max(end), 0)"
    ).first()
    num_tasks = choose_task_count(spark, num_tokens, MIN_TASK_TOKENS, MAX_TASK_TOKENS)
    read_frames = partial(
        _read_frames, folder.uri, range(first, end if stop is None else stop)
    )
    return map_batches(
        index.repartitionByRange(num_tasks, "end"), read_frames, DOCUMENTS_SCHEMA
    )


def _count_token_ids(tokens: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size
    dtype = vocabulary.dtype

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_batches(tokens.select("ids"), count_tokens, "id long, n long")
    counts_by_id = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(vocab_size, np.int64)
    totals[counts_by_id["id"].to_numpy()] = counts_by_id["n"].to_numpy()
    return totals


def _encode_and_range_partition(
    tokens: DataFrame, dtype: np.dtype, code: HuffmanCode, num_partitions: int
) -> DataFrame:
    """Huffman-encode the documents and range-partition them by `doc_id`.

    Partition bounds are computed directly from the id column, because `repartitionByRange` would
    encode every document a second time to sample them. A skewed id that spans several ranges is
    spread across those partitions.
    """
    null_sort_key = np.iinfo(np.int64).max
    fractions = F.lit(np.arange(1, num_partitions + 1) / num_partitions)
    quantiles = F.approx_percentile(
        F.coalesce("doc_id", F.lit(null_sort_key)), fractions, 100 * num_partitions
    )
    bounds = np.array(tokens.agg(quantiles).first()[0] or [], np.int64)[:-1]

    def encode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids", size=1 << 17):
            ids, offsets = from_binary(batch["ids"], dtype)
            doc_lengths = np.diff(offsets)
            content, checkpoints = code.encode(ids, doc_lengths)
            block_offsets = lengths_to_offsets(count_blocks(doc_lengths))
            keys = batch["doc_id"].fill_null(null_sort_key).to_numpy()
            low = np.searchsorted(bounds, keys)
            high = np.searchsorted(bounds, keys, "right")
            yield pa.record_batch(
                {
                    "part": (low + batch["row"].to_numpy() % (high - low + 1)).astype(
                        np.int32
                    ),
                    "doc_id": batch["doc_id"],
                    "n_tokens": doc_lengths,
                    "block_bits": to_binary(
                        np.diff(checkpoints).astype("<u2"), block_offsets
                    ),
                    "codes": to_binary(content, checkpoints[block_offsets] // 8),
                }
            )

    indexed = tokens.selectExpr("doc_id", "ids", "_metadata.row_index AS row")
    schema = "part int, doc_id long, n_tokens long, block_bits binary, codes binary"
    encoded = map_batches(indexed, encode, schema).repartitionById(
        num_partitions, "part"
    )
    return encoded.sortWithinPartitions(F.asc_nulls_last("doc_id"), "codes")


def _write_partition(folder_uri: str, batches: Batches) -> Batches:
    frames = slice_batches(batches, "codes", FRAME_BYTES)
    if (first_frame := next(frames, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid4().hex}.tokens"
    index_rows = []
    with create_file(f"{folder_uri}/{file_name}") as file:
        for frame in chain([first_frame], frames):
            documents = np.empty(len(frame), DOCUMENT_DTYPE)
            documents["doc_id"] = frame["doc_id"].fill_null(0)
            documents["id_is_null"] = frame["doc_id"].is_null()
            documents["n_tokens"] = frame["n_tokens"]
            block_bits, codes = (
                from_binary(frame[column])[0] for column in ("block_bits", "codes")
            )
            content = documents.tobytes() + block_bits.tobytes() + codes.tobytes()
            index_rows.append(
                {
                    "part": np.int32(partition_id),
                    "file": file_name,
                    "position": file.tell(),
                    "bytes": len(content),
                    "checksum": zlib.crc32(content),
                    "n_documents": len(documents),
                    "n_tokens": documents["n_tokens"].sum(),
                }
            )
            file.write(content)
    yield pa.RecordBatch.from_pylist(index_rows)


def _read_frames(folder_uri: str, wanted: range, batches: Batches) -> Batches:
    with open_file(f"{folder_uri}/code_lengths") as file:
        code = HuffmanCode(np.frombuffer(file.read(), np.uint8))
    for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder_uri}/{frame['file']}") as file:
            content = file.read_at(frame["bytes"], frame["position"])
        if zlib.crc32(content) != frame["checksum"]:
            raise ValueError(
                f"{frame['file']} is damaged after byte {frame['position']}"
            )
        documents = np.frombuffer(content, DOCUMENT_DTYPE, frame["n_documents"])
        block_offsets = lengths_to_offsets(count_blocks(documents["n_tokens"]))
        block_bits = np.frombuffer(content, "<u2", block_offsets[-1], documents.nbytes)
        codes = np.frombuffer(
            content, np.uint8, offset=documents.nbytes + block_bits.nbytes
        )

        token_offsets = (
            lengths_to_offsets(documents["n_tokens"]) + frame["end"] - frame["n_tokens"]
        )
        start_doc = np.searchsorted(token_offsets[1:], wanted.start, "right")
        stop_doc = np.searchsorted(token_offsets[:-1], wanted.stop)
        if not wanted or start_doc >= stop_doc:
            continue
        selected = documents[start_doc:stop_doc]
        doc_lengths = selected["n_tokens"].copy()
        checkpoints = lengths_to_offsets(block_bits)[
            block_offsets[start_doc] : block_offsets[stop_doc]
        ]
        ids = code.decode(codes, checkpoints, block_sizes(doc_lengths))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    selected["doc_id"].copy(), mask=selected["id_is_null"].copy()
                ),
                "start": token_offsets[start_doc:stop_doc],
                "n_tokens": doc_lengths,
                "ids": to_binary(ids, lengths_to_offsets(doc_lengths)),
            }
        )
