"""The pages and records in these tests are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from cupcast.llm import warc_records
from cupcast.llm.page_archive import write_page_archive, read_page_archive
from cupcast.llm.queries import page_archive_round_trip, read_table
from cupcast.llm.warc_records import format_record, gzip_member, read_records
from cupcast.llm.warc_source import WarcReader, read_warc, write_warc
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.corpora import run_reference_sql

PAGES_SCHEMA = "page_id long, url string, html string"
COMPRESSORS = {
    "plain": bytes,
    "gzip": gzip.compress,
    "with lengths": lambda r: gzip_member(r, 3),
}


def make_record(kind: str, block: bytes, **headers: str) -> bytes:
    return format_record({"WARC-Type": kind, **headers}, block)


def is_response(headers: dict) -> bool:
    return headers["warc-type"] == "response"


def read_in_byte_ranges(archive: bytes, split_bytes: int) -> list:
    file = io.BytesIO(archive)
    starts = range(0, len(archive), split_bytes)
    return [
        record
        for n in starts
        for record in read_records(file, is_response, True, n, n + split_bytes)
    ]


@pytest.mark.parametrize("packing", COMPRESSORS)
@pytest.mark.parametrize("with_blocks", [True, False])
def test_reads_only_records_matching_predicate(packing, with_blocks):
    rng = random.Random(0)
    sizes = (0, 1, 200_000, *range(950, 990))
    blocks = [
        make_record("response", b"within"),
        b"x" * 300_000,
        *map(rng.randbytes, sizes),
    ]
    records = [
        make_record(kind, block) for block in blocks for kind in ("request", "response")
    ]
    records.append(make_record("response", b"", Note="long" * 2000))
    file = io.BytesIO(b"".join(map(COMPRESSORS[packing], records)))
    actual = [record.block for record in read_records(file, is_response, with_blocks)]
    assert actual == [block if with_blocks else None for block in [*blocks, b""]]


@pytest.mark.parametrize("packing", COMPRESSORS)
@pytest.mark.parametrize("kind", ["request", "response"])
def test_truncated_file_raises(packing, kind):
    archive = COMPRESSORS[packing](make_record(kind, random.Random(0).randbytes(3000)))
    for length in (1, 3, 30, 2000, len(archive) - 1):
        with pytest.raises(ValueError, match="Bad WARC record at byte 0"):
            list(
                read_records(
                    io.BytesIO(archive[:length]), is_response, with_blocks=True
                )
            )


@pytest.mark.parametrize("pack", [*COMPRESSORS.values(), lambda r: gzip_member(r, 0)])
@pytest.mark.parametrize("step", [1, 97, 1000])
def test_range_reads_return_each_record_once_despite_nested_records(
    monkeypatch, pack, step
):
    monkeypatch.setattr(warc_records, "READ_BYTES", 50)
    nested = pack(make_record("response", b"within")) * 3
    blocks = [
        b"",
        nested,
        random.Random(0).randbytes(1200),
        b"\r\n\r\nWARC/\x1f\x8b\x08",
        nested,
    ]
    archive = b"".join(pack(make_record("response", block)) for block in blocks)
    assert [record.block for record in read_in_byte_ranges(archive, step)] == blocks


def test_range_reads_raise_on_corruption_or_ambiguous_boundaries(monkeypatch):
    valid_record = make_record("response", b"x" * 100)
    with pytest.raises(
        ValueError, match=f"Bad WARC record at byte {3 * len(valid_record)}"
    ):
        read_in_byte_ranges(valid_record * 3 + b"damage" + valid_record * 3, 200)
    monkeypatch.setattr(warc_records, "PROOF_BYTES", 300)
    with pytest.raises(ValueError, match="can't be split"):
        read_in_byte_ranges(make_record("response", valid_record * 10), 200)


def test_large_file_is_split_across_partitions(spark, tmp_path, settings):
    blocks = sorted(map(random.Random(0).randbytes, [500] * 80))
    members = (gzip.compress(make_record("response", block)) for block in blocks)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    with settings({"spark.sql.files.maxPartitionBytes": "10000"}):
        for split, num_partitions in ((True, 5), (False, 1)):
            archive_df = read_warc(spark, str(tmp_path), split=split)
            payloads, partition_ids = zip(
                *collect_sorted_rows(
                    archive_df.select("payload", F.spark_partition_id())
                )
            )
            assert (
                list(payloads) == blocks and len(set(partition_ids)) == num_partitions
            )


def test_unfolds_headers_and_prevents_header_injection():
    folded = (
        b"WARC/1.0\r\nwarc-TYPE:response\r\nNote: a\r\n\tb\r\nContent-Length: 0"
        + b"\r\n" * 4
    )
    injected = make_record("response", b"", Note="a\r\nWARC-Type: request")
    records = read_records(
        io.BytesIO(folded + injected), is_response, with_blocks=False
    )
    assert [record.headers["note"] for record in records] == [
        "a b",
        "a%0D%0AWARC-Type: request",
    ]


def test_filtered_out_payloads_are_not_decoded(spark, tmp_path):
    corrupt_member = bytearray(
        gzip_member(make_record("resource", random.Random(0).randbytes(50_000)), 3)
    )
    corrupt_member[-1000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(make_record("response", b"fine"), 3)
    )
    responses = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert collect_sorted_rows(responses, "payload") == [(b"fine",)]
    with pytest.raises(PythonException, match="Bad WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_predicate_pushdown_matches_sql_semantics(spark, tmp_path):
    uris = [
        {},
        {"WARC-Target-URI": "http://a.example/"},
        {"WARC-Target-URI": "ftp://b.example/é"},
    ]
    records = [
        make_record(kind, b"x" * n, **uri)
        for kind in "ab"
        for n, uri in enumerate(uris)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    archive_df = read_warc(spark, str(tmp_path / "a.warc"))
    in_memory_df = spark.createDataFrame(archive_df.toArrow())
    for condition in (
        "record_type = 'a' AND content_length >= 1 AND offset > 0",
        "NOT target_uri LIKE 'http%' AND target_uri LIKE '%é'",
        "target_uri IS NULL AND record_type IN ('b', 'c')",
        "record_type = 'b' OR content_length < 1",
        "true",
    ):
        expected = collect_sorted_rows(in_memory_df.where(condition), "offset")
        assert (
            collect_sorted_rows(read_warc(spark, str(tmp_path), condition), "offset")
            == expected
        )
        assert collect_sorted_rows(archive_df.where(condition), "offset") == expected
    union_df = archive_df.where("record_type = 'a'").union(
        archive_df.where("record_type = 'b'")
    )
    assert collect_sorted_rows(union_df, "offset") == collect_sorted_rows(
        in_memory_df, "offset"
    )


def test_files_are_rolled_and_partitioned_by_size(spark, tmp_path):
    records = spark.range(0, 60, 1, 2).selectExpr(
        "'resource' AS record_type",
        "string(id) AS record_id",
        "'2020' AS date",
        "binary(sha1(string(id))) AS payload",
    )
    write_warc(records, str(tmp_path), file_bytes=1000)
    files = list(tmp_path.iterdir())
    assert len(files) > 6
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1") for file in files)
        == 60
    )

    (tmp_path / "of-a-lost-task.warc.gz.open").write_bytes(b"half")
    reader = WarcReader(tmp_path.as_uri(), blocks=True, task_bytes=2500)
    header_filter = EqualTo(("record_id",), "7")
    offset_filter = EqualTo(("offset",), 0)
    assert reader.pushFilters([header_filter, offset_filter]) == [offset_filter]
    partitions = reader.partitions()
    assert 1 < len(partitions) < len(files)
    (matched_batch,) = (
        batch for partition in partitions for batch in reader.read(partition)
    )
    assert matched_batch["record_id"].to_pylist() == ["7"]


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_edge_case_pages_round_trip(
    spark, table, tmp_path, as_on_a_cluster, min_revisit_bytes
):
    nested = make_record("response", b"within").decode()
    htmls = [
        None,
        "",
        "é",
        "é",
        "x" * 3_000_000,
        nested,
        nested,
        "\r\n\r\n\0",
        *["<p>hot"] * 50,
    ]
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (None, None, nested),
        (None, None, None),
        *[(99, "a\r\nb: c", "twice")] * 2,
    ]
    pages = table(PAGES_SCHEMA, rows)
    archive_dir = str(tmp_path / "archive, 100% ä")
    conflicting_columns = dict.fromkeys(
        ["payload", "row", "sha1", "own", "response"], F.lit(0)
    )
    write_page_archive(
        pages.withColumns(conflicting_columns), archive_dir, min_revisit_bytes
    )

    actual = read_page_archive(spark, archive_dir)
    expected = spark.createDataFrame(
        run_reference_sql("page_archive_round_trip", pages=pages.toArrow())
    )
    is_large = F.col("payload_bytes") >= min_revisit_bytes
    assert collect_sorted_rows(actual.where(is_large)) == collect_sorted_rows(
        expected.where(is_large)
    )
    small_records = collect_sorted_rows(
        actual.where(~is_large), "record_type", "refers_to"
    )
    assert small_records == [("response", None)] * (5 if min_revisit_bytes else 0)
    record_ids = collect_sorted_rows(
        read_warc(spark, archive_dir, blocks=False), "record_id"
    )
    assert len(set(record_ids)) == len(rows)


def test_sample_pages_match_reference_sql(spark, medium_dir):
    pages = read_table(spark, medium_dir, "pages").toArrow()
    expected = run_reference_sql("page_archive_round_trip", pages=pages)
    assert_same_table(page_archive_round_trip(spark, medium_dir).toArrow(), expected)


def test_empty_input_writes_empty_archive(spark, table, tmp_path):
    write_page_archive(table(PAGES_SCHEMA, []), str(tmp_path / "archive"))
    assert read_page_archive(spark, str(tmp_path / "archive")).isEmpty()
