"""Parse and serialize WARC (ISO 28500) records, uncompressed or as one gzip member per record.

Headers are read first, so a record's block can be skipped when it isn't needed. In an uncompressed
file, skipping is a seek. Gzip members that store their length in the "sl" header field, as those
written here do, are also skipped with a seek; other members are decompressed and discarded.

A file can be read in byte-range splits. Adjacent splits align their shared boundary to the same
record. The earlier split, which starts from a real record, verifies that it ends exactly there.
"""

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

END_OF_HEADERS = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 << 20

FIRST_READ_BYTES = 1 << 10
READ_BYTES = 1 << 16

# A payload can contain data that looks like a record, so a candidate offset is accepted only if
# valid records follow it for this many bytes.
PROOF_BYTES = 4 << 20

# A gzip header with one extra field. The member length and record length follow this prefix.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")


class WarcRecord(NamedTuple):
    """A parsed record with lowercase header names. `block` is None if it wasn't requested."""

    offset: int
    headers: dict[str, str]
    block: bytes | None


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, percent-encoding line breaks in headers to prevent header injection."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items()]
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return (
        "\r\n".join(["WARC/1.1", *escaped]).encode()
        + END_OF_HEADERS
        + block
        + END_OF_HEADERS
    )


def gzip_member(record: bytes, level: int) -> bytes:
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    length = len(_GZIP_HEADER_PREFIX) + 2 * _UINT32_PAIR.size + len(deflated)
    trailer = _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    return (
        _GZIP_HEADER_PREFIX
        + _UINT32_PAIR.pack(length, len(record))
        + deflated
        + trailer
    )


def read_records(
    file: BinaryIO,
    predicate: Callable[[dict[str, str]], bool],
    with_blocks: bool,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[WarcRecord]:
    """Yield the records whose headers match `predicate`.

    Splits from `start` to `stop` that together cover a file yield each record exactly once.
    Raises ValueError on a truncated or malformed record.
    """
    size = file.seek(0, 2)
    offset = _find_next_record(file, start, size)
    end = size if stop is None else _find_next_record(file, stop, size)
    while offset < end:
        record, offset = _read_record(file, offset, size, predicate, with_blocks)
        if record:
            yield record
    if offset != end:
        raise ValueError(
            f"A payload holds an archive at byte {end}, so the file can't be split"
        )


def _find_next_record(file: BinaryIO, position: int, size: int) -> int:
    """Return the offset of the first record found scanning from `position`, or `size` if none."""
    if position == 0:
        return 0
    visited = set()
    for candidate in _iter_candidate_offsets(file, position, size):
        offset = candidate
        with suppress(ValueError):
            while offset not in visited:
                visited.add(offset)
                _, offset = _read_record(
                    file, offset, size, lambda headers: False, False
                )
                if offset >= min(size, candidate + PROOF_BYTES):
                    return candidate
    return size


def _iter_candidate_offsets(file: BinaryIO, position: int, size: int) -> Iterator[int]:
    file.seek(0)
    is_compressed = file.read(2) == _GZIP_HEADER_PREFIX[:2]
    delimiter, magic = (
        (b"", _GZIP_HEADER_PREFIX[:3]) if is_compressed else (END_OF_HEADERS, b"WARC/")
    )
    marker = delimiter + magic
    for chunk_start in range(position, size, READ_BYTES):
        file.seek(chunk_start)
        for match in re.finditer(
            re.escape(marker), file.read(READ_BYTES + len(marker) - 1)
        ):
            yield chunk_start + match.start() + len(delimiter)


def _read_record(
    file: BinaryIO,
    offset: int,
    size: int,
    predicate: Callable[[dict[str, str]], bool],
    with_block: bool,
) -> tuple[WarcRecord | None, int]:
    """Return the record at `offset` (None if it fails `predicate`) and the next record's offset."""
    file.seek(offset)
    prefix = file.read(len(_GZIP_HEADER_PREFIX) + _UINT32_PAIR.size)
    file.seek(offset)
    source = (
        _GzipMemberReader(file) if prefix.startswith(_GZIP_HEADER_PREFIX[:2]) else file
    )
    try:
        headers, read_ahead = _read_headers(source)
        length, is_match, block = _content_length(headers), predicate(headers), None
        remaining = length + len(END_OF_HEADERS) - len(read_ahead)
        if is_match and with_block:
            chunk = source.read(max(remaining, 0))
            block, remaining = (read_ahead + chunk)[:length], remaining - len(chunk)
        if source is file:
            end = file.tell() + remaining
        elif (
            block is None
            and prefix[3] & 4
            and prefix[12:16] == _GZIP_HEADER_PREFIX[12:]
        ):
            end = offset + _UINT32_PAIR.unpack_from(prefix, len(_GZIP_HEADER_PREFIX))[0]
        else:
            end = source.finish(remaining)
        if not offset < end <= size:
            raise ValueError("it is cut off")
    except (ValueError, zlib.error) as error:
        raise ValueError(f"Bad WARC record at byte {offset}: {error}") from error
    return WarcRecord(offset, headers, block) if is_match else None, end


def _read_headers(source: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Return the parsed headers and any bytes read past them."""
    header_bytes = source.read(FIRST_READ_BYTES)
    if not header_bytes.startswith(b"WARC/"):
        raise ValueError("it has no version line")
    while END_OF_HEADERS not in header_bytes:
        if len(header_bytes) > MAX_HEADER_BYTES or not (
            chunk := source.read(len(header_bytes))
        ):
            raise ValueError("its headers don't end")
        header_bytes += chunk
    header_bytes, _, read_ahead = header_bytes.partition(END_OF_HEADERS)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, read_ahead


def _content_length(headers: Mapping[str, str]) -> int:
    if not headers.get("content-length", "").isdigit():
        raise ValueError("it has no length")
    return int(headers["content-length"])


class _GzipMemberReader:
    """A reader for a single gzip member that decompresses only the requested bytes."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def read(self, count: int) -> bytes:
        chunks = []
        while count and not self._member.eof:
            compressed = self._member.unconsumed_tail or self._file.read(
                min(count + 64, READ_BYTES)
            )
            chunks.append(self._member.decompress(compressed, count))
            count -= len(chunks[-1])
            if not compressed and not chunks[-1]:
                raise ValueError("it is cut off")
        return b"".join(chunks)

    def finish(self, expected_bytes: int) -> int:
        """Drain the member, verify that `expected_bytes` remained, and return its end offset."""
        while not self._member.eof:
            expected_bytes -= len(self.read(READ_BYTES))
        if expected_bytes:
            raise ValueError("it doesn't fill its gzip member exactly")
        return self._file.tell() - len(self._member.unused_data)
