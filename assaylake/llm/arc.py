"""Parse legacy ARC web archives into equivalent WARC records.

An ARC record is a header line followed by the number of bytes it declares. The first record, `filedesc://`, gives
the format version, which determines the header fields. WARC fields that ARC lacks are derived: a record type from
the URL scheme, an ISO date, SHA-1 digests, and a deterministic record ID.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylake.llm.frames import select_columns

RECORD_SCHEMA = """archive string, offset long, record_id string, record_type string, date string, url string,
    ip_address string, content_type string, payload_digest string, head binary, payload binary, problem string"""

# Header patterns by ARC version. Old crawlers left spaces in URLs and content types, so the date anchors the fields.
_HEADER_PREFIX_PATTERN = (
    r"(?P<url>.+?) (?P<ip>[-.:\da-fA-F]+) (?P<date>\d{8,17}) (?P<type>.*?)"
)
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + r" (?P<length>\d{1,15})", re.ASCII),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + r" (?P<status>\d+|-) \S+ \S+ (?P<offset>\d+) \S+ (?P<length>\d{1,15})",
        re.ASCII,
    ),
}
MAX_LINE_BYTES = 2**20
BATCH_BYTES = 8 * 2**20
EPOCH = "1970-01-01T00:00:00Z"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"


def parse_arc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC `files` (path, content) into one `RECORD_SCHEMA` row per record.

    `head` is the HTTP header, if any, and `payload` is the rest. Errors are reported in `problem`: `truncated` for an
    incomplete record, or `bad_date` for an invalid date, which defaults to `EPOCH`. An unparseable section yields one
    `unreadable` row with no `record_id`, and parsing resumes at the next header. Null or empty content yields no rows.
    """
    return map_archives(files, _iter_arc_records, RECORD_SCHEMA)


def map_archives(
    files: DataFrame, parse: Callable[[str, BinaryIO], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Apply `parse` to each file and emit its records in size-bounded batches. Gzip is decompressed as it is read."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def parse_file(path: str, content: bytes) -> Iterator[dict]:
        stream = io.BytesIO(content)
        try:
            yield from parse(
                path,
                (
                    gzip.GzipFile(fileobj=stream)
                    if content.startswith(b"\x1f\x8b")
                    else stream
                ),
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"archive": path, "problem": "unreadable"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_struct_array()):
            for record in parse_file(
                file["path"].as_py() or "", file["content"].as_py() or b""
            ):
                buffer.append(record)
                n_bytes += len(record.get("payload", b"")) + 1024
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return (
        select_columns(files, "path", "content")
        .select("path", F.col("content").cast("binary"))
        .mapInArrow(parse_batches, schema)
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes. A corrupt header may declare any length, so memory is allocated incrementally."""
    block = bytearray()
    while chunk := stream.read(min(length - len(block), BATCH_BYTES)):
        block += chunk
    return bytes(block)


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header (including the terminating blank line) and body."""
    separator = re.search(rb"\n\r?\n", block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _iter_arc_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    version, is_resyncing, next_offset = None, False, 0
    while raw_line := stream.readline(MAX_LINE_BYTES):
        offset, next_offset, line = (
            next_offset,
            next_offset + len(raw_line),
            _decode_line(raw_line).strip(),
        )
        if line.startswith("filedesc://"):
            version = None
        matches = (
            HEADER_PATTERNS[candidate].fullmatch(line)
            for candidate in ([version] if version else [2, 1])
        )
        if header := next(filter(None, matches), None):
            block = read_block(stream, int(header["length"]))
            if line.startswith("filedesc://") and block[:2] in (b"1 ", b"2 "):
                version = int(block[:1])
            yield _to_warc_record(path, offset, header, block)
            is_resyncing = False
            next_offset = next_offset + len(block)
        elif line and not is_resyncing:
            yield {"archive": path, "offset": offset, "problem": "unreadable"}
            is_resyncing = True


def _decode_line(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _to_warc_record(path: str, offset: int, header: re.Match, block: bytes) -> dict:
    scheme = header["url"].partition(":")[0].lower()
    is_http = block.startswith(b"HTTP/")
    http_header, payload = split_http(block) if is_http else (b"", block)
    date = _to_iso_date(header["date"])
    digest = sha1_base32(payload)
    record_key = f"{path.rpartition('/')[2]} {offset} {header[0]} {digest}"
    return {
        "archive": path,
        "offset": offset,
        "record_id": uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn,
        "record_type": (
            "response"
            if is_http or scheme == "dns"
            else "warcinfo" if scheme == "filedesc" else "resource"
        ),
        "date": date or EPOCH,
        "url": header["url"],
        "ip_address": None if header["ip"] in ("-", "0", "0.0.0.0") else header["ip"],
        "content_type": (
            HTTP_RESPONSE_CONTENT_TYPE
            if is_http
            else header["type"] if "/" in header["type"] else None
        ),
        "payload_digest": digest,
        "head": http_header,
        "payload": payload,
        "problem": (
            "truncated"
            if len(block) < int(header["length"])
            else None if date else "bad_date"
        ),
    }


def _to_iso_date(digits: str) -> str | None:
    """Convert a UTC YYYYMMDDhhmmss date to ISO 8601. Early archives omit trailing digits, and some add milliseconds."""
    try:
        return (
            datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}").isoformat() + "Z"
        )
    except ValueError:
        return None
