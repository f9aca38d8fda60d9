"""Convert ARC archives to WARC 1.1 with payload deduplication, and read WARC files."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.arc import (
    MAX_LINE_BYTES,
    RECORD_SCHEMA,
    map_archives,
    parse_arc,
    read_block,
    sha1_base32,
    split_http,
)
from assaylake.llm.frames import (
    ORIGIN_COLUMN,
    size_aware_join,
    salted_lookup,
    materialize_with_origin,
)
from assaylake.sources.locations import Location
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import plain_read_errors

# Profile URI defined by the WARC standard for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Revisit rows are small: two record IDs, a date and a URL.
MAX_BROADCAST_REVISITS = 100_000


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under `folder` recursively as (path, content). Each is read by one task and is limited to 2 GB."""
    with plain_read_errors(folder):
        return spark.read.load(
            str(folder), "binaryFile", recursiveFileLookup=True
        ).select("path", "content")


def convert_arc(
    files: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Convert ARC `files` (path, content) to WARC files in the new directory `output_dir` and return any problems found.

    Non-truncated responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the first keeps
    its payload and the rest become revisit records. `precedence` is a sort expression over the `parse_arc` columns and
    defaults to the date. Nulls sort last, and the smallest record ID breaks ties. A file passed twice is converted
    twice, with the same record IDs.
    """
    records = materialize_with_origin(
        parse_arc(files).withColumn("payload_bytes", F.length("payload"))
    )
    is_eligible = ~F.col("problem").eqNullSafe("truncated") & (
        F.col("payload_bytes") >= min_revisit_bytes
    )
    rank = F.col("date") if precedence is None else precedence
    sort_key = F.struct(
        rank.isNull().alias("unranked"), rank.alias("rank"), "record_id", "url", "date"
    )
    responses = records.frame.filter((F.col("record_type") == "response") & is_eligible)

    dedup_keys = ["payload_digest", "payload_bytes"]
    originals = (
        responses.groupBy(*dedup_keys)
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    with_originals = salted_lookup(
        responses.select(*dedup_keys, "record_id", ORIGIN_COLUMN), originals, dedup_keys
    )
    duplicates = with_originals.filter("record_id != first.record_id")
    original = F.struct("first.record_id", "first.url", "first.date").alias("original")
    revisits = materialize(duplicates.select("record_id", original).distinct())

    readable = records.frame.filter(F.col("record_id").isNotNull())
    output_records = size_aware_join(
        readable, revisits, ["record_id"], "left", MAX_BROADCAST_REVISITS
    )
    _write_gzip_members(output_records, output_dir, compression_level)
    problems = materialize(
        records.frame.select("archive", "offset", "url", "problem").dropna(
            subset="problem"
        )
    )
    records.discard()
    revisits.discard()
    return problems.frame


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse WARC `files` (path, content) into records with the `parse_arc` schema, plus `refers_to` for revisits.

    `problem` is `truncated`, `bad_digest` if a block does not match its SHA-1 digest, or `unreadable` for a byte range
    that cannot be parsed as a record. Null or empty content produces no rows.
    """
    return map_archives(files, _iter_warc_records, f"{RECORD_SCHEMA}, refers_to string")


def resolve_revisits(records: DataFrame, **columns: Column) -> DataFrame:
    """Return each record's ID, type, digest and `columns`, with the revisited record's `columns` in an `original` struct."""
    aliased_columns = [value.alias(name) for name, value in columns.items()]
    index = materialize_with_origin(
        records.select(
            "record_id", "record_type", "payload_digest", "refers_to", *aliased_columns
        )
    ).frame
    originals = index.filter(F.col("refers_to").isNull()).groupBy(
        F.col("record_id").alias("refers_to")
    )
    return salted_lookup(
        index, originals.agg(F.min(F.struct(*columns)).alias("original")), ["refers_to"]
    ).drop(ORIGIN_COLUMN)


def _write_gzip_members(
    records: DataFrame, output_dir: str, compression_level: int
) -> None:
    """Write one gzip member per record, using Spark's text writer so that task retries leave no partial output.

    The text writer appends a separator to every row. A member's last byte is the high byte of its uncompressed size,
    which is zero below 16 MiB, so it is dropped and the NUL separator restores it. Larger members get an empty member
    appended so that they also end in zero.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (row.as_py() for row in batch.to_struct_array())
            compressed = (
                gzip.compress(_serialize_record(row), compression_level, mtime=0)
                for row in rows
            )
            trimmed = [
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
                for member in compressed
            ]
            yield pa.record_batch({"member": pa.array(trimmed, pa.binary())})

    members = records.mapInArrow(compress_batches, "member binary").select(
        F.col("member").cast("string")
    )
    members.write.text(str(output_dir), compression="none", lineSep="\0")
    folder = Location(records.sparkSession, output_dir)
    file_statuses = folder.file_system.listStatusIterator(folder.hadoop_path)
    while file_statuses.hasNext():
        part_file = file_statuses.next().getPath()
        if part_file.getName().endswith(".txt"):
            target = folder / f"{part_file.getName().removesuffix('.txt')}.warc.gz"
            if not folder.file_system.rename(part_file, target.hadoop_path):
                raise OSError(f"Could not create {target.path}")


def _serialize_record(record: dict) -> bytes:
    original = record["original"]
    is_capture = record["record_type"] != "warcinfo"
    block = record["head"] if original else record["head"] + record["payload"]
    fields = {
        "WARC-Type": "revisit" if original else record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": is_capture and _escape_uri(record["url"]),
        "WARC-IP-Address": is_capture and record["ip_address"],
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original and f"<{original['record_id']}>",
        "WARC-Refers-To-Target-URI": original and _escape_uri(original["url"]),
        "WARC-Refers-To-Date": original and original["date"],
        "WARC-Truncated": record["problem"] == "truncated" and "unspecified",
        "WARC-Payload-Digest": is_capture and f"sha1:{record['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": record["content_type"],
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _escape_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url)


def _iter_warc_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    in_unreadable_range = False
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        fields = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
        if re.fullmatch(r"[0-9]{1,15}", fields.get("content-length", "")):
            block = read_block(stream, int(fields["content-length"]))
            yield {"archive": path, "offset": offset, **_parse_record(fields, block)}
            in_unreadable_range = False
        elif not in_unreadable_range:
            yield {"archive": path, "offset": offset, "problem": "unreadable"}
            in_unreadable_range = True


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next empty line, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    head, payload = (
        split_http(block)
        if fields.get("content-type", "").startswith("application/http")
        else (b"", block)
    )
    declared_block_digest = fields.get("warc-block-digest", "")
    has_bad_digest = (
        re.fullmatch("sha1:[A-Z2-7]{32}", declared_block_digest)
        and declared_block_digest != f"sha1:{sha1_base32(block)}"
    )
    is_truncated = "warc-truncated" in fields or len(block) < int(
        fields["content-length"]
    )
    declared_payload_digest = fields.get("warc-payload-digest", "").partition(":")[2]
    is_revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "ip_address": fields.get("warc-ip-address"),
        "content_type": fields.get("content-type"),
        "payload_digest": (
            declared_payload_digest if is_revisit else sha1_base32(payload)
        ),
        "head": head,
        "payload": payload,
        "problem": (
            "truncated" if is_truncated else "bad_digest" if has_bad_digest else None
        ),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
    }
