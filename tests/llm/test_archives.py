"""Test ARC to WARC conversion against a reference reader. All archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from assaylake.llm.arc import parse_arc
from assaylake.llm.warc import (
    read_archive_files,
    convert_arc,
    parse_warc,
    resolve_revisits,
)
from tests.helpers import assert_same_rows
from tests.test_scaling import fail_first_task_attempt

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\x00\xff\n\nhttp://trap.example/ 192.0.2.9 19990101000000 text/html 3\nWARC/1.1\r\n\r\n"


def record(header_prefix: str, block: bytes) -> bytes:
    return f"{header_prefix} {len(block)}\n".encode("latin-1") + block + b"\n"


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 test\nURL IP-address Archive-date\n",
    ),
    record(
        "http://a.example/caf\xe9 menu 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
    ),
    record(
        "dns:a.example 192.0.2.2 199611041421 text/dns", b"a.example. 60 IN A 192.0.2.1"
    ),
    record("ftp://a.example/file - 19961304142103 no-type", HEADER_LIKE_PAYLOAD),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19950101000000 text/plain 200 - - 0 two.arc",
        b"2 0 test\nURL IP-address\n",
    ),
    record(
        "http://b.example/ 192.0.2.3 19950102030405 text/html 200 abc - 99 two.arc",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
    ),
    record(
        "http://b.example/none 192.0.2.3 19950102030406 text/html 204 - - 300 two.arc",
        b"HTTP/1.0 204 None\n\n",
    ),
]


def files(spark, *contents):
    rows = [(f"file {i}", content, "extra") for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, content binary, payload string")


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_warc_reference(warc_dir: Path):
    for path in warc_dir.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (
                version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert fields["WARC-Block-Digest"] == f"sha1:{digest(remaining[:length])}"
            assert re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"])
            yield fields, remaining[:length]
            remaining = remaining[length + 4 :]


def test_parses_arc_v1_and_v2_using_declared_lengths(spark):
    parsed_df = parse_arc(
        files(
            spark,
            b"".join(ARC_V1_RECORDS),
            b"".join(map(gzip.compress, ARC_V2_RECORDS)),
            b"",
            None,
        )
    )
    assert_same_rows(
        parsed_df.select("url", "record_type", "date", "ip_address", "problem"),
        [
            ("filedesc://one.arc", "warcinfo", "1996-09-23T14:21:03Z", None, None),
            (
                "http://a.example/café menu",
                "response",
                "1996-11-04T14:21:03Z",
                "192.0.2.1",
                None,
            ),
            ("dns:a.example", "response", "1996-11-04T14:21:00Z", "192.0.2.2", None),
            (
                "ftp://a.example/file",
                "resource",
                "1970-01-01T00:00:00Z",
                None,
                "bad_date",
            ),
            ("filedesc://two.arc", "warcinfo", "1995-01-01T00:00:00Z", None, None),
            (
                "http://b.example/",
                "response",
                "1995-01-02T03:04:05Z",
                "192.0.2.3",
                None,
            ),
            (
                "http://b.example/none",
                "response",
                "1995-01-02T03:04:06Z",
                "192.0.2.3",
                None,
            ),
        ],
    )
    assert [
        row.payload_digest
        for row in parsed_df.collect()
        if row.payload == HEADER_LIKE_PAYLOAD
    ] == [digest(HEADER_LIKE_PAYLOAD)] * 3
    assert (
        len({row.record_id for row in parsed_df.collect() + parsed_df.collect()}) == 7
    )


def test_later_duplicate_response_becomes_revisit_despite_task_retries(spark, tmp_path):
    convert_arc(
        fail_first_task_attempt(
            files(spark, b"".join(ARC_V1_RECORDS), b"".join(ARC_V2_RECORDS))
        ),
        tmp_path / "warc",
    )
    written = list(read_warc_reference(tmp_path / "warc"))
    by_url = {
        fields.get("WARC-Target-URI"): (fields, block) for fields, block in written
    }
    (original, original_block), (revisit, revisit_block) = (
        by_url["http://b.example/"],
        by_url["http://a.example/café%20menu"],
    )
    assert len(written) == 7 and (original_block, revisit_block) == (
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
        HTTP_HEADER,
    )
    assert (original["WARC-Type"], revisit["WARC-Type"]) == ("response", "revisit")
    assert (revisit["WARC-Refers-To"], revisit["WARC-Refers-To-Date"]) == (
        original["WARC-Record-ID"],
        original["WARC-Date"],
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == original["WARC-Payload-Digest"]
        == f"sha1:{digest(HEADER_LIKE_PAYLOAD)}"
    )

    parsed_df = parse_warc(read_archive_files(spark, tmp_path / "warc"))
    assert_same_rows(parsed_df.groupBy("problem").count(), [(None, 7)])
    resolved_df = resolve_revisits(parsed_df, url=parsed_df.url).dropna(
        subset="original"
    )
    assert_same_rows(
        resolved_df.select("payload_digest", "original.url"),
        [(digest(HEADER_LIKE_PAYLOAD), "http://b.example/")],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        convert_arc(files(spark), tmp_path / "warc")


def test_reports_corrupt_records_and_converts_the_rest(spark, tmp_path):
    with_garbage = b"".join(
        [*ARC_V2_RECORDS[:2], b"stray\nbytes\n", ARC_V1_RECORDS[2], ARC_V2_RECORDS[2]]
    )
    truncated = b"".join(ARC_V1_RECORDS[:2])[:-9]
    truncated_gzip = b"".join(map(gzip.compress, ARC_V1_RECORDS[:2]))[:-30]
    errors_df = convert_arc(
        files(spark, with_garbage, truncated, truncated_gzip), tmp_path / "warc"
    )
    expected = [
        ("file 0", "unreadable"),
        ("file 1", "truncated"),
        ("file 2", "unreadable"),
    ]
    assert_same_rows(errors_df.select("archive", "problem"), expected)
    written = [
        (fields["WARC-Type"], "WARC-Truncated" in fields)
        for fields, _ in read_warc_reference(tmp_path / "warc")
    ]
    assert_same_rows(
        written,
        [*[("warcinfo", False)] * 3, *[("response", False)] * 2, ("response", True)],
    )


def test_converts_large_record_and_duplicate_input_file(spark, tmp_path):
    payload = bytes(range(256)) * 70_000
    archive_df = files(
        spark,
        record(
            "http://c.example/ 192.0.2.4 20000101000000 image/x", HTTP_HEADER + payload
        ),
    )
    convert_arc(archive_df.union(archive_df).coalesce(1), tmp_path / "warc")
    assert [
        block == HTTP_HEADER + payload
        for _, block in read_warc_reference(tmp_path / "warc")
    ] == [True, True]


def test_parse_warc_accepts_third_party_records_and_flags_corruption(spark):
    valid_record = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha1:{digest(b'abc')}\r\nContent-Length: 3"
    valid_record = valid_record.encode() + b"\r\n\r\nabc\r\n\r\n"
    parsed_df = parse_warc(
        files(
            spark,
            valid_record
            + b"litter\n"
            + valid_record.replace(b"abc", b"abd")
            + valid_record[:-5],
        )
    )
    expected = [
        ("resource", None),
        (None, "unreadable"),
        ("resource", "bad_digest"),
        ("resource", "truncated"),
    ]
    assert_same_rows(parsed_df.select("record_type", "problem"), expected)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert not convert_arc(files(spark), tmp_path / "warc").collect()
    assert not parse_warc(read_archive_files(spark, tmp_path / "warc")).collect()
