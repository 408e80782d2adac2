import gzip
import hashlib
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordnest.llm import archive
from recordnest.llm.archive import (
    archive_pages,
    archive_records,
    read_archive,
    restore_records,
)
from recordnest.llm.queries import archived_pages
from recordnest.llm.tables import PAGES
from recordnest.llm.warc import read_warc, write_warc
from tests.llm.corpus import make_df, records, with_clashing_columns
from tests.support import assert_same_rows, sql_rows

PAGE_SCHEMA = pa.struct(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
# Synthetic pages, some of which mimic WARC syntax.
EDGE_CASE_PAGES = [
    *[(i, f"http://copy.example/{i}", "é" * 500) for i in range(40)],
    *[(50 + i, "http://small.example/", "s" * 999) for i in range(20)],
    (80, None, None),
    (81, "", ""),
    (
        82,
        "http://a.example/x y\r\nWARC-Type: revisit",
        "﻿\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\r",
    ),
    (83, "http://a.example/😀", "<p>long</p>\n" * 100_000),
    (84, "http://twice.example/", "t" * 2000),
    (84, "http://twice.example/", "t" * 2000),
    (-1, "http://twice.example/", "t" * 2000),
    (None, "http://unnamed.example/", "t" * 2000),
]


def reference_roles(pages) -> list[tuple]:
    roles = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        role = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        roles.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), *role))
    return roles


def read_reference_records(directory: Path) -> list[tuple[dict, bytes]]:
    """Parse the WARC files in a directory independently of the reader under test."""
    stream = io.BytesIO(
        b"".join(gzip.decompress(part.read_bytes()) for part in directory.glob("*.gz"))
    )
    parsed_records = []
    while version := stream.readline():
        assert version in (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
        headers = dict(
            line.decode().rstrip("\r\n").split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        parsed_records.append((headers, stream.read(int(headers["Content-Length"]))))
        assert stream.read(4) == b"\r\n\r\n"
    return parsed_records


def build_warc_record(record_type: str, content_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\ncontent-TYPE:  {content_type}\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_with_expected_record_types(spark, tmp_path):
    make_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).write.parquet(
        PAGES.path(str(tmp_path))
    )
    assert_same_rows(
        archived_pages(spark, str(tmp_path)), reference_roles(EDGE_CASE_PAGES)
    )


def test_sample_pages_round_trip(spark, sample_data):
    assert_same_rows(
        archived_pages(spark, sample_data),
        reference_roles(sql_rows(sample_data, "FROM pages")),
    )


@pytest.mark.parametrize("broadcast_addresses", [0, 100])
def test_deduplicates_payloads_and_restores_valid_records(
    spark, tmp_path, monkeypatch, broadcast_addresses
):
    monkeypatch.setattr(archive, "BROADCAST_ADDRESSES", broadcast_addresses)
    archive_pages(
        with_clashing_columns(make_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)).withColumn(
            "payload", F.lit(1)
        ),
        str(tmp_path),
    )
    stored_payloads = [
        (headers["WARC-Target-URI"], block)
        for headers, block in read_reference_records(tmp_path / "payloads")
    ]
    payloads = {(html or "").encode() for *_, html in EDGE_CASE_PAGES}
    assert_same_rows(
        stored_payloads,
        [
            (f"urn:sha256:{hashlib.sha256(payload).hexdigest()}", payload)
            for payload in payloads
        ],
    )

    write_warc(restore_records(spark, str(tmp_path)), str(tmp_path / "restored"))
    restored = read_reference_records(tmp_path / "restored")
    blocks_by_id = {headers["WARC-Record-ID"]: block for headers, block in restored}
    assert len(restored) == len(EDGE_CASE_PAGES) == len(blocks_by_id) + 1
    for headers, block in restored:
        if headers["WARC-Type"] == "revisit":
            assert block.endswith(b"\r\n\r\n")
            block = blocks_by_id[headers["WARC-Refers-To"]]
        assert (
            headers["WARC-Payload-Digest"]
            == "sha1:" + hashlib.sha1(block.partition(b"\r\n\r\n")[2]).hexdigest()
        )


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    image = random.Random(1).randbytes(20_000)
    originals = [
        build_warc_record(
            "warcinfo", "application/warc-fields", b"software: made up\r\n"
        ),
        build_warc_record("request", "application/http", b"GET / HTTP/1.1\r\n\r\n"),
        build_warc_record(
            "response",
            "application/http",
            b"HTTP/1.1 200 OK\r\nX-Odd: \xff\xfe\r\n\r\n" + image,
        ),
        build_warc_record("response", "application/http", b"no header end"),
        build_warc_record("resource", "image/png", image),
        build_warc_record(
            "revisit", "application/http", b"HTTP/1.1 304 Not Modified\r\n\r\nstray"
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive_records(
        read_warc(spark, str(tmp_path / "crawl.warc.gz")), str(tmp_path / "archive")
    )
    restored = records(restore_records(spark, str(tmp_path / "archive")))
    assert sorted(
        row["head"] + row["payload"] + b"\r\n\r\n" for row in restored
    ) == sorted(originals)
    assert [
        block for _, block in read_reference_records(tmp_path / "archive" / "payloads")
    ].count(image) == 1


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda data: data.replace(b"hello", b"jello"), "Damaged payload"),
        (lambda data: b"", "Missing payload"),
        (lambda data: data[:-9], "ends inside a record"),
    ],
)
def test_detects_corrupt_archive(spark, tmp_path, damage, complaint):
    archive_pages(
        make_df(spark, [(1, "http://a.example/", "hello")], PAGE_SCHEMA),
        str(tmp_path / "sound"),
    )
    # Copy the archive, deliberately corrupting its payloads.
    for subdir, transform in (("headers", bytes), ("payloads", damage)):
        data = b"".join(
            gzip.decompress(part.read_bytes())
            for part in (tmp_path / "sound" / subdir).glob("*.gz")
        )
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "part.gz").write_bytes(gzip.compress(transform(data)))
    with pytest.raises(Exception, match=complaint):
        read_archive(spark, str(tmp_path)).collect()


def test_raises_on_payload_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive,
        "_address",
        lambda payload: F.length(payload).cast("string").alias("address"),
    )
    with pytest.raises(ValueError, match="Different payloads share a digest"):
        archive_pages(
            make_df(spark, [(1, None, "one"), (2, None, "two")], PAGE_SCHEMA),
            str(tmp_path),
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert records(read_archive(spark, str(tmp_path))) == []
