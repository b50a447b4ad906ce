"""WARC round-trip tests with payloads that contain embedded records. All pages are synthetic."""

import gzip
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from wellpulse.llm.warc import (
    page_records,
    read_archives,
    resolve_revisits,
    write_archives,
)


def record(block: str, record_type: str = "resource", length: int | None = None) -> str:
    size = len(block.encode()) if length is None else length
    headers = f"WARC-Type: {record_type}\r\nWARC-Record-ID: <urn:page:666>\r\ncontent-length: {size}\r\n"
    return f"WARC/1.0\r\n{headers}\r\n{block}\r\n\r\n"


def round_trip(spark, archive_dir, rows, **options):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    write_archives(with_conflicting_columns(pages_df), str(archive_dir))
    records_df = page_records(read_archives(spark, str(archive_dir), **options))
    return resolve_revisits(records_df, payload=F.col("payload")).collect()


@pytest.mark.parametrize("split_bytes", [700, 2**20])
def test_round_trip_preserves_pages_and_ignores_embedded_records(
    spark, tmp_path, split_bytes
):
    large_html = "é" * 500
    borderline_html = "y" * 999
    htmls = [
        None,
        "",
        "\r\n\r\n",
        "WARC/1.1\r\n",
        record("a") * 30,
        record(record(record("b"))),
    ]
    # Embedded records that end exactly at the outer record's boundary, or far past the end of file.
    htmls += [f"\r\n\r\n{record('c')[:-4]}", record("d", length=10**12), "z" * 9_000]
    htmls += [large_html, large_html, large_html, borderline_html, borderline_html]
    rows = [(i, f"http://site.test/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        (20, None, "x"),
        (20, None, "x"),
        (None, "a\r\nWARC-Type: revisit", large_html),
    ]
    records = round_trip(spark, tmp_path / "an archive", rows, split_bytes=split_bytes)

    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert Counter((row.page_id, row.payload) for row in records) == expected
    revisits = [
        row for row in records if (row.record_type, row.refers_to) != ("response", None)
    ]
    assert sorted(
        (row.page_id, row.record_type, row.refers_to) for row in revisits
    ) == [
        (9, "revisit", 11),
        (10, "revisit", 11),
    ]
    urls = {row.page_id: row.url for row in records}
    assert [urls[3], urls[20]] == ["http://site.test/3", "about:blank"]
    assert urls[None] == "a%0D%0AWARC-Type: revisit"


def test_round_trip_with_long_url_and_page(spark, tmp_path):
    rows = [(1, "u" * 300_000, "h" * 600_000), (2, "u", "h")]
    records = round_trip(spark, tmp_path / "archive", rows, split_bytes=2**17)
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == rows
    )


def test_round_trip_with_empty_table(spark, tmp_path):
    assert round_trip(spark, tmp_path / "archive", []) == []


@pytest.mark.parametrize("split_bytes", [1_000, 2**20])
def test_reads_gzipped_records_and_ignores_embedded_gzip_members(
    spark, tmp_path, split_bytes
):
    embedded = gzip.compress(record("quoted").encode()) * 40
    payloads = [
        b"",
        embedded,
        b"plain" * 900,
        random.Random(1).randbytes(70_000),
        embedded,
        b"last",
    ]
    members = [
        gzip.compress(
            record("", length=len(p))[:-4].encode() + p + b"\r\n\r\n",
            int(p != embedded),
        )
        for p in payloads
    ]
    assert embedded in members[1]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(members) + gzip.compress(b""))
    # Deliberately truncated archive.
    (tmp_path / "cut.warc.gz").write_bytes(members[0] + members[1][:-3])
    records = read_archives(spark, str(tmp_path), split_bytes).collect()
    offsets = accumulate(map(len, members[:-1]), initial=0)
    assert sorted(
        (r.path.rpartition("/")[2], r.offset, r.payload) for r in records
    ) == [
        ("cut.warc.gz", 0, b""),
        ("cut.warc.gz", len(members[0]), None),
        *(("whole.warc.gz", *row) for row in zip(offsets, payloads, strict=True)),
    ]
    assert [r.record_type for r in records if r.payload is None] == ["damaged"]


def test_reports_corrupt_records_as_damaged(spark, tmp_path):
    # Deliberately corrupted archives.
    valid_record = record("first", "warcinfo")
    (tmp_path / "cut.warc").write_bytes((valid_record + record("second")[:-7]).encode())
    (tmp_path / "other.warc").write_bytes(f"no archive\n{valid_record}".encode())
    records = read_archives(spark, str(tmp_path), split_bytes=64).collect()
    assert sorted(
        (r.path.rpartition("/")[2], r.offset, r.record_type) for r in records
    ) == [
        ("cut.warc", 0, "warcinfo"),
        ("cut.warc", len(valid_record), "damaged"),
        ("other.warc", 0, "damaged"),
    ]
