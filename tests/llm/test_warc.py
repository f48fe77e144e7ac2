"""Tests for WARC archive round trips and file format compatibility with other readers."""

import base64
import hashlib
import struct

import pyarrow as pa
import pytest
import zstandard

from chronoledger.llm.seekable import SeekableReader, SeekableWriter
from chronoledger.llm.warc import ArchiveLayout, read_archive, read_index, write_archive
from chronoledger.llm.warc_records import build_page_record, parse_page_record
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support.comparing import values

PAGE_SCHEMA = "page_id long, url string, html string"

# All pages are synthetic. One contains WARC delimiters, and one URL attempts header injection.
PAGE_ROWS = [
    (9, "http://a.test/copy", "<p>é😀</p>"),
    (3, "http://a.test/é", "<p>é😀</p>"),
    (None, "http://a.test/unnamed", "<p>é😀</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://a.test/a b\r\nPage-ID: 0",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0",
    ),
    (7, "http://a.test/long", prose(0, 200_000)),
    *[(8, "http://a.test/twice", "twice")] * 2,
    *((n, f"http://a.test/{n}", prose(n % 40)) for n in range(100, 160)),
]


@pytest.fixture(scope="module")
def archive(spark_at_scale, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    pages = with_conflicting_columns(
        table(spark_at_scale, PAGE_SCHEMA, PAGE_ROWS), "digest", "payload", "original"
    )
    write_archive(
        pages, str(path), layout=ArchiveLayout(frame_bytes=3000, bundle_bytes=4000)
    )
    return path


def test_pages_round_trip_as_response_or_revisit_of_min_page_id(spark, archive):
    records = read_archive(spark, str(archive)).collect()
    assert len(records) == len(PAGE_ROWS)
    records_by_page_id = {record.page_id: record for record in records}
    for page_id, url, html in PAGE_ROWS:
        record, payload = records_by_page_id[page_id], (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in PAGE_ROWS
            if other_id and (other_html or "") == (html or "")
        )
        assert record.url == (
            "http://a.test/a%20b%0D%0APage-ID:%200" if page_id == 6 else url
        )
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
        assert (record.record_type, record.refers_to, record.payload) == (
            ("response", None, payload)
            if page_id == original_id
            else ("revisit", original_id, None)
        )


def test_reads_individual_records_by_page_id(spark, archive):
    filtered_index = read_index(spark, str(archive)).where("page_id IN (3, 120)")
    assert values(
        read_archive(spark, str(archive), filtered_index), "page_id", "string(payload)"
    ) == [
        (3, "<p>é😀</p>"),
        (120, prose(0)),
    ]


def test_bundles_are_valid_zstandard_streams_of_warc_records(archive):
    bundles = list((archive / "bundles").glob("*.warc.zst"))
    assert len(bundles) > 2
    page_count = 0
    for bundle in bundles:
        with zstandard.open(bundle) as stream:
            content = stream.read()
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert content.endswith(b"\r\n\r\n")
        page_count += content.count(b"\r\nWARC-Payload-Digest: sha1:")
    assert page_count == len(PAGE_ROWS)


def test_seek_table_allows_random_access_to_frames():
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, frame_bytes=6)
    positions = [
        writer.add(record) for record in (b"abc", b"def", b"a long record", b"g")
    ]
    writer.finish()
    content = sink.getvalue().to_pybytes()
    assert positions == [(0, 0), (0, 3), (1, 0), (2, 0)]
    assert content[-9:] == struct.pack("<IBI", 3, 0, 0x8F92EAB1)
    # Intentionally corrupt the first frame to verify that the second is read independently.
    assert (
        SeekableReader(pa.BufferReader(b"????" + content[4:])).frame(1)
        == b"a long record"
    )
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))


def test_payload_digest_mismatch_raises():
    page = {
        "record_id": "<r>",
        "page_id": 0,
        "url": "",
        "original": None,
        "payload_bytes": 1,
    }
    with pytest.raises(ValueError, match="digest"):
        parse_page_record(
            build_page_record({**page, "payload": b"x", "digest": bytes(20)}, "2020")
        )


def test_small_payloads_are_not_deduplicated_and_orphaned_bundles_are_ignored(
    spark, tmp_path
):
    rows = [(0, "", "ab"), (1, "", "ab"), (2, "", "abc"), (3, "", "abc")]
    write_archive(table(spark, PAGE_SCHEMA, rows), str(tmp_path), min_revisit_bytes=3)
    (tmp_path / "bundles" / "left-by-a-lost-task.warc.zst").write_bytes(b"cut off")
    assert values(read_archive(spark, str(tmp_path)), "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
