"""Tests for the WARC archive round trip, file format, and lookup by record ID."""

import hashlib
import io
from datetime import datetime, timezone

import pytest
import zstandard

from foliolake.llm.warc import Archive, parse_records, write_archive
from tests.builders import frame, collect_sorted
from tests.llm.corpus import sort_rows, random_text, with_colliding_columns

# TRICKY is a synthetic payload that mimics the boundary between two WARC records.
LARGE = "é" * 500
SMALL = "x" * 999
TRICKY = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGE_ROWS = [
    *((page_id, f"http://a/{page_id}", LARGE) for page_id in (3, 9, 5, 5, None)),
    *((page_id, "http://b/", SMALL) for page_id in (10, 11)),
    (12, None, None),
    (13, "http://c/ é\r\nEvil: 1", TRICKY),
    (14, "", ""),
    *(
        (page_id, "http://d/", random_text(page_id, 30_000 if page_id == 20 else 300))
        for page_id in range(20, 60)
    ),
]


def pages(spark, rows):
    return with_colliding_columns(
        frame(spark, "page_id BIGINT, url STRING, html STRING", rows).repartition(2)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    warc_date = datetime(2024, 6, 12, 18, tzinfo=timezone.utc)
    write_archive(
        pages(spark, PAGE_ROWS),
        archive_dir,
        warc_date,
        frame_bytes=4000,
        bundle_bytes=6000,
    )
    return archive_dir


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(spark, folder):
    expected = []
    for page_id, _, html in PAGE_ROWS:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 9
        record_fields = (
            ("revisit", 9, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_sorted(Archive(spark, folder).records(), *columns) == sort_rows(
        expected
    )


def test_bundles_decompress_to_plain_warc_with_standard_zstd_reader(folder):
    bundles = [file.read_bytes() for file in folder.glob("*.warc.zst")]
    assert len(bundles) > 2 and all(
        bundle.endswith(bytes.fromhex("b1ea928f")) for bundle in bundles
    )
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(b"".join(bundles)), read_across_frames=True)
        .read()
    )
    assert (
        content.startswith(b"WARC/1.1\r\nWARC-Type: ")
        and b"WARC-Date: 2024-06-12T18:00:00Z" in content
    )
    urls = {record["page_id"]: record["url"] for record in parse_records(content)}
    assert (urls[12], urls[13], len(urls)) == (
        "about:blank",
        "http://c/%20%C3%A9%0D%0AEvil:%201",
        len(PAGE_ROWS) - 1,
    )
    # Deliberately corrupt the payloads to trigger a digest mismatch.
    with pytest.raises(ValueError, match="does not match its digest"):
        list(parse_records(content.replace(SMALL.encode(), b"y" * 999)))


def test_revisit_record_resolves_to_original_payload_via_index(spark, folder):
    archive = Archive(spark, folder)
    fetched_df = archive.fetch(archive.index.filter("page_id IN (5, 33)"))
    assert collect_sorted(fetched_df, "page_id", "payload") == [
        (5, None),
        (33, random_text(33, 300).encode()),
    ]
    original_df = archive.fetch(fetched_df.selectExpr("refers_to_record AS record_id"))
    assert collect_sorted(original_df, "page_id", "payload") == [(9, LARGE.encode())]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(pages(spark, []), tmp_path / "none").records().isEmpty()
