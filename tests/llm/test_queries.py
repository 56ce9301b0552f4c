"""Tests for the checksums, digests and fold assignments that the named queries derive from operator output."""

import hashlib
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from foliolake.llm import queries
from foliolake.llm.quality import STANDARD_POLICY
from tests.builders import make_arrow_table, collect_sorted
from tests.llm.corpus import reference_token_ids, random_text

BENCHMARK_ITEMS = [(9, random_text(90, 20)), (10, random_text(91, 20))]
DOCUMENT_ROWS = [
    (1, None),
    (2, random_text(2, 49)),
    (3, random_text(3, 1500)),
    (4, "go on " * 40),
    (18, f"{BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1]}"),
]
PAGE_ROWS = [
    (1, "x" * 1000),
    (2, "x" * 1000),
    (3, "x" * 999),
    (4, "x" * 999),
    (5, None),
]
# Synthetic URLs for PAGE_ROWS, each mapped to its expected (rule, verdict).
URL_CASES = {
    "https://blog.example.com/en/1": ("example.com/en/", "block"),
    "https://WWW.example.com/en/2": ("www.example.com/en/", "allow"),
    "http://library.example.net/fr/3": ("net/fr/", "block"),
    "http://grand-casino.example.org/de/4": (None, "block"),
    "http://village-bakery.example.org/de/5": (None, "allow"),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pages = [(page_id, url, html) for (page_id, html), url in zip(PAGE_ROWS, URL_CASES)]
    pq.write_table(
        make_arrow_table("doc_id BIGINT, text STRING", DOCUMENT_ROWS),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id BIGINT, text STRING", BENCHMARK_ITEMS),
        corpus_dir / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table("page_id BIGINT, url STRING, html STRING", pages),
        corpus_dir / "pages.parquet",
    )
    return str(corpus_dir)


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_packed_pieces_include_token_id_checksum(spark, data_dir):
    encoded = [
        (doc_id, [*reference_token_ids(text), 0]) for doc_id, text in DOCUMENT_ROWS
    ]
    assert collect_sorted(
        queries.packed_pieces(spark, data_dir), "doc_id", "start", "ids_crc32"
    ) == [
        (doc_id, start, checksum(ids[start : start + 2048]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    ]


def test_token_shard_round_trip_preserves_documents_and_offsets(spark, data_dir):
    encoded = [[*reference_token_ids(text), 1] for _, text in DOCUMENT_ROWS]
    starts = accumulate(map(len, encoded), initial=0)
    assert collect_sorted(queries.token_shard_round_trip(spark, data_dir)) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(DOCUMENT_ROWS, starts, encoded)
    ]


def test_only_large_duplicate_payloads_become_revisit_records(spark, data_dir):
    actual = collect_sorted(
        queries.warc_round_trip(spark, data_dir),
        "page_id",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    record_fields = [("revisit", 2)] + [("response", None)] * 4
    digests = [
        (page_id, hashlib.sha1((html or "").encode()).hexdigest())
        for page_id, html in PAGE_ROWS
    ]
    assert actual == [digest + fields for digest, fields in zip(digests, record_fields)]


def test_benchmark_overlap_hashes_item_ids_in_lexicographic_order(spark, data_dir):
    actual = collect_sorted(
        queries.benchmark_overlap(spark, data_dir),
        "n_items",
        "items_sha256",
        "contaminated",
    )
    assert actual == [(0, hashlib.sha256(b"").hexdigest(), False)] * 4 + [
        (2, hashlib.sha256(b"10,9").hexdigest(), True)
    ]


def test_short_and_repetitive_texts_fail_base_policy(spark, data_dir):
    assert collect_sorted(
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed"), "doc_id"
    ) == [(3,)]


def test_fold_assignment_uses_crc32_of_id_string(spark):
    fold_df = spark.range(-50, 50).toDF("doc_id").filter(queries.in_fold(0, 10))
    assert collect_sorted(fold_df) == [
        (n,) for n in range(-50, 50) if zlib.crc32(str(n).encode()) % 10 == 0
    ]


def test_url_verdicts_use_rules_then_fall_back_to_classifier(spark, data_dir):
    actual = collect_sorted(
        queries.url_verdicts(spark, data_dir), "page_id", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(URL_CASES.values())


def test_document_end_positions_match_cumulative_token_counts(spark, data_dir):
    lengths = [len(reference_token_ids(text)) + 1 for _, text in DOCUMENT_ROWS]
    assert collect_sorted(queries.document_end_positions(spark, data_dir)) == [
        (end - 1, doc_id, length - 1)
        for (doc_id, _), end, length in zip(DOCUMENT_ROWS, accumulate(lengths), lengths)
    ]


def test_ablation_counts_match_verdict_reasons(spark, data_dir):
    reasons_per_doc = [
        reasons
        for _, reasons in collect_sorted(
            queries.quality_verdicts(spark, data_dir), "doc_id", "reasons"
        )
    ]
    ablations_df = queries.quality_rule_ablations(spark, data_dir).filter("in_policy")
    assert collect_sorted(ablations_df, "rule", "n_failed", "n_decided") == [
        (
            rule,
            sum(rule in reasons for reasons in reasons_per_doc),
            reasons_per_doc.count([rule]),
        )
        for rule in sorted(STANDARD_POLICY.rules)
    ]
