"""Tests for the encoder against the reference tokenizer, the wavelet matrix against NumPy, and shard round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliolake.llm import tokenizing
from foliolake.llm.token_shards import Shard, TokenShards, write_token_shards
from foliolake.llm.tokenizing import Encoder
from foliolake.llm.wavelet import WaveletMatrix
from tests.builders import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    reference_token_ids,
    random_text,
    tokenizer_file,
)

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\xa0\u2003\0.,!'-09aIİßΣé\u0301語😀가",
    "'s",
    "'LL",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file().read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=12,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == [
        [*reference_token_ids(text), 7] for text in texts
    ]


def test_encoding_is_correct_after_word_cache_reset(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 5)
    for seed in range(3):
        assert encode_texts(encoder, [random_text(seed, 40)]) == [
            [*reference_token_ids(random_text(seed, 40)), 7]
        ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_name = "byte_bpe_50k.json"
    texts = ["Two  Spaces.\n", ""]
    assert encode_texts(
        Encoder(tokenizer_file(tokenizer_name).read_text(encoding="utf-8")), texts
    ) == [[*reference_token_ids(text, tokenizer_name), 7] for text in texts]


@pytest.mark.parametrize(
    ("length", "largest"), [(1, 0), (511, 1), (512, 5), (3000, 40), (2048, 100_000)]
)
def test_wavelet_access_rank_and_select_match_numpy(length, largest):
    ids = np.random.default_rng(length).integers(0, largest + 1, length)
    serialized = Shard(
        pa.array([None], pa.int64()), np.array([0, length]), WaveletMatrix.build(ids)
    ).to_bytes()
    matrix = Shard.from_bytes(serialized).tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_ids = np.array([0, ids[0], ids[-1], largest + 1, 2**40, -1])
    for end in (0, length // 3, length):
        assert matrix.rank(query_ids, end).tolist() == [
            np.sum(ids[:end] == token_id) for token_id in query_ids
        ]
    for token_id in query_ids.tolist():
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )


def test_shards_store_corpus_in_id_order_and_support_token_queries(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *((doc_id, random_text(doc_id, 40, 20)) for doc_id in range(60, 0, -1)),
    ]
    write_token_shards(
        documents(spark, rows), tmp_path / "a b", shard_tokens=2000, task_bytes=60_000
    )
    shards = TokenShards(spark, tmp_path / "a b")
    decoded_rows = [
        (*row[:3], np.frombuffer(row[3], "<u4").tolist())
        for row in collect_sorted(shards.documents())
    ]
    assert sort_rows((doc_id, ids) for doc_id, _, _, ids in decoded_rows) == sort_rows(
        (doc_id, [*reference_token_ids(text), 1]) for doc_id, text in rows
    )
    all_tokens = [token for *_, ids in decoded_rows for token in ids]
    assert [start for _, start, _, _ in decoded_rows] == np.cumsum(
        [0, *(n for _, _, n, _ in decoded_rows)]
    )[:-1].tolist()
    assert (
        shards.manifest.count()
        == len(list((tmp_path / "a b").glob("*.wavelet.zst")))
        > 3
    )

    assert (
        collect_sorted(shards.tokens(1500, 4500))
        == list(enumerate(all_tokens))[1500:4500]
    )
    assert collect_sorted(shards.counts([1, all_tokens[0], 70_000])) == [
        (token, all_tokens.count(token)) for token in (1, all_tokens[0], 70_000)
    ]
    assert collect_sorted(shards.occurrences(1)) == [
        (start + n - 1, doc_id, n - 1) for doc_id, start, n, _ in decoded_rows
    ]


def test_empty_corpus_writes_no_shards_and_existing_directory_is_rejected(
    spark, tmp_path
):
    assert (
        write_token_shards(documents(spark, []), tmp_path / "none")
        .documents()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), tmp_path / "none")


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 2)
    colliding_encoder = Encoder(tokenizer_file().read_text(encoding="utf-8"))
    for text in (
        random_text(0, 200),
        random_text(1, 200),
        random_text(0, 200),
        "Éclair éclair, 12 x-ray",
    ):
        assert encode_texts(colliding_encoder, [text]) == [
            [*reference_token_ids(text), 7]
        ]


def test_cached_words_skip_encoding_and_ascii_words_skip_normalization(monkeypatch):
    fresh_encoder = Encoder(tokenizer_file().read_text(encoding="utf-8"))
    calls = []
    original_encode = Encoder._whole

    def spy_encode(self, texts, tokenizer=None):
        calls.extend(
            (text, (tokenizer or self._tokenizer).normalizer is not None)
            for text in texts.to_pylist()
        )
        return original_encode(self, texts, tokenizer)

    monkeypatch.setattr(Encoder, "_whole", spy_encode)
    for text in ("Lighthouse keepers, señor.", "keepers. señor lighthouse"):
        assert encode_texts(fresh_encoder, [text]) == [[*reference_token_ids(text), 7]]
    assert calls == [("lighthouse keepers", False), ("señor", True)]
