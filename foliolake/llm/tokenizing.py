"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from foliolake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    to_list_array,
    split_words,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_ID = np.dtype("<u4")

_CACHED_WORDS = 1_000_000
_SLOT_BITS = 22
_WORDS_PER_CALL = 256
_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_MARKS = [".", ","]
_PROBE_TEXT = "The  QUICK\tfox's 12 Éclairs, naïve.\r\n\nYes, ok.. x-ray 語。 (END). "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a vocabulary file, by default the one in ``TOKENIZER_DIR``, and broadcast it to the executors."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A tokenizer that lowercases, drops whitespace and uses an end-of-word suffix encodes each word independently,
    so each distinct word is encoded once and cached. Any other tokenizer falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self._slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._for_ascii = self._bare_model() if suffix else self._tokenizer
        probe = pa.array([_PROBE_TEXT])
        self._by_word = bool(suffix) and np.array_equal(
            self._word_by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        ids, offsets = (
            self._word_by_word(texts) if self._by_word else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _bare_model(self) -> Tokenizer:
        """Return a tokenizer for a-z words that skips preprocessing, or the full one if that would change the ids."""
        bare = Tokenizer(self._tokenizer.model)
        tokenizer = self._tokenizer
        bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        words = [
            string.ascii_lowercase * 8,
            *map("".join, product(string.ascii_lowercase, repeat=2)),
        ]
        probe = pa.array([" ".join(words)])
        has_added_words = any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_equivalent = not has_added_words and np.array_equal(
            self._whole(probe, bare)[0], self._whole(probe)[0]
        )
        return bare if is_equivalent else tokenizer

    def _whole(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        lengths = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL].to_pylist()
            for encoding in (tokenizer or self._tokenizer).encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return np.array(ids, TOKEN_ID), lengths_to_offsets(np.array(lengths, np.int64))

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, text_offsets = split_words(texts.cast(pa.string()))
        # Normalize "Word", "word" and "word," to one stem, which leaves far fewer distinct words to encode.
        last_char = pc.utf8_slice_codeunits(words, -1)
        ends_with_punct = pc.is_in(last_char, pa.array(_PUNCTUATION_MARKS))
        stems = pc.if_else(
            ends_with_punct, pc.utf8_slice_codeunits(words, 0, -1), words
        )
        is_alpha = pc.utf8_is_alpha(stems)
        normalized = pc.if_else(is_alpha, pc.ascii_lower(stems), words)
        trailing_punct = pc.if_else(pc.and_(is_alpha, ends_with_punct), last_char, "")
        part_ids = self._look_up(pa.concat_arrays([normalized, trailing_punct]))
        word_ids = pc.binary_join_element_wise(
            part_ids[: len(words)], part_ids[len(words) :], b""
        )
        ids, word_offsets = from_binary_array(word_ids.take(word_indices), TOKEN_ID)
        return ids, word_offsets[text_offsets]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding only the cache misses."""
        if len(self._known) > _CACHED_WORDS:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
            self._slots.fill(-1)
        # Direct-mapped cache: a slot points to the last word hashed to it, so lookup cost is independent of cache size.
        slots = _hashes(words) >> np.uint64(64 - _SLOT_BITS)
        indices = self._slots[slots]
        is_cached = pc.equal(
            self._known.take(pa.array(indices, mask=indices < 0)), words
        ).fill_null(False)
        misses = np.flatnonzero(~is_cached.to_numpy(zero_copy_only=False))
        dict_encoded = words.take(misses).dictionary_encode()
        uncached = dict_encoded.dictionary
        is_alpha = pc.utf8_is_alpha(uncached).to_numpy(zero_copy_only=False)
        is_ascii = pc.and_(
            pc.ascii_is_alpha(uncached), pc.ascii_is_lower(uncached)
        ).to_numpy(zero_copy_only=False)
        groups = [
            np.flatnonzero(mask) for mask in (is_ascii, is_alpha & ~is_ascii, ~is_alpha)
        ]
        ascii_words, alpha_words, other_words = map(uncached.take, groups)
        new_indices = np.empty(len(uncached), np.int32)
        new_indices[np.concatenate(groups)] = len(self._known) + np.arange(
            len(uncached)
        )
        self._slots[slots[misses]] = indices[misses] = new_indices[
            dict_encoded.indices.to_numpy()
        ]
        new_ids = [
            self._plain_words(ascii_words, self._for_ascii),
            self._plain_words(alpha_words, self._tokenizer),
        ]
        self._known = pa.concat_arrays(
            [self._known, ascii_words, alpha_words, other_words]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *new_ids, to_binary_array(*self._whole(other_words))]
        )
        return self._known_ids.take(indices)

    def _plain_words(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Encode alphabetic words in space-joined batches, then split the ids at the end-of-word tokens."""
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids, _ = self._whole(
                pc.binary_join(to_list_array(batch, np.array([0, len(batch)])), " "),
                tokenizer,
            )
            offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
            is_aligned = len(offsets) == len(batch) + 1
            encoded.append(
                to_binary_array(ids, offsets)
                if is_aligned
                else to_binary_array(*self._whole(batch))
            )
        return pa.concat_arrays(encoded)


def _hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word from its length and its first and last eight bytes."""
    data, offsets = from_binary_array(words, np.uint8)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    mask = _BYTE_MASKS[np.minimum(lengths, 8)]
    prefix = windows[starts] & mask
    suffix = windows[starts + np.maximum(lengths - 8, 0)] & mask
    mixed = (
        prefix * _HASH_MULTIPLIER + suffix + lengths.astype(np.uint64)
    ) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER
