"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Intermediate arrays use roughly 20x this much memory.
SLICE_BYTES = 4 << 20

_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    # Leading or trailing whitespace produces empty tokens, which must be dropped.
    empty_code = pc.index(encoded.dictionary, "").as_py()
    if empty_code < 0:
        return TokenizedTexts(encoded.dictionary, codes, offsets)
    empty_positions = np.flatnonzero(codes == empty_code)
    codes = np.delete(codes, empty_positions)
    vocabulary = pa.concat_arrays(
        [encoded.dictionary[:empty_code], encoded.dictionary[empty_code + 1 :]]
    )
    return TokenizedTexts(
        vocabulary,
        codes - (codes > empty_code),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z.

    The input must not contain nulls.
    """
    return split_words(translate(texts, _TERM_TRANSLATION_TABLE))


def translate(texts: pa.Array, translation_table: bytes) -> pa.Array:
    """Map each byte through the translation table, which must leave bytes above 127 unchanged."""
    data, offsets = from_binary_array(texts, np.uint8)
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    ).view(pa.string())


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows of about ``max_bytes`` each. An oversized text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying :func:`slice_texts_by_bytes` to their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose weights sum to at most ``max_weight``. A heavier item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, side="right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to Arrow-style offsets: the start of each row, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which row ``i`` holds the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string array into flat values and row offsets. Inverse of :func:`to_binary_array`."""
    array = array.cast(pa.binary())
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    byte_offsets = np.frombuffer(array.buffers()[1], np.int32)[
        array.offset : array.offset + len(array) + 1
    ]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return data, (byte_offsets - byte_offsets[0]).astype(np.int64) // data.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)
