"""Sequence packing: fit documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of bounded size,
each representative of the whole corpus, and :mod:`foliolake.llm.bins` packs every group in a separate task.
Only lengths are shuffled to those tasks, and partitioning costs at most one extra sequence per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from foliolake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_batches_by_bytes,
)
from foliolake.llm.bins import pack_best_fit_decreasing, improve_packing
from foliolake.llm.columns import temp_column_name, text_or_empty
from foliolake.llm.storage import StepScratch, hint_document_join
from foliolake.llm.tokenizing import Encoder, broadcast_tokenizer

SEQUENCE_LENGTH = 2048


def chunk_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only ``eos_id``.
    Duplicate rows and rows with a null id are chunked like any other.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, doc_offsets = encoder.encode(batch["text"], eos_id)
            first_pieces = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
            row_indices = offsets_to_row_indices(first_pieces)
            piece_indices = np.arange(len(row_indices)) - first_pieces[row_indices]
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            columns = [
                batch["doc_id"].take(row_indices),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                np.diff(piece_offsets),
            ]
            yield pa.record_batch(
                [*columns, to_binary_array(ids, piece_offsets)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, group_size: int = 100_000
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Pieces are contiguous from offset 0.

    Every row must have a ``length`` from 1 to ``capacity``. Rows of equal length are assigned in input
    order. ``group_size`` is the approximate number of pieces packed per task.
    """
    row_id_col = temp_column_name("serial")
    indexed_pieces = StepScratch(pieces.sparkSession).table(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    n_groups = max(1, math.ceil(indexed_pieces.count() / group_size))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), (row_id_col, "ascending")])
        sequences, offsets = _assign_sequence_offsets(
            group["length"].to_numpy(), capacity
        )
        return pa.table(
            {
                row_id_col: group[row_id_col],
                "sequence_id": (key[0].as_py() << 32) + sequences,
                "offset": offsets,
            }
        )

    assignments = (
        indexed_pieces.select(
            pmod(xxhash64(row_id_col), lit(n_groups)).alias("group"),
            row_id_col,
            "length",
        )
        .groupBy("group")
        .applyInArrow(pack_group, f"{row_id_col} long, sequence_id long, offset long")
    )
    return (
        indexed_pieces.drop("sequence_id", "offset")
        .join(hint_document_join(assignments), row_id_col)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_sequence_offsets(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece. ``lengths`` must be sorted in ascending order."""
    if not 1 <= lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    bins = improve_packing(
        pack_best_fit_decreasing(lengths.tolist(), capacity), capacity
    )
    packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_starts = lengths_to_offsets(np.array([len(pieces) for pieces in bins]))
    sequences = offsets_to_row_indices(bin_starts)
    global_offsets = lengths_to_offsets(packed_lengths)
    length_order = np.argsort(packed_lengths, kind="stable")
    return (
        sequences[length_order],
        (global_offsets[:-1] - global_offsets[bin_starts[sequences]])[length_order],
    )
