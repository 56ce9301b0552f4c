"""Benchmark contamination detection for training documents, using one suffix array per corpus shard.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every
benchmark suffix. This finds the longest exact matches and all their locations without a shuffle.
The benchmark is written to shared storage and streamed against each shard's suffix array one block at a time, so
the corpus is read and sorted only once and the benchmark never has to fit in memory.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    struct,
)

from foliolake.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    split_batches_by_bytes,
    split_terms,
    slice_texts_by_bytes,
)
from foliolake.llm.columns import temp_column_name, text_or_empty
from foliolake.llm.storage import StepScratch, open_file
from foliolake.llm.suffix_array import SEPARATOR_ID, SuffixMatches, SuffixArray

WINDOW_WORDS = 13
MIN_PERCENT = 5
BLOCK_BYTES = 2 << 20

_MATCH_SCHEMA = (
    "n_words long, hit_words array<long>, item_ids array<string>, longest_match long"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the entire item if it is shorter. Adds the columns:

    - ``n_words``: the document's word count.
    - ``hit_words``: the positions of the words covered by any matching window.
    - ``n_hit``: the number of those positions.
    - ``item_ids``: the sorted IDs, as strings, of the items with a matching window.
    - ``longest_match``: the length in words of the longest exact match starting at a matching window.
    - ``contaminated``: whether there is a match and at least ``min_percent`` percent of the words are covered.

    Null or empty text has no words, so such documents are clean and such items have no windows. Items with the
    same ID count as one, and a null ``item_id`` is treated as the empty string. Duplicate documents are preserved.
    """
    temp_name = temp_column_name("found")
    match_col = col(temp_name)
    return (
        _with_benchmark_matches(
            documents, temp_name, benchmark, window_size, block_bytes
        )
        .withColumns(
            {
                "n_words": match_col["n_words"],
                "hit_words": sort_array(match_col["hit_words"]),
                "n_hit": size(match_col["hit_words"]).cast("long"),
                "item_ids": sort_array(match_col["item_ids"]),
                "longest_match": match_col["longest_match"],
                "contaminated": _is_contaminated(match_col, min_percent),
            }
        )
        .drop(temp_name)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, and return the rest unchanged."""
    temp_name = temp_column_name("found")
    annotated_df = _with_benchmark_matches(
        documents, temp_name, benchmark, window_size, block_bytes
    )
    return annotated_df.filter(~_is_contaminated(col(temp_name), min_percent)).drop(
        temp_name
    )


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match starting at each benchmark position (``item_id``, ``item_word``), if any.

    Each row has the match ``length`` in words and one corpus location (``doc_id``, ``doc_word``). If the match
    occurs more than once, the location returned depends on how the documents are sharded.
    """
    texts_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    read_blocks = _store_benchmark_blocks(benchmark, block_bytes)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shard = _SuffixArrayShard(batch["text"])
            yield from (
                shard.longest_matches(block, batch["doc_id"]) for block in read_blocks()
            )

    shard_matches_df = texts_df.mapInArrow(
        search_partition,
        "item_id string, item_word long, length long, doc_id long, doc_word long",
    )
    longest = F.max(struct("length", "doc_id", "doc_word")).alias("longest")
    return (
        shard_matches_df.groupBy("item_id", "item_word")
        .agg(longest)
        .select("item_id", "item_word", "longest.*")
    )


def _is_contaminated(match_col: Column, min_percent: int) -> Column:
    n_hit = size(match_col["hit_words"]).cast("long")
    return (n_hit > 0) & (100 * n_hit >= min_percent * match_col["n_words"])


def _store_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Callable[[], Iterator[_BenchmarkBlock]]:
    """Write the deduplicated items and return a function that tasks call to read them in blocks of ``block_bytes``."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = benchmark.select(
        item_id.alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    files = [
        unquote(uri).rsplit("/", 1)
        for uri in StepScratch(benchmark.sparkSession).table(items_df).inputFiles()
    ]

    def read_blocks() -> Iterator[_BenchmarkBlock]:
        for directory, filename in files:
            with open_file(directory, filename) as stream:
                yield from map(
                    _BenchmarkBlock,
                    split_batches_by_bytes(
                        pq.ParquetFile(stream).iter_batches(8192), block_bytes
                    ),
                )

    return read_blocks


def _with_benchmark_matches(
    documents: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    window_size: int,
    block_bytes: int,
) -> DataFrame:
    read_blocks = _store_benchmark_blocks(benchmark, block_bytes)

    def search_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _SuffixArrayShard(texts[rows]).findings(read_blocks(), window_size)
                for rows in slice_texts_by_bytes(texts)
            ]
        )

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its result.
    return documents.withColumn(
        output_col,
        arrow_udf(search_batch, _MATCH_SCHEMA).asNondeterministic()(text_or_empty()),
    )


def _encode_with_separators(
    word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text and return the word IDs with the updated offsets."""
    return np.insert(word_ids, offsets[1:], SEPARATOR_ID), offsets + np.arange(
        len(offsets)
    )


class _BenchmarkBlock:
    """A block of benchmark items encoded as a single sequence of 1-based word IDs."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.vocabulary, word_ids, offsets = split_terms(batch["text"])
        self.words, self.bounds = _encode_with_separators(word_ids + 1, offsets)
        self.row = offsets_to_row_indices(self.bounds)
        self.ids = batch["item_id"].dictionary_encode()

    def window_lengths(self, window_size: int) -> np.ndarray:
        """Return the length of the window starting at each position, or 0 where none starts."""
        positions = np.arange(len(self.words))
        n_remaining = self.bounds[self.row + 1] - 1 - positions
        return np.where(
            (n_remaining >= window_size) | (positions == self.bounds[self.row]),
            np.minimum(n_remaining, window_size),
            0,
        )


class _SuffixArrayShard:
    """A suffix array over one shard of documents."""

    def __init__(self, texts: pa.Array) -> None:
        self._vocabulary, word_ids, offsets = split_terms(texts)
        words, self._bounds = _encode_with_separators(word_ids + 1, offsets)
        self._suffixes = SuffixArray(words)

    def findings(
        self, blocks: Iterable[_BenchmarkBlock], window_size: int
    ) -> pa.StructArray:
        """Search the shard for benchmark windows and return one ``_MATCH_SCHEMA`` struct per document."""
        n_docs = len(self._bounds) - 1
        match_lengths = np.zeros(len(self._suffixes.words), np.int64)
        pair_tables = [
            pa.table(
                {"doc": pa.array([], pa.int64()), "item": pa.array([], pa.string())}
            )
        ]
        for block in blocks:
            window_lengths = block.window_lengths(window_size)
            for matches in self._suffixes.search(
                self._in_own_numbers(block), window_size
            ):
                required_lengths = window_lengths[matches.starts]
                range_starts, range_sizes, _ = _distinct_ranges(
                    matches,
                    (required_lengths > 0) & (required_lengths <= matches.length),
                )
                match_positions = self._suffixes.order[
                    concat_ranges(range_starts, range_sizes)
                ]
                match_lengths[match_positions] = np.maximum(
                    match_lengths[match_positions], matches.length
                )
                if (is_window := required_lengths == matches.length).any():
                    doc_rows, item_indices = self._documents_and_items(
                        block, matches, is_window
                    )
                    pair_tables.append(
                        pa.table(
                            {
                                "doc": doc_rows,
                                "item": block.ids.dictionary.take(item_indices),
                            }
                        )
                    )

        starts = np.flatnonzero(match_lengths)
        positions = np.arange(len(match_lengths))
        hits = np.flatnonzero(
            np.maximum.accumulate(positions + match_lengths) > positions
        )
        max_lengths = np.zeros(n_docs, np.int64)
        np.maximum.at(max_lengths, self._row_of(starts), match_lengths[starts])
        pairs = (
            pa.concat_tables(pair_tables)
            .group_by(["doc", "item"], use_threads=False)
            .aggregate([])
            .sort_by("doc")
        )
        doc_offsets = np.searchsorted(pairs["doc"].to_numpy(), np.arange(n_docs + 1))
        fields = {
            "n_words": np.diff(self._bounds) - 1,
            "hit_words": to_list_array(
                hits - self._bounds[self._row_of(hits)],
                np.searchsorted(hits, self._bounds),
            ),
            "item_ids": to_list_array(pairs["item"].combine_chunks(), doc_offsets),
            "longest_match": max_lengths,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def longest_matches(
        self, block: _BenchmarkBlock, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        """Return the longest match for each benchmark suffix whose first word occurs in this shard."""
        positions = np.arange(len(block.words))
        ends = positions.copy()
        shard_positions = np.zeros_like(positions)
        for matches in self._suffixes.search(self._in_own_numbers(block)):
            ends[matches.starts] = matches.starts + matches.length
            shard_positions[matches.starts] = self._suffixes.order[matches.low]
        # A suffix skipped by the search inherits the remainder of the match that covers it.
        max_ends = np.maximum.accumulate(ends)
        covering_starts = np.maximum.accumulate(
            np.where(ends == max_ends, positions, 0)
        )
        lengths = max_ends - positions
        shard_positions = shard_positions[covering_starts] + positions - covering_starts
        starts = np.flatnonzero(lengths)
        item_rows = block.row[starts]
        doc_rows = self._row_of(shard_positions[starts])
        return pa.record_batch(
            {
                "item_id": block.ids.take(item_rows).dictionary_decode(),
                "item_word": starts - block.bounds[item_rows],
                "length": lengths[starts],
                "doc_id": doc_ids.take(doc_rows),
                "doc_word": shard_positions[starts] - self._bounds[doc_rows],
            }
        )

    def _in_own_numbers(self, block: _BenchmarkBlock) -> np.ndarray:
        """Map the block's words to this shard's word IDs. Out-of-vocabulary words become separators."""
        shard_word_ids = (
            pc.index_in(block.vocabulary, self._vocabulary)
            .fill_null(SEPARATOR_ID - 1)
            .to_numpy()
            + 1
        )
        return np.append(SEPARATOR_ID, shard_word_ids)[block.words]

    def _documents_and_items(
        self, block: _BenchmarkBlock, matches: SuffixMatches, mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document rows and item indices for the selected windows, deduplicated per window and document."""
        range_starts, range_sizes, window_ids = _distinct_ranges(matches, mask)
        n_docs = len(self._bounds) - 1
        occurrences = offsets_to_row_indices(
            lengths_to_offsets(range_sizes)
        ) * n_docs + self._row_of(
            self._suffixes.order[concat_ranges(range_starts, range_sizes)]
        )
        occurrence_windows, doc_rows = np.divmod(np.unique(occurrences), n_docs)
        window_offsets = np.searchsorted(
            occurrence_windows, np.arange(len(range_starts) + 1)
        )
        item_indices = block.ids.indices.to_numpy()[block.row[matches.starts[mask]]]
        window_ids, item_indices = np.unique(
            np.stack([window_ids, item_indices]), axis=1
        )
        doc_counts = np.diff(window_offsets)[window_ids]
        return doc_rows[
            concat_ranges(window_offsets[window_ids], doc_counts)
        ], np.repeat(item_indices, doc_counts)

    def _row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, side="right") - 1


def _distinct_ranges(
    matches: SuffixMatches, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate the suffix array ranges of the selected matches, since identical word sequences share a range.

    Returns the start and size of each distinct range, and the range index of each selected match.
    """
    range_starts, first_indices, inverse = np.unique(
        matches.low[mask], return_index=True, return_inverse=True
    )
    return range_starts, matches.high[mask][first_indices] - range_starts, inverse
