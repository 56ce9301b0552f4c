"""Store a tokenized corpus in shard files that support reading, counting and searching token ids.

A shard is a single Zstandard frame containing a header, document ids and offsets, and the bit-planes of a
:class:`~foliolake.llm.wavelet.WaveletMatrix`. A Parquet table called ``manifest`` lists the shards and
their start positions in the corpus. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from foliolake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from foliolake.llm.columns import document_key, text_or_empty
from foliolake.llm.storage import (
    StepScratch,
    open_file,
    repartition_by_row_count,
    write_file,
)
from foliolake.llm.tokenizing import TOKEN_ID, Encoder, broadcast_tokenizer
from foliolake.llm.wavelet import WaveletMatrix
from foliolake.operators.running_totals import with_running_totals
from foliolake.sources.folders import Folder, OwnedFolder

_MAGIC = b"WAVELET1"
# Header layout: magic bytes, document count, token count, bit-plane count.
_HEADER = "<8sQQQ"
_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. Document ``doc_ids[i]`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        sections = [
            struct.pack(
                _HEADER,
                _MAGIC,
                len(self.doc_ids),
                self.tokens.length,
                len(self.tokens.planes),
            ),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            self.bounds.astype("<i8").tobytes(),
            self.tokens.planes.tobytes(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
        ]
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(sections)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        stream = pa.BufferReader(zstandard.ZstdDecompressor().decompress(content))
        magic, n_docs, n_tokens, n_planes = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        doc_ids = np.frombuffer(stream.read(8 * n_docs), "<i8")
        offsets = np.frombuffer(stream.read(8 * (n_docs + 1)), "<i8")
        planes = np.frombuffer(
            stream.read(n_planes * WaveletMatrix.plane_bytes(n_tokens)), np.uint8
        )
        is_null = np.frombuffer(stream.read(n_docs), bool)
        return cls(
            pa.array(doc_ids, mask=is_null),
            offsets,
            WaveletMatrix(planes.reshape(n_planes, -1), n_tokens),
        )


def write_token_shards(
    documents: DataFrame,
    location: str,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    shard_tokens: int = 3_000_000,
    task_bytes: int = 64 << 20,
) -> TokenShards:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    A null or empty text encodes to just ``end_id``. Rows with duplicate ids are all written, ordered by a hash of
    their text, and null ids sort last. Each task encodes about ``task_bytes`` of text and flushes a shard once it
    reaches ``shard_tokens`` tokens. Documents never span shards.
    """
    spark = documents.sparkSession
    folder = OwnedFolder(spark, location).uri
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    n_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(
            _encode_shards(
                batches,
                lambda: Encoder(tokenizer_broadcast.value),
                end_id,
                shard_tokens,
            )
        ):
            file_name = write_file(
                folder,
                f"tokens-{partition_id:06d}-{shard_index:04d}",
                ".wavelet.zst",
                shard.to_bytes(),
            )
            row = {
                "task": partition_id,
                "number": shard_index,
                "file": file_name,
                "n_tokens": shard.tokens.length,
            }
            yield pa.RecordBatch.from_pylist([row])

    n_tasks = max(1, math.ceil(n_bytes / task_bytes))
    sorted_texts = texts.repartitionByRange(
        n_tasks, document_key()
    ).sortWithinPartitions(document_key())
    scratch = StepScratch(spark)
    shard_files = scratch.table(
        sorted_texts.mapInArrow(
            write_partition, "task long, number long, file string, n_tokens long"
        )
    )
    shard_ends = with_running_totals(
        shard_files, [], "number", col("task"), {"end": col("n_tokens")}
    )
    manifest = shard_ends.select(
        "file", (col("end") - col("n_tokens")).alias("start"), "n_tokens"
    )
    manifest.write.parquet(f"{folder}/manifest")
    scratch.clear()
    return TokenShards(spark, folder)


class TokenShards:
    """Reads a folder written by :func:`write_token_shards`. Positions are zero-based token offsets in the corpus."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location).uri
        self.manifest = spark.read.schema(
            "file string, start long, n_tokens long"
        ).parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start`` position, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_documents(shard: Shard, shard_start: int) -> dict:
            token_ids = to_binary_array(
                shard.tokens.decode().astype(TOKEN_ID), shard.bounds
            )
            starts = shard_start + shard.bounds[:-1]
            lengths = np.diff(shard.bounds)
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": token_ids,
            }

        return self._each_shard(
            self.manifest,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, end)``, reading only the overlapping shards."""

        def read_tokens(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.tokens.length)
            )
            return {
                "position": shard_start + positions,
                "token_id": shard.tokens.access(positions),
            }

        overlapping_shards = self.manifest.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._each_shard(
            overlapping_shards, read_tokens, "position long, token_id long"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences (``n``) of each ``token_id`` using only wavelet rank queries."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, shard_start: int) -> dict:
            return {
                "token_id": unique_ids,
                "n": shard.tokens.rank(unique_ids, shard.tokens.length),
            }

        shard_counts = self._each_shard(
            self.manifest, count_tokens, "token_id long, n long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of the token, with its ``doc_id`` and its ``offset`` in that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.tokens.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            offsets = positions - shard.bounds[doc_indices]
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._each_shard(
            self.manifest, find_occurrences, "position long, doc_id long, offset long"
        )

    def _each_shard(
        self, shards: DataFrame, shard_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        folder = self._folder

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_file(folder, entry["file"]) as file:
                    yield pa.record_batch(
                        shard_fn(Shard.from_bytes(file.read()), entry["start"])
                    )

        return repartition_by_row_count(shards, _SHARDS_PER_TASK).mapInArrow(
            process_partition, schema
        )


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder_factory: Callable[[], Encoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    """Tokenize the documents in input order and group them into shards."""
    encoder, buffer = None, []

    def flush_shard() -> Shard:
        doc_ids, lengths, token_ids = zip(*buffer)
        buffer.clear()
        tokens = WaveletMatrix.build(np.concatenate(token_ids))
        return Shard(
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            tokens,
        )

    for batch in split_batches_by_bytes(batches, shard_tokens):
        encoder = encoder or encoder_factory()
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        buffer.append((batch["doc_id"], np.diff(offsets), token_ids))
        if sum(len(part[-1]) for part in buffer) >= shard_tokens:
            yield flush_shard()
    if buffer:
        yield flush_shard()
