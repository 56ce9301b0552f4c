"""Shuffle rows to explicit task IDs as compressed columnar blocks.

Spark shuffles whole rows, padded and lightly compressed. That compression relies on adjacent rows being similar, and
degrades as each task receives fewer days. Here the rows for each task are packed into small in-memory Parquet files.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How much data a task buffers before packing it.
_MAX_BUFFER_BYTES = 32 << 20
_ROWS_PER_BATCH = 10_000


def packed_shuffle(df: DataFrame, n_tasks: int) -> DataFrame:
    """Shuffle each row to the task given by its ``_task`` column, which must be non-null and is dropped."""
    packed_df = df.mapInArrow(_pack_batches, "task INT, parcel BINARY")
    return packed_df.repartitionById(n_tasks, col("task")).mapInArrow(
        _unpack_batches, df.drop("_task").schema
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        task_ids = batch["_task"].to_numpy()
        rows = batch.drop_columns("_task")
        sort_order = np.argsort(task_ids, kind="stable")
        for row_indices in np.split(
            sort_order, np.flatnonzero(np.diff(task_ids[sort_order])) + 1
        ):
            sink = pa.BufferOutputStream()
            pq.write_table(
                pa.table(rows.take(row_indices)),
                sink,
                compression="zstd",
                write_statistics=False,
            )
            yield pa.record_batch(
                {
                    "task": task_ids[row_indices[:1]],
                    "parcel": [sink.getvalue().to_pybytes()],
                }
            )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch["parcel"]):
        yield from pq.ParquetFile(pa.BufferReader(block.as_buffer())).iter_batches(
            _ROWS_PER_BATCH, use_threads=False
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _MAX_BUFFER_BYTES:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
