"""I/O for the many small Parquet files produced by partitioning by ticker, or by index and day.

Hadoop spawns a process to set permissions on every local file and directory, and each file gets a writer with
its own buffers and configuration. That overhead far exceeds the cost of processing the rows. Here Spark still
shuffles and sorts the data, but its tasks read and write the files through Arrow.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    lit,
    nullif,
    replace,
    split,
    substr,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliolake.sources.folders import Folder
from foliolake.sources.parquet_table import NULL_PARTITION
from foliolake.sources.task_files import resolve_filesystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that Spark escapes in partition directory names.
_UNSAFE_PATH_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_ROW_GROUP_BYTES = 32 << 20
_FILES_PER_BATCH = 100
_FILES_PER_TASK = 5000
_ROWS_PER_BATCH = 10_000


def write_partitioned(
    df: DataFrame, partition_cols: Sequence[str], target_dir: Folder
) -> None:
    """Append ``df`` to ``target_dir`` in the ``partitionBy`` layout, with one Snappy file per task and partition.

    A failed job leaves partial output, so the target must be a staging directory.
    """
    if not target_dir.uri.startswith("file:"):
        df.write.mode("append").option("compression", "snappy").partitionBy(
            *partition_cols
        ).parquet(target_dir.uri)
        return
    base_path, write_id, partition_cols = (
        resolve_filesystem(target_dir.uri)[1],
        uuid.uuid4(),
        list(partition_cols),
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"part-{TaskContext.get().partitionId():05}-{write_id}"
        # Number the files because two values can map to the same directory, e.g. on a case-insensitive file system.
        for file_index, (partition_path, slices) in enumerate(
            groupby(_split_by_partition(batches, partition_cols), itemgetter(0))
        ):
            _write_file(
                f"{base_path}/{partition_path}",
                f"{prefix}.c{file_index:03}.snappy.parquet",
                map(itemgetter(1), slices),
            )
        yield from ()

    target_dir.create()
    partition_exprs = {
        column: nullif(col(column).cast("string"), lit("")) for column in partition_cols
    }
    sorted_df = df.withColumns(partition_exprs).sortWithinPartitions(*partition_cols)
    sorted_df.mapInArrow(write_batches, "written INT").write.format("noop").mode(
        "append"
    ).save()


def read_files(paths_df: DataFrame, schema: str) -> DataFrame:
    """Read the small files listed in the ``path`` column, adding each file's ``_path`` and ``_modified`` time."""
    spark_schema = StructType.fromDDL(f"{schema}, _path STRING, _modified TIMESTAMP")
    arrow_schema = to_arrow_schema(spark_schema)
    data_schema = pa.schema(list(arrow_schema)[:-2])

    def iter_file_batches(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, str, int]]:
        for uri in (
            uri for path_batch in path_batches for uri in path_batch["path"].to_pylist()
        ):
            fs, path = resolve_filesystem(uri)
            # Hadoop reports modification times in milliseconds.
            mtime_ms = fs.get_file_info(path).mtime_ns // 10**6
            with fs.open_input_file(path) as stream:
                for batch in pq.ParquetFile(stream).iter_batches(
                    _ROWS_PER_BATCH, None, data_schema.names, False
                ):
                    yield _conform_to_schema(batch, data_schema), uri, mtime_ms

    def concat_with_metadata(
        buffer: list[tuple[pa.RecordBatch, str, int]],
    ) -> list[pa.RecordBatch]:
        batches, uris, mtimes = zip(*buffer)
        batch_indices = pa.array(
            np.repeat(np.arange(len(batches)), [len(batch) for batch in batches])
        )
        metadata_cols = [
            pa.array(uris).take(batch_indices),
            pa.array(mtimes, pa.timestamp("ms", "UTC")).take(batch_indices),
        ]
        table = pa.table(
            [*pa.concat_batches(batches).columns, *metadata_cols], arrow_schema.names
        )
        return table.cast(arrow_schema).to_batches(_ROWS_PER_BATCH)

    def read_batches(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for file_batch in iter_file_batches(path_batches):
            buffer.append(file_batch)
            n_rows += len(file_batch[0])
            if len(buffer) == _FILES_PER_BATCH or n_rows >= _ROWS_PER_BATCH:
                yield from concat_with_metadata(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield from concat_with_metadata(buffer)

    return paths_df.mapInArrow(read_batches, spark_schema)


def read_partitioned(
    spark: SparkSession,
    base_dir: Folder,
    files: Sequence[str],
    schema: str,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Read ``files`` under ``base_dir`` as a Spark scan would, parsing ``partition_cols`` from their paths."""
    n_tasks = max(spark.sparkContext.defaultParallelism, len(files) // _FILES_PER_TASK)
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        n_tasks, "file"
    )
    paths_df = files_df.select(concat(lit(f"{base_dir.uri}/"), "file").alias("path"))
    df = read_files(
        paths_df,
        ", ".join(
            f"{name} {dtype}"
            for name, dtype in dtypes.items()
            if name not in partition_cols
        ),
    )

    def extract_partition_value(column: str) -> Column:
        segment = element_at(
            split("_path", "/"), partition_cols.index(column) - len(partition_cols) - 1
        )
        decoded = url_decode(
            replace(substr(segment, lit(len(column) + 2)), lit("+"), lit("%2B"))
        )
        return nullif(decoded, lit(NULL_PARTITION)).cast(dtypes[column])

    return df.withColumns(
        {column: extract_partition_value(column) for column in partition_cols}
    ).select(*dtypes)


def _conform_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Project and cast ``batch`` to ``schema``. As in a Spark scan, missing columns are filled with nulls."""
    if batch.schema == schema:
        return batch
    arrays = [
        batch[name] if name in batch.schema.names else pa.nulls(len(batch))
        for name in schema.names
    ]
    return pa.record_batch(arrays, schema.names).cast(schema)


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], partition_cols: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches at partition boundaries, yielding each relative partition path and its data columns."""
    for batch in batches:
        data_batch = batch.drop_columns(partition_cols)
        run_ends_per_col = [
            pc.run_end_encode(batch[column]).run_ends.to_pylist()
            for column in partition_cols
        ]
        ends = sorted({end for run_ends in run_ends_per_col for end in run_ends})
        starts = [0, *ends][:-1]
        partitions = (
            batch.select(partition_cols).take(pa.array(starts, pa.int32())).to_pylist()
        )
        for start, end, partition in zip(starts, ends, partitions):
            yield "/".join(
                f"{column}={_escape_partition_value(partition[column])}"
                for column in partition_cols
            ), data_batch.slice(start, end - start)


def _escape_partition_value(value: str | None) -> str:
    return (
        NULL_PARTITION
        if value is None
        else _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
    )


def _write_file(
    directory: str, file_name: str, batches: Iterator[pa.RecordBatch]
) -> None:
    """Write to a hidden temporary file, then rename it atomically, replacing any earlier task attempt's output."""
    os.makedirs(directory, exist_ok=True)
    temp_path = f"{directory}/.{uuid.uuid4().hex}"
    row_group = [next(batches)]
    n_bytes = 0
    with pa.OSFile(temp_path, "wb") as file, pq.ParquetWriter(
        file, row_group[0].schema, store_schema=False
    ) as writer:
        for batch in batches:
            if n_bytes > _ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(row_group))
                row_group, n_bytes = [], 0
            row_group.append(batch)
            n_bytes += batch.nbytes
        writer.write_table(pa.Table.from_batches(row_group))
    os.replace(temp_path, f"{directory}/{file_name}")
