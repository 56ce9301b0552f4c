"""Scratch storage for intermediate tables, and helpers for tasks that read and write custom file formats."""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from foliolake.session import scoped_settings
from foliolake.sources.scratch import Scratch

STEP_SETTINGS = {
    # Shuffle files are not reused once a step's table is written, so keep only one step's on disk at a time.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both sides of every join grow with the corpus, so disable broadcasts to get the same plan at any scale.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# For tables with multi-megabyte rows, which Parquet would otherwise buffer hundreds or thousands at a time.
WIDE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


class StepScratch(Scratch):
    """Scratch tables for steps whose shuffles are about as large as the corpus."""

    def __init__(
        self, spark: SparkSession, settings: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark)
        self._session = spark
        self._settings = {**STEP_SETTINGS, **(settings or {})}
        self.n_tasks: int | None = None

    def size_for(self, total_work: int, work_per_task: int) -> None:
        """Set the output partition (and file) count for later steps from the workload, with at least one per core."""
        self.n_tasks = max(
            self._session.sparkContext.defaultParallelism,
            math.ceil(total_work / work_per_task),
        )

    def table(self, df: DataFrame) -> DataFrame:
        with scoped_settings(self._session, self._settings):
            return super().table(df.coalesce(self.n_tasks) if self.n_tasks else df)


def hint_document_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a narrow per-document table, to avoid broadcasting it or sorting the texts."""
    return df.hint("shuffle_hash")


def repartition_by_row_count(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition a small materialised table whose rows are expensive to process, such as a list of files."""
    return df.repartition(max(1, math.ceil(df.count() / rows_per_task)))


def write_file(folder: str, stem: str, suffix: str, content: bytes) -> str:
    """Write the content to a file in the folder and return the file name.

    Writes are atomic and file names include a content hash, so a retried or speculative task never changes a file
    reported by another attempt. Readers use only the file names that Spark committed.
    """
    fs, path = _resolve_filesystem(folder)
    name = f"{stem}-{hashlib.blake2b(content, digest_size=8).hexdigest()}{suffix}"
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{name}")
    return name


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file in the folder for random-access reads."""
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
