"""Table that is range-clustered by bucket into files of a target size, with file-level rewrites.

Every commit includes a manifest with the min and max bucket of each file. An update prunes files using the
manifest, scans the key columns of the remaining candidates, and rewrites only the files with matching keys. Its
cost therefore scales with file size rather than daily partition size. Files missing from the manifest are never pruned.

Rows retained from a large file are not shuffled: the task that reads the file rewrites them. New rows go to a
separate file, and small files are compacted once a partition has accumulated enough of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from foliolake.sources.commits import NEW_FILES_DIR, folder_of
from foliolake.sources.file_cuts import (
    TASK_BYTES,
    VALUE_BYTES,
    repartition_by_file_range,
    with_row_sizes,
)
from foliolake.sources.folders import Folder
from foliolake.sources.parquet_table import ParquetTable, partition_expr

# Uncompressed size of the rows in one file. The Parquet file on disk is 3 to 10 times smaller.
TARGET_FILE_BYTES = 512 << 20

_MANIFEST_DIR = "manifest"
_MANIFEST_SCHEMA = "file STRING, partition ARRAY<STRING>, first_bucket STRING, last_bucket STRING, n_rows BIGINT, n_bytes BIGINT"
_SMALL_FILES_PER_FOLDER = 4
# Below this on-disk size, shuffling a file's rows is cheaper than keeping an extra file.
_THINNED_FILE_BYTES = 64 << 10


class ClusteredTable(ParquetTable):
    """Table clustered by ``bucket`` into files of about ``file_bytes``. The target size may change between writes."""

    _compression = "zstd"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Mapping[str, Column] | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        if file_bytes < 1:
            raise ValueError(f"The size of a file must be positive, not {file_bytes}")
        super().__init__(spark, path, schema, partition_by)
        self._file_bytes = file_bytes

    def manifest(self) -> DataFrame:
        """Return the bucket range, row count and size of each active file written by this table."""
        manifest_dir = self.log.entry(self.log.last()) / _MANIFEST_DIR
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            *[manifest_dir.uri] if manifest_dir.exists() else []
        )

    def _dealt(self, df: DataFrame, input_dfs: Sequence[DataFrame]) -> DataFrame:
        sized_dfs = [
            input_df if "n_bytes" in input_df.columns else with_row_sizes(input_df)
            for input_df in input_dfs
        ]
        partition_cols = [expr.alias(name) for name, expr in self._partition_by.items()]
        sizes = reduce(
            DataFrame.union,
            [sized.select(*partition_cols, "bucket", "n_bytes") for sized in sized_dfs],
        )
        return repartition_by_file_range(df, sizes, self.levels, self._file_bytes)

    def _like(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return (
            with_row_sizes(df)
            .groupBy(*dict.fromkeys(["bucket", *key_cols]))
            .agg(F.sum("n_bytes").alias("n_bytes"))
        )

    def _ordered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.levels, "bucket")

    def _describe(
        self,
        staging_dir: Folder,
        new: Sequence[str],
        replaced: Collection[str],
        keys: DataFrame | None,
    ) -> None:
        entries = self.manifest()
        if replaced:
            entries = entries.join(
                self.spark.createDataFrame(pa.table({"file": list(replaced)})),
                "file",
                "left_anti",
            )
        if new:
            new_df = self._scan([""], staging_dir / NEW_FILES_DIR)
            # Pre-aggregate by bucket, because Spark would sort all rows to compute the min and max of a string column.
            counts = new_df.groupBy(
                "_metadata.file_path", "_metadata.file_size", *self.levels, "bucket"
            ).count()
            file_stats = counts.groupBy(
                self._relative_path(), partition_expr(map(col, self.levels))
            ).agg(
                F.min(_clustering_key()),
                F.max(_clustering_key()),
                F.sum("count"),
                F.max("file_size"),
            )
            entries = entries.union(file_stats)
        entries.coalesce(self.spark.sparkContext.defaultParallelism).write.parquet(
            (staging_dir / _MANIFEST_DIR).uri
        )

    def _files_near(self, keys: DataFrame) -> list[str]:
        return self._in_range(super()._files_near(keys), keys)

    def _files_to_rewrite(self, keys: DataFrame) -> tuple[list[str], list[str]]:
        candidates = super()._files_near(keys)
        matched = self._files_holding(keys, self._in_range(candidates, keys))
        # A task merges the files it reads from one partition, which would exceed a small target file size.
        can_skip_shuffle = self._file_bytes >= TASK_BYTES
        large_files = {
            file
            for file in matched
            if can_skip_shuffle and (self.folder / file).size() >= _THINNED_FILE_BYTES
        }
        small_files = [file for file in matched if file not in large_files]
        rewritten_dirs = set(map(folder_of, small_files))
        to_compact = self._due_for_merging(
            [file for file in candidates if folder_of(file) not in rewritten_dirs]
        )
        return small_files + to_compact, sorted(large_files - set(to_compact))

    def _in_range(self, files: list[str], keys: DataFrame) -> list[str]:
        """Prune files whose bucket range contains none of the keys. Skipped if each partition has only one file."""
        if not _find_compaction_candidates(files, 2):
            return files
        lookup = keys.select(
            partition_expr(self._partition_by.values()),
            _clustering_key().alias("bucket"),
        ).distinct()
        entries = self._entries(files)
        matches = entries.join(lookup, "partition").filter(
            "bucket BETWEEN first_bucket AND last_bucket"
        )
        pruned = {
            row["file"]
            for row in entries.select("file").subtract(matches.select("file")).collect()
        }
        return [file for file in files if file not in pruned]

    def _due_for_merging(self, files: list[str]) -> list[str]:
        """Return the small files to compact. New buckets are written to separate files, so these accumulate."""
        if not (
            candidates := _find_compaction_candidates(files, _SMALL_FILES_PER_FOLDER)
        ):
            return []
        row_threshold = self._file_bytes / (VALUE_BYTES * len(self.columns)) / 8
        small_files = (
            self._entries(candidates)
            .filter(col("n_rows") < row_threshold)
            .select("file")
        )
        return _find_compaction_candidates(
            [row["file"] for row in small_files.collect()], _SMALL_FILES_PER_FOLDER
        )

    def _entries(self, files: list[str]) -> DataFrame:
        return self.manifest().join(
            self.spark.createDataFrame(pa.table({"file": files})), "file", "left_semi"
        )


def _clustering_key() -> Column:
    """Return the range clustering key: ``bucket``, with null treated as the empty string."""
    return coalesce("bucket", lit(""))


def _find_compaction_candidates(files: Sequence[str], min_files: int) -> list[str]:
    """Return the files whose partition contains at least ``min_files`` of the given files."""
    file_counts = Counter(map(folder_of, files))
    return [file for file in files if file_counts[folder_of(file)] >= min_files]
