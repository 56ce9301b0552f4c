"""A partitioned Parquet table that supports replacing rows by key.

Every change is one staged write and one commit (see :mod:`foliolake.sources.commits`), so a lost executor or a
failed job leaves the existing data intact, even during a full overwrite.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cached_property, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from foliolake.operators.joins import skew_join, split_by_key_filter
from foliolake.session import scoped_settings, get_write_settings
from foliolake.sources.commits import NEW_FILES_DIR, CommitLog, SwapPlan, plan_swap
from foliolake.sources.file_cuts import get_deterministic_columns
from foliolake.sources.folders import Folder, escape_glob

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ROWS_PER_SALT = 100_000
# The low bits of a monotonically increasing id hold the row's position within its task.
_POSITION_BITS = 33

_VERSIONS_SCHEMA = pa.schema(
    {
        "version": pa.int64(),
        "decided_at": pa.timestamp("us", "UTC"),
        "folders_written": pa.int64(),
        "folders_emptied": pa.int64(),
    }
)

# A leaf partition, identified by the string value of each partition column.
Partition = tuple[str, ...]
Transform = Callable[[DataFrame], DataFrame]


def get_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for steps whose cost depends on file and directory count rather than data size."""
    return {
        # Spread directory listing across the cores instead of launching one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 8)
        ),
        # A small dataset can still produce many files, so keep every core writing.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    }


def parse_partition_values(partition_path: str) -> Partition:
    """Parse the partition values from a relative path of ``column=value`` directories."""
    return tuple(
        unquote(segment.partition("=")[2])
        for segment in partition_path.split("/")
        if segment
    )


def partition_expr(values: Iterable[Column]) -> Column:
    """Build a row's :data:`Partition` from the values of its partition columns."""
    string_values = [
        coalesce(value.cast("string"), lit(NULL_PARTITION)) for value in values
    ]
    return array(*string_values).cast("array<string>").alias("partition")


def rebalance_by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Shuffle the rows so that small partitions get few files and large ones are written by many tasks.

    AQE splits a skewed partition only at map task boundaries, and only by compressed size, which is close to
    zero for duplicate rows. Each task therefore also salts its rows by position. Sorting first keeps a small
    partition's rows together and makes the salts deterministic across task retries.
    """
    if not partition_cols:
        return df.hint("rebalance")
    hash_cols = get_deterministic_columns(df)
    other_cols = [name for name in df.columns if name not in hash_cols]
    sorted_df = df.withColumn("_order", xxhash64(*hash_cols)).sortWithinPartitions(
        *partition_cols, "_order", *other_cols
    )
    position = monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    salted_df = sorted_df.drop("_order").withColumn(
        "_salt", floor(position / _ROWS_PER_SALT)
    )
    return salted_df.hint("rebalance", *partition_cols, "_salt").drop("_salt")


class ParquetTable:
    """A Parquet table with a declared ``schema``, stored under ``path``.

    ``partition_by`` maps each partition column to the expression that computes it. Partition columns that are
    not in the schema are internal and hidden from readers. A change by key rewrites the keys' partitions.

    Methods that write ``df`` return the number of its rows written, as counted during the write. A table with a
    target file size scans ``df`` first, unless given ``sizing_df``: a DataFrame that is cheaper to compute and has
    the same keys, with either similar text content or an ``n_bytes`` column.
    """

    _compression = "snappy"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.uri
        self.log = CommitLog(spark, self.folder, self._after_swap)
        self._schema = schema
        self._partition_by = dict(partition_by or {})
        self.levels = list(self._partition_by)

    @cached_property
    def columns(self) -> list[str]:
        return self._no_rows.columns

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given top-level partitions without listing files in the others."""
        self.log.await_complete()
        if partitions is None:
            return self._read([""] if self.folder.exists() else [])
        return self._read(self._top_folders(partitions))

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the files that may contain the given keys."""
        self.log.await_complete()
        return self._read(self._files_near(keys_df) if self.folder.exists() else [])

    def read_version(
        self, version: int, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table as of commit ``version`` (time travel); version 0 is the state before the first commit.

        No data is copied: each file is read from its current location. Raises if a required file has expired.
        """
        requested = None if partitions is None else _to_partitions(partitions)

        def is_requested(rel_path: str) -> bool:
            return (
                requested is None
                or not rel_path
                or parse_partition_values(rel_path)[:1] in requested
            )

        def list_files(base_dir: Folder) -> list[str]:
            if requested is None:
                return self._files_in(base_dir)
            return self._files_under(
                filter(is_requested, base_dir.partitions()), base_dir
            )

        self._check_layout()
        scans = [
            self._scan(files, base_dir)
            for base_dir, files in self.log.files_at(version, list_files, is_requested)
        ]
        return (
            self._from_stored(reduce(DataFrame.unionByName, scans))
            if scans
            else self._no_rows
        )

    def versions(self) -> DataFrame:
        """Return one row per commit with its version, timestamp, and counts of partitions written and emptied."""
        commits = (
            (version, *self.log.read(version))
            for version in range(1, self.log.last() + 1)
        )
        rows = [
            (version, committed_at, len(swap.filled), len(swap.vacated))
            for version, swap, committed_at in commits
        ]
        return self.spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(rows, pa.struct(_VERSIONS_SCHEMA)))
        )

    def overwrite(self, df: DataFrame, sizing_df: DataFrame | None = None) -> int:
        """Overwrite the whole table with ``df`` by swapping in a new generation of its directory."""
        self.log.complete()
        return self._write(df, self._files_in(self.folder), sizing_df)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the table."""
        self.log.complete()
        return self._write(df, [])

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[object],
        sizing_df: DataFrame | None = None,
    ) -> int:
        """Overwrite the given top-level partitions with ``df``."""
        self.log.complete()
        return self._write(
            df, self._files_under(self._top_folders(partitions)), sizing_df
        )

    def replace_keys(
        self, df: DataFrame, keys_df: DataFrame, sizing_df: DataFrame | None = None
    ) -> int:
        """Delete the rows that match a row of ``keys_df`` on all its columns, and insert ``df``.

        Every new row must have one of the keys, and the key must determine the partition.
        """
        return self._rewrite(keys_df, lambda existing_df: df, sizing_df)

    def merge(
        self, updates_df: DataFrame, key_cols: Sequence[str], combine: Transform
    ) -> None:
        """Upsert by applying ``combine`` to each key's existing and new rows. The key must determine the partition."""
        new_df = updates_df.select(*self.columns)
        keys_df = updates_df.select(*key_cols)

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            return combine(
                skew_join(existing_df, keys_df, key_cols, "left_semi").unionByName(
                    new_df
                )
            )

        self._rewrite(keys_df, merge_with_existing, new_df)

    def adopt(self, staging_dir: Folder) -> None:
        """Commit an externally written staging directory, overwriting each top-level partition it contains."""
        self.log.complete()
        self._commit(
            staging_dir, self._files_under((staging_dir / NEW_FILES_DIR).partitions())
        )

    def to_stored(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert ``df`` to the storage schema, with partition columns last."""
        data_cols = [column for column in self.columns if column not in self.levels]
        return df.withColumns(self._partition_by).selectExpr(
            *data_cols, *extra_cols, *self.levels
        )

    def _from_stored(self, stored_df: DataFrame, *extra_cols: str) -> DataFrame:
        return stored_df.selectExpr(*self.columns, *extra_cols)

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{self._schema}>) AS row) LIMIT 0"
        )

    @cached_property
    def _stored_schema(self) -> str:
        return ", ".join(
            f"{name} {dtype}" for name, dtype in self.to_stored(self._no_rows).dtypes
        )

    def _read(self, rel_paths: Collection[str]) -> DataFrame:
        """Read the files or directories at the given paths, relative to the table root."""
        return (
            self._from_stored(self._scan(rel_paths, self.folder))
            if rel_paths
            else self._no_rows
        )

    def _scan(self, rel_paths: Collection[str], base_dir: Folder) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", base_dir.uri
        )
        with scoped_settings(self.spark, get_file_settings(self.spark)):
            return reader.parquet(
                *[escape_glob((base_dir / rel_path).uri) for rel_path in rel_paths]
            )

    def _relative_path(self) -> Column:
        """Convert a scan's ``file_path`` column to a path relative to the table root."""
        encoded_path = substring_index("file_path", "/", -1 - len(self.levels))
        return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file")

    def _rewrite(
        self,
        keys_df: DataFrame,
        build_new_rows: Transform,
        sizing_df: DataFrame | None = None,
    ) -> int:
        """Copy-on-write: rewrite the affected files, replacing the keys' rows with the output of ``build_new_rows``."""
        self.log.complete()
        merge_files, delete_only_files = (
            self._files_to_rewrite(keys_df) if self.folder.find("*") else ([], [])
        )
        replaced_files = merge_files + delete_only_files
        existing_df = self._read(merge_files)
        passthrough_df = None
        if delete_only_files:
            candidate_df, passthrough_df = split_by_key_filter(
                self._read(delete_only_files), keys_df
            )
            existing_df = existing_df.unionByName(candidate_df)
        return self._write(
            build_new_rows(existing_df),
            replaced_files,
            sizing_df,
            existing_df if replaced_files else None,
            keys_df,
            passthrough_df,
        )

    def _write(
        self,
        df: DataFrame,
        replaced_files: Collection[str],
        sizing_df: DataFrame | None = None,
        existing_df: DataFrame | None = None,
        keys_df: DataFrame | None = None,
        passthrough_df: DataFrame | None = None,
    ) -> int:
        """Replace ``replaced_files`` with ``df`` plus the rows of ``existing_df`` that do not match ``keys_df``.

        Rows of those files in ``passthrough_df`` are also retained, and are written without a shuffle.
        """
        combined_df = self.to_stored(df.withColumn("_is_new", lit(True)), "_is_new")
        sizing_dfs = [df if sizing_df is None else sizing_df]
        if existing_df is not None:
            retained_df = skew_join(existing_df, keys_df, keys_df.columns, "left_anti")
            sizing_dfs.append(
                skew_join(
                    self._like(existing_df, keys_df.columns),
                    keys_df,
                    keys_df.columns,
                    "left_anti",
                )
            )
            combined_df = combined_df.unionByName(
                self.to_stored(retained_df.withColumn("_is_new", lit(False)), "_is_new")
            )
        observation = Observation()
        with self.log.staging() as staging_dir:
            with scoped_settings(
                df.sparkSession,
                get_file_settings(self.spark) | get_write_settings(self.spark),
            ):
                output_df = self._dealt(combined_df, sizing_dfs)
                if passthrough_df is not None:
                    output_df = output_df.unionByName(
                        self.to_stored(
                            passthrough_df.withColumn("_is_new", lit(False)), "_is_new"
                        )
                    )
                observed_df = output_df.observe(
                    observation, count_if("_is_new").alias("n_new")
                ).drop("_is_new")
                self._save(self._ordered(observed_df), staging_dir / NEW_FILES_DIR)
            self._commit(staging_dir, replaced_files, keys_df)
        return observation.get["n_new"]

    def _commit(
        self,
        staging_dir: Folder,
        replaced_files: Collection[str],
        keys_df: DataFrame | None = None,
    ) -> None:
        new_files = self._files_in(staging_dir / NEW_FILES_DIR)
        if not new_files and not replaced_files:
            return
        self._check_layout()
        existing = set(self.folder.find("*"))
        affected = {file.partition("/")[0] for file in (*new_files, *replaced_files)}
        sibling_files = self._files_under(existing & affected) if self.levels else []
        self._describe(staging_dir, new_files, replaced_files, keys_df)
        self.log.commit(
            staging_dir,
            plan_swap(
                self.folder,
                new_files,
                replaced_files,
                {*sibling_files, *existing - affected} - set(replaced_files),
            ),
        )

    def _dealt(
        self, stored_df: DataFrame, sizing_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        """Repartition the rows across write tasks. Together, ``sizing_dfs`` approximate their keys and sizes."""
        return rebalance_by_partition(stored_df, self.levels)

    def _like(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the minimal projection of ``df`` that :meth:`_dealt` needs, including the key columns."""
        return df

    def _ordered(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _save(self, stored_df: DataFrame, target_dir: Folder) -> None:
        stored_df.write.option("compression", self._compression).partitionBy(
            *self.levels
        ).parquet(target_dir.uri)

    def _describe(
        self,
        staging_dir: Folder,
        new_files: Sequence[str],
        replaced_files: Collection[str],
        keys_df: DataFrame | None,
    ) -> None:
        """Hook for subclasses that record commit metadata beyond the added and removed files."""

    def _after_swap(self, swap: SwapPlan) -> None:
        """Hook for subclasses that track their partitions externally, such as in a catalog."""

    def _check_layout(self) -> None:
        """Raise on a partition layout mismatch, since files at another depth would be silently treated as missing."""
        if (partition_cols := self.folder.partition_columns()) not in ([], self.levels):
            raise ValueError(
                f"{self.path} has folders by {', '.join(partition_cols)}, which is not this table's layout"
            )

    def _files_near(self, keys_df: DataFrame) -> list[str]:
        """List the files in the keys' top-level partitions. Collects one value per partition to the driver."""
        self._check_layout()
        if not self.levels:
            return self._files_in(self.folder)
        partition_rows = (
            keys_df.select(self._partition_by[self.levels[0]].cast("string"))
            .distinct()
            .collect()
        )
        return self._files_under(self._top_folders(row[0] for row in partition_rows))

    def _files_to_rewrite(self, keys_df: DataFrame) -> tuple[list[str], list[str]]:
        """Return the files whose remaining rows are merged with the new rows, and those that only need deletes."""
        return self._files_near(keys_df), []

    def _files_holding(
        self, keys_df: DataFrame, candidate_files: Collection[str]
    ) -> list[str]:
        """Return the candidate files that contain any of the keys, scanning only the key columns."""
        if not candidate_files:
            return []
        df = self._from_stored(
            self._scan(candidate_files, self.folder), "_metadata.file_path"
        )
        file_keys_df = df.select(*keys_df.columns, "file_path").distinct()
        matched_df = (
            skew_join(file_keys_df, keys_df, keys_df.columns, "left_semi")
            .select("file_path")
            .distinct()
        )
        return [
            row["file"] for row in matched_df.select(self._relative_path()).collect()
        ]

    def _top_folders(self, values: Iterable[object]) -> list[str]:
        """List the existing top-level partition directories that match the given values."""
        requested = _to_partitions(values)
        return [
            name
            for name in self.folder.partitions()
            if parse_partition_values(name) in requested
        ]

    def _files_in(self, base_dir: Folder) -> list[str]:
        return base_dir.find("*=*/" * len(self.levels) + "*.parquet")

    def _files_under(
        self, top_dirs: Iterable[str], base_dir: Folder | None = None
    ) -> list[str]:
        pattern = "*=*/" * (len(self.levels) - 1) + "*.parquet"
        return [
            f"{top_dir}/{file}"
            for top_dir in top_dirs
            for file in ((base_dir or self.folder) / top_dir).find(pattern)
        ]


def _to_partitions(values: Iterable[object]) -> set[Partition]:
    """Convert top-level partition values to the form parsed from their directory names."""
    return {(NULL_PARTITION if value is None else str(value),) for value in values}
