"""The refined table: partitioned Parquet data registered in the catalog for SQL access.

Two catalog entries are created. The partitioned table ``NAME_files`` mirrors the physical layout, and
the view ``NAME`` on top of it exposes exactly the refined columns, regardless of the layout.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, octet_length, when

from foliolake.schemas import DAY_COLUMN, REFINED_SCHEMA, SNAPSHOT_KEY
from foliolake.session import run_in_parallel
from foliolake.sources.clustered_table import ClusteredTable
from foliolake.sources.commits import SwapPlan
from foliolake.sources.folders import Folder
from foliolake.sources.parquet_table import (
    NULL_PARTITION,
    ParquetTable,
    Partition,
    parse_partition_values,
)
from foliolake.sources.small_files import read_partitioned, write_partitioned

# Escaping can triple a ticker's length, and most file systems limit names to 255 bytes.
_MAX_FOLDER_TICKER_BYTES = 80
_PARTITIONS_PER_STATEMENT = 1000
# At this many local files or more, listing and opening them dominates scan time.
_MANY_FILES_THRESHOLD = 2000


def is_partitioned_by_ticker(table_dir: Folder, default: bool) -> bool:
    """Return whether the refined table in ``table_dir`` is partitioned by ticker, or ``default`` if it is empty."""
    partition_cols = table_dir.partition_columns()
    return "ticker" in partition_cols if partition_cols else default


class RefinedTable(ParquetTable):
    """Refined rows partitioned by day. Each commit syncs only the affected partitions to the catalog."""

    def __init__(self, spark: SparkSession, path: str, name: str, **options) -> None:
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name):
            raise ValueError(f"A table's name is words joined by dots, not {name!r}")
        super().__init__(spark, path, REFINED_SCHEMA, self._layout(), **options)
        self.name, self.files_name = name, f"{name}_files"

    def days(self) -> list[date]:
        """List the days that have a partition."""
        return [
            date.fromisoformat(day_dir.split("=")[1])
            for day_dir in self.folder.partitions()
        ]

    def replace_snapshots(
        self, df: DataFrame, snapshots_df: DataFrame, sizing_df: DataFrame | None = None
    ) -> int:
        """Replace all rows for the (bucket, day) keys in ``snapshots_df`` with ``df``."""
        return self.replace_keys(df, snapshots_df.select(*SNAPSHOT_KEY), sizing_df)

    def read_covering(self, snapshots_df: DataFrame) -> DataFrame:
        """Read the rows for the given (bucket, day) keys, pruning other rows as far as the layout allows."""
        return self.read_near(snapshots_df)

    def register(self) -> None:
        """Register the table in the catalog if needed. Raises if the name already refers to something else."""
        self.log.await_complete()
        catalog = self.spark.catalog
        if catalog.tableExists(self.files_name):
            table_info = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.files_name}"
            ).collect()
            location = next(
                (row.data_type for row in table_info if row.col_name == "Location"),
                None,
            )
            if location is None or Folder(self.spark, location).uri != self.path:
                raise ValueError(
                    f"The catalog table {self.name} is stored at {location}, not at {self.path}"
                )
        elif catalog.tableExists(self.name):
            raise ValueError(
                f"The catalog name {self.name} is taken by something that is no refined table"
            )
        else:
            self._create_files_entry()
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS {self._view_definition()}"
        )

    def unregister(self) -> None:
        """Drop the view and table from the catalog without deleting the data files."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.files_name}")

    def _layout(self) -> Mapping[str, Column]:
        return {DAY_COLUMN: col(DAY_COLUMN)}

    def _view_definition(self) -> str:
        return f"SELECT {', '.join(self.columns)} FROM {self.files_name}"

    def _create_files_entry(self) -> None:
        self.folder.create()
        self.spark.sql(
            f"CREATE TABLE {self.files_name} ({self._stored_schema}) USING parquet"
            f" PARTITIONED BY ({', '.join(self.levels)}) LOCATION {_sql_string_literal(self.path)}"
        )
        # Register existing partitions with the catalog. This is the only full listing, done one day at a time.
        day_dirs = self.folder.partitions()
        leaf_dirs = (
            f"{day_dir}/{name}"
            for day_dir in day_dirs
            for name in (self.folder / day_dir).partitions()
        )
        self._alter(
            "ADD IF NOT EXISTS", " ", leaf_dirs if self.levels[1:] else day_dirs
        )

    def _commit(self, *args) -> None:
        self.register()
        super()._commit(*args)

    def _after_swap(self, swap: SwapPlan) -> None:
        # If the table is not in the catalog yet, its partitions are discovered when it is registered.
        if self.spark.catalog.tableExists(self.files_name):
            self._alter("ADD IF NOT EXISTS", " ", swap.filled)
            self._alter("DROP IF EXISTS", ", ", swap.vacated)
            self.spark.catalog.refreshTable(self.files_name)

    def _alter(
        self, action: str, separator: str, partition_paths: Iterable[str]
    ) -> None:
        def format_partition_spec(values: Partition) -> str:
            pairs = (
                f"{column} = {_partition_literal(value)}"
                for column, value in zip(self.levels, values)
            )
            return f"PARTITION ({', '.join(pairs)})"

        specs = (
            format_partition_spec(parse_partition_values(path))
            for path in partition_paths
        )
        batches = iter(
            lambda: separator.join(islice(specs, _PARTITIONS_PER_STATEMENT)), ""
        )
        run_in_parallel(
            self.spark,
            self.spark.sql,
            (f"ALTER TABLE {self.files_name} {action} {batch}" for batch in batches),
        )


class ClusteredRefinedTable(RefinedTable, ClusteredTable):
    """Refined rows for many indexes, with each day range-clustered by bucket into files of ``file_bytes``."""


class RefinedTableByTicker(RefinedTable):
    """Refined rows partitioned by day and ticker, for single-ticker lookups.

    Replacing an index's day rewrites the files that contain its rows. A ticker that is not a valid directory name
    (for example, empty or too long) goes to the null partition, with its value stored in the extra column
    ``unfiled_ticker``; the view and :meth:`read` restore it.

    :meth:`read` is meant for whole days and opens every file of a large local table. Use the view for ticker lookups.
    """

    def to_stored(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        fallback_ticker = when(_ticker_partition_value().isNull(), col("ticker"))
        return super().to_stored(
            df.withColumn("unfiled_ticker", fallback_ticker),
            "unfiled_ticker",
            *extra_cols,
        )

    def _from_stored(self, stored_df: DataFrame, *extra_cols: str) -> DataFrame:
        return super()._from_stored(
            stored_df.withColumn("ticker", coalesce("ticker", "unfiled_ticker")),
            *extra_cols,
        )

    def _read(self, rel_paths: Collection[str]) -> DataFrame:
        files = self._files_at(rel_paths) if self.path.startswith("file:") else []
        if len(files) < _MANY_FILES_THRESHOLD:
            return super()._read(rel_paths)
        return self._from_stored(
            read_partitioned(
                self.spark, self.folder, files, self._stored_schema, self.levels
            )
        )

    def _files_at(self, rel_paths: Collection[str]) -> list[str]:
        """Expand relative paths to data files. Each path is the table root, a day partition or a file."""
        if "" in rel_paths:
            return self._files_in(self.folder)
        return [
            file
            for path in rel_paths
            for file in ([path] if "/" in path else self._files_under([path]))
        ]

    def _layout(self) -> Mapping[str, Column]:
        return {DAY_COLUMN: col(DAY_COLUMN), "ticker": _ticker_partition_value()}

    def _save(self, stored_df: DataFrame, target_dir: Folder) -> None:
        write_partitioned(stored_df, self.levels, target_dir)

    def _files_to_rewrite(self, keys_df: DataFrame) -> tuple[list[str], list[str]]:
        return self._files_holding(keys_df, self._files_near(keys_df)), []

    def _view_definition(self) -> str:
        # Use UNION ALL instead of COALESCE so that ticker filters still get partition pruning.
        select_list = ", ".join(self.columns)
        fallback_select_list = ", ".join(
            "unfiled_ticker" if column == "ticker" else column
            for column in self.columns
        )
        return (
            f"SELECT {select_list} FROM {self.files_name} WHERE ticker IS NOT NULL"
            f" UNION ALL SELECT {fallback_select_list} FROM {self.files_name} WHERE ticker IS NULL"
        )


def _ticker_partition_value() -> Column:
    """Return the ticker if it is a valid partition directory name, otherwise null."""
    ticker = col("ticker")
    is_valid_name = octet_length(ticker).between(
        1, _MAX_FOLDER_TICKER_BYTES
    ) & ~ticker.contains("\0")
    return when(is_valid_name & (ticker != NULL_PARTITION), ticker)


def _partition_literal(value: str) -> str:
    return "NULL" if value == NULL_PARTITION else _sql_string_literal(value)


def _sql_string_literal(text: str) -> str:
    """Quote ``text`` as a SQL literal, escaping characters that could end it or trigger variable substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
