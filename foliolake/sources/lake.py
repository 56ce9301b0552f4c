"""Data lake layout: the snapshot history, the refined table and job-specific tables under one root."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession

from foliolake.operators.refining import RefineConfig
from foliolake.sources.clustered_table import TARGET_FILE_BYTES, ClusteredTable
from foliolake.sources.commits import COMMITS_DIR, CommitLog
from foliolake.sources.folders import Folder
from foliolake.sources.history import SnapshotHistory
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.refined_table import (
    ClusteredRefinedTable,
    RefinedTable,
    RefinedTableByTicker,
    is_partitioned_by_ticker,
)
from foliolake.sources.scratch import (
    SnapshotScratch,
    register_cleanup,
    create_shared_folder,
)

DEFAULT_TABLE = "default.refined_portfolios"


class Lake:
    """The datasets under ``root``, which can be a path or any Hadoop URI.

    Jobs write snapshots to the ``raw`` or ``imported`` layer and read them from ``history``, which combines both.
    ``by_ticker`` sets the partition layout of a new refined table; a non-empty table keeps its existing layout.
    When used as a context manager, the lake deletes its jobs' intermediate tables on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        table_name: str = DEFAULT_TABLE,
        by_ticker: bool = False,
        file_bytes: int = TARGET_FILE_BYTES,
        rules: RefineConfig = RefineConfig(),
    ) -> None:
        if not str(root or "").strip():
            raise ValueError("A lake needs a target location")
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self.rules = rules
        self._file_bytes = file_bytes
        self.scratch = SnapshotScratch(spark)
        self.history = SnapshotHistory(
            spark, self.root, rules.number_format, file_bytes
        )
        self.raw, self.imported = self.history.loaded, self.history.imported

        refined_dir = self._folder / "refined"
        if is_partitioned_by_ticker(refined_dir, by_ticker):
            self.refined: RefinedTable = RefinedTableByTicker(
                spark, refined_dir.uri, table_name
            )
        else:
            self.refined = ClusteredRefinedTable(
                spark, refined_dir.uri, table_name, file_bytes=file_bytes
            )

    @classmethod
    def temporary(cls, spark: SparkSession, **options) -> Lake:
        """Create an empty temporary lake in the cluster's shared directory, with a unique catalog table name."""
        root_dir = create_shared_folder(spark, "lake")
        table_name = f"refined_{uuid.uuid4().hex}"
        register_cleanup(root_dir.remove)
        lake = cls(spark, root_dir.uri, table_name=table_name, **options)
        register_cleanup(lake.refined.unregister)
        return lake

    def reopened(self) -> Lake:
        """Return a new handle to this lake with separate intermediate tables, for concurrent jobs."""
        layout = {
            "by_ticker": isinstance(self.refined, RefinedTableByTicker),
            "file_bytes": self._file_bytes,
        }
        return Lake(
            self.spark,
            self.root,
            table_name=self.refined.name,
            rules=self.rules,
            **layout,
        )

    def table(
        self, name: str, schema: str, partition_by: Mapping[str, Column] | None = None
    ) -> ParquetTable:
        """Return a job-specific table stored alongside the lake's layers."""
        return ParquetTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def table_by_bucket(
        self, name: str, schema: str, partition_by: Mapping[str, Column] | None = None
    ) -> ClusteredTable:
        """Return a job-specific table clustered by bucket, for rows that are updated per index."""
        return ClusteredTable(
            self.spark, f"{self.root}/{name}", schema, partition_by, self._file_bytes
        )

    def recover(self) -> list[str]:
        """Complete commits left pending by crashed writers and return the table names. No writer may be running."""
        logs = {
            name: CommitLog(self.spark, self._folder / name)
            for name in (self._folder / COMMITS_DIR).find("*")
        }
        logs[self.refined.folder.name] = self.refined.log
        return [name for name, log in logs.items() if log.complete()]

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location. The checkpoint must stay with the tables that the stream wrote."""
        return f"{self.root}/_checkpoints/{name}"

    def __enter__(self) -> Lake:
        return self

    def __exit__(self, *exc_info) -> None:
        self.scratch.clear()
