"""Sources of raw snapshot rows: the lake's raw layer, and a wrapper that filters another source by index."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, expr, lit, split

from foliolake.functions.dates import parse_day
from foliolake.operators.cleaning import (
    filter_valid_dates,
    collect_distinct_days,
    undated,
)
from foliolake.schemas import DAY_COLUMN, RAW_SCHEMA
from foliolake.sources.change_stream import CHANGED_KEYS_DIR, stream_changes
from foliolake.sources.clustered_table import TARGET_FILE_BYTES, ClusteredTable
from foliolake.sources.commits import NEW_FILES_DIR
from foliolake.sources.file_cuts import with_row_sizes
from foliolake.sources.folders import Folder
from foliolake.sources.scratch import Scratch, temporary_results

# The snapshot key as it appears in raw rows, where ``dt`` may not be a valid date.
RAW_KEY_SCHEMA = "bucket STRING, dt STRING"


class SnapshotSource(ABC):
    """A source of raw rows that supports reading by day and streaming changes.

    A source that covers only some indexes lists them in ``buckets``. Jobs then leave the published
    rows of all other indexes untouched instead of treating them as deleted.
    """

    buckets: Sequence[str] = ()

    @abstractmethod
    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for the given days, or by default all rows, including those with an invalid ``dt``."""

    @abstractmethod
    def changes(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream that emits a snapshot's ``bucket`` and ``dt`` at least once whenever its rows change.

        ``files_per_batch`` applies to sources that detect changes from new files, not to those with a change log.
        """

    def read_covering(self, snapshots_df: DataFrame) -> DataFrame:
        """Read the rows for the given (bucket, day) keys, pruning other rows as far as the layout allows."""
        return self.read(collect_distinct_days(snapshots_df))

    def speaks_for(self) -> Column:
        """Return a predicate that matches rows whose bucket is covered by this source."""
        return col("bucket").isin(*self.buckets) if self.buckets else lit(True)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load: stored, quarantined for an invalid date, or otherwise quarantined for a missing bucket."""

    stored_rows: int
    rows_with_invalid_date: int
    rows_without_bucket: int = 0


class RawLayer(ClusteredTable, SnapshotSource):
    """Snapshots of all indexes, stored without type casting as Snappy Parquet in ``dt=YYYY-MM-DD`` partitions.

    Each commit logs the snapshots that it replaced, added or removed. Rows without a bucket or a valid date are
    quarantined in the sibling table ``undated``.
    """

    _compression = "snappy"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_bytes: int = TARGET_FILE_BYTES,
        schema: str = RAW_SCHEMA,
    ) -> None:
        super().__init__(spark, path, schema, {"dt": col("dt")}, file_bytes)
        self.undated = ClusteredTable(
            spark, f"{self.path}_undated", schema, file_bytes=file_bytes
        )

    def exists(self) -> bool:
        return (
            self.folder.exists()
            or self.undated.folder.exists()
            or self.log.folder.exists()
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        df = super().read(days)
        return (
            df.union(self.undated.read())
            if days is None and self.undated.folder.exists()
            else df
        )

    def read_covering(self, snapshots_df: DataFrame) -> DataFrame:
        return self.read_near(to_raw_keys(snapshots_df))

    def load(self, raw_df: DataFrame) -> LoadReport:
        """Load ``raw_df``, overwriting only the (``bucket``, ``dt``) keys that it contains."""
        with temporary_results():
            sizes_df = Scratch(self.spark).table(compute_snapshot_sizes(raw_df))
            valid_sizes_df = filter_valid_dates(sizes_df)
            invalid_sizes_df = undated(sizes_df)
            n_stored = self.replace_keys(
                filter_valid_dates(raw_df),
                valid_sizes_df.select("bucket", "dt"),
                valid_sizes_df,
            )
            if invalid_counts := dict(
                invalid_sizes_df.groupBy(parse_day(col("dt")).isNull())
                .sum("n_rows")
                .collect()
            ):
                self.undated.replace_keys(
                    undated(raw_df),
                    invalid_sizes_df.select("bucket", "dt"),
                    invalid_sizes_df,
                )
        return LoadReport(
            n_stored, invalid_counts.get(True, 0), invalid_counts.get(False, 0)
        )

    def quarantine(self, invalid_df: DataFrame) -> int:
        """Quarantine undated rows, replacing those with the same ``bucket`` and ``dt``, and return the row count."""
        return (
            0
            if invalid_df.isEmpty()
            else self.undated.replace_keys(
                invalid_df, invalid_df.select("bucket", "dt").distinct()
            )
        )

    def replace_snapshots(
        self, df: DataFrame, snapshots_df: DataFrame, sizing_df: DataFrame | None = None
    ) -> int:
        """Replace all rows for the (bucket, day) keys in ``snapshots_df`` with ``df``."""
        return self.replace_keys(df, to_raw_keys(snapshots_df), sizing_df)

    def change_log(self, after: int = 0) -> DataFrame:
        """Return the ``commit_number``, ``bucket`` and ``dt`` of each snapshot change since commit ``after``."""
        change_dirs = [
            (self.log.entry(version) / CHANGED_KEYS_DIR).uri
            for version in range(after + 1, self.log.last() + 1)
        ]
        if not change_dirs:
            return self._no_rows.select(
                lit(0).cast("bigint").alias("commit_number"), "bucket", "dt"
            )
        version_col = element_at(split("_metadata.file_path", "/"), -3).cast("bigint")
        return (
            self.spark.read.schema(RAW_KEY_SCHEMA)
            .parquet(*change_dirs)
            .select(version_col.alias("commit_number"), "bucket", "dt")
        )

    def changes(self, files_per_batch: int | None = None) -> DataFrame:
        return stream_changes(self.spark, [self.log.folder.uri], RAW_KEY_SCHEMA)

    def _describe(
        self,
        staging_dir: Folder,
        new_files: Sequence[str],
        replaced_files: Collection[str],
        keys_df: DataFrame | None,
    ) -> None:
        super()._describe(staging_dir, new_files, replaced_files, keys_df)
        if keys_df is None:
            changed_df = self._read(replaced_files).unionByName(
                self._scan([""], staging_dir / NEW_FILES_DIR)
            )
            keys_df = changed_df.select("bucket", "dt").distinct()
        keys_df.select("bucket", "dt").write.parquet(
            (staging_dir / CHANGED_KEYS_DIR).uri
        )


class FilteredSnapshotSource(SnapshotSource):
    """A snapshot source that filters another source to the given indexes."""

    def __init__(self, source: SnapshotSource, buckets: Sequence[str]) -> None:
        missing = set(buckets) - set(source.buckets or buckets)
        if missing or not buckets:
            raise ValueError(
                f"Choose at least one index, and none that the source lacks: {sorted(missing)}"
            )
        self._source = source
        self.buckets = tuple(buckets)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self._source.read(days).filter(self.speaks_for())

    def read_covering(self, snapshots_df: DataFrame) -> DataFrame:
        return self._source.read_covering(snapshots_df).filter(self.speaks_for())

    def changes(self, files_per_batch: int | None = None) -> DataFrame:
        return self._source.changes(files_per_batch).filter(self.speaks_for())


def compute_snapshot_sizes(raw_df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_bytes`` per ``bucket`` and ``dt``."""
    aggregations = [count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")]
    return with_row_sizes(raw_df).groupBy("bucket", "dt").agg(*aggregations)


def to_raw_keys(snapshots_df: DataFrame) -> DataFrame:
    """Convert (bucket, day) keys to the raw ``bucket`` and ``dt`` columns."""
    return snapshots_df.select("bucket", col(DAY_COLUMN).cast("string").alias("dt"))


def day_predicate(days: Collection[date]) -> Column:
    """Build a filter on raw rows for the given days that allows partition pruning and row group skipping."""
    day_literals = ", ".join(f"'{day.isoformat()}'" for day in days)
    return expr(f"dt IN ({day_literals})" if days else "false")
