"""Refined table repairs: apply corrected snapshots, resume unfinished runs and reconcile stale days."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from foliolake.audits.restatements import diff_snapshots, count_unmatched_rows
from foliolake.functions.dates import parse_day
from foliolake.operators.cleaning import filter_valid_dates
from foliolake.operators.deliveries import (
    get_latest_deliveries,
    get_latest_rows,
    get_latest_undated_rows,
)
from foliolake.operators.index_sizes import IndexSizes
from foliolake.operators.joins import skew_join
from foliolake.operators.refining import refine_range
from foliolake.plans.refine import publish_snapshots, with_output_rows
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, SNAPSHOT_KEY, SUCCEEDED
from foliolake.sources.lake import Lake
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.scratch import SnapshotScratch
from foliolake.sources.snapshots import SnapshotSource, compute_snapshot_sizes
from foliolake.sources.tables import SnapshotExport, read_table

log = logging.getLogger(__name__)


def replace_raw_days(redeliveries: DataFrame, lake: Lake) -> DataFrame:
    """Upsert each day's latest delivery into the raw layer and return the affected (bucket, day) pairs.

    A delivery without a valid date is quarantined, as it is during an import.
    """
    deliveries = lake.scratch.table(get_latest_deliveries(redeliveries))
    lake.raw.replace_snapshots(get_latest_rows(redeliveries, deliveries), deliveries)
    if n_quarantined := lake.raw.quarantine(get_latest_undated_rows(redeliveries)):
        log.warning(
            "Quarantined %d redelivered rows without a bucket or a valid date",
            n_quarantined,
        )
    return deliveries.select(*SNAPSHOT_KEY)


def apply_redeliveries(
    redeliveries: DataFrame, lake: Lake, cascade: bool = True
) -> DataFrame:
    """Correct the raw layer, then republish the corrected days and, with ``cascade``, the days that depend on them.

    Returns the republished (bucket, day) pairs.
    """
    return publish_snapshots(
        lake.history, lake, replace_raw_days(redeliveries, lake), cascade
    )


def resumed_days(lake: Lake) -> ParquetTable:
    """Return the table of days reprocessed by a restart, each with the time of the last failed attempt it resolved."""
    schema = f"bucket STRING, {DAY_COLUMN} DATE, last_attempt_at TIMESTAMP_NTZ, output_rows BIGINT"
    return lake.table("resumed_days", schema)


def find_unfinished_days(runs: DataFrame, resumed: DataFrame) -> DataFrame:
    """Return the valid days with no successful run, excluding those reprocessed since their last attempt."""
    attempted = (
        runs.groupBy("bucket", "job_date")
        .agg(
            bool_or(col("state") == SUCCEEDED).alias("succeeded"),
            F.max("started_at").alias("last_attempt_at"),
        )
        .select(
            "bucket",
            parse_day(col("job_date")).alias(DAY_COLUMN),
            "succeeded",
            "last_attempt_at",
        )
    )
    failed = attempted.filter(~col("succeeded") & col(DAY_COLUMN).isNotNull()).drop(
        "succeeded"
    )
    return failed.join(resumed, [*SNAPSHOT_KEY, "last_attempt_at"], "left_anti")


def resume_unfinished(runs: DataFrame, raw: SnapshotSource, lake: Lake) -> int:
    """Reprocess the unfinished days, overwriting any partial output, and return how many there were.

    Days are recorded only after they are published, so an interrupted restart is safe to retry.
    """
    resumed_table = resumed_days(lake)
    pending = lake.scratch.table(
        find_unfinished_days(runs.filter(raw.speaks_for()), resumed_table.read())
    )
    n_pending = pending.count()
    if n_pending:
        resumed_table.append(
            with_output_rows(publish_snapshots(raw, lake, pending), lake).join(
                pending, SNAPSHOT_KEY
            )
        )
    log.info("Redid %d unfinished days", n_pending)
    return n_pending


def verify(
    raw: SnapshotSource, lake: Lake, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return the (bucket, day) pairs whose published rows differ from those recomputed from the raw rows.

    Checks all days by default. Pass the result to ``publish_snapshots`` to repair exactly those pairs.
    """
    days = [
        day
        for day in lake.refined.days()
        if (first or date.min) <= day <= (last or date.max)
    ]
    published = lake.refined.read(days).filter(raw.speaks_for())
    return lake.scratch.table(
        diff_snapshots(published, refine_range(raw.read(), first, last, lake.rules))
    )


def reconcile(raw: SnapshotSource, lake: Lake) -> DataFrame:
    """Reconcile the refined table with the raw data, row by row, and republish the days with unmatched rows.

    Published days without raw rows are deleted, and matching days are left unchanged. Returns every bucket and day
    with its ``n_expected``, ``n_published``, ``n_missing`` and ``n_surplus`` row counts before the repair.
    """
    history = raw.read()
    sizes = filter_valid_dates(lake.scratch.table(compute_snapshot_sizes(history)))
    expected = lake.scratch.table(
        refine_range(history, rules=lake.rules, sizes=IndexSizes.of(sizes))
    )
    published = lake.refined.read().filter(raw.speaks_for())
    report = SnapshotScratch(lake.spark).table(
        count_unmatched_rows(published, expected)
    )
    mismatched_keys = report.filter(col("n_missing") + col("n_surplus") > 0).select(
        *SNAPSHOT_KEY
    )
    if not mismatched_keys.isEmpty():
        # Materialize the keys so that Spark knows their size and can broadcast them instead of shuffling the rows.
        mismatched_keys = lake.scratch.table(mismatched_keys)
        rows, size_hint = (
            skew_join(df, mismatched_keys, SNAPSHOT_KEY, "left_semi")
            for df in (expected, sizes)
        )
        lake.refined.replace_snapshots(rows, mismatched_keys, size_hint)
    return report


@query
def refine_redelivered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing snapshots into a new lake, apply the redeliveries and return the affected days."""
    with Lake.temporary(spark) as lake:
        lake.raw.load(read_table(spark, data_dir, "raw_snapshots"))
        apply_redeliveries(read_table(spark, data_dir, "snapshot_redeliveries"), lake)
    return lake.refined.read()


@query
def refine_resume_unfinished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the run log's unfinished days in a new lake and return their refined rows."""
    with Lake.temporary(spark) as lake:
        resume_unfinished(
            read_table(spark, data_dir, "refine_runs"),
            SnapshotExport(spark, data_dir),
            lake,
        )
    return lake.refined.read()
