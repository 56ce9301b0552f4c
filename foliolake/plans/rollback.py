"""Roll back a bad load: diff versions of the raw layer and restore an earlier one.

The change log identifies the changed snapshots, so only their days are listed and read, regardless of history length.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from foliolake.operators.cleaning import filter_valid_dates, collect_distinct_days
from foliolake.operators.joins import semi_join_on_keys
from foliolake.plans.refine import publish_snapshots
from foliolake.plans.repair import apply_redeliveries, replace_raw_days
from foliolake.registry import query
from foliolake.sources.lake import Lake
from foliolake.sources.snapshots import RawLayer
from foliolake.sources.tables import read_table

log = logging.getLogger(__name__)

_RAW_KEY = ["bucket", "dt"]


def get_changed_snapshots(
    layer: RawLayer, since: int, until: int, buckets: Sequence[str] = ()
) -> DataFrame:
    """Return the keys of snapshots written by commits in (``since``, ``until``], for all indexes by default."""
    changes = layer.change_log(since).filter(col("commit_number") <= until)
    filtered_changes = (
        changes.filter(col("bucket").isin(*buckets)) if buckets else changes
    )
    return filter_valid_dates(filtered_changes.select(*_RAW_KEY).distinct())


def get_row_changes(
    layer: RawLayer, since: int, until: int | None = None, buckets: Sequence[str] = ()
) -> DataFrame:
    """Return the rows ``added`` or ``removed`` between two versions, with ``n_copies``; ``until`` defaults to the latest.

    Only net changes are reported: a row with the same count in both versions is omitted. Comparison is null-safe,
    and an update appears as one removed and one added row. Duplicates are pre-aggregated before the shuffle.
    """
    until = layer.log.last() if until is None else until
    if not 0 <= since <= until:
        raise ValueError(f"Version {since} is not one of those from 0 to {until}")
    changed_keys = get_changed_snapshots(layer, since, until, buckets)
    days = collect_distinct_days(changed_keys)
    count_delta = col("gain")
    before = layer.read_version(since, days).withColumn("gain", lit(-1))
    after = layer.read_version(until, days).withColumn("gain", lit(1))
    change_type = when(count_delta > 0, "added").otherwise("removed")
    return (
        semi_join_on_keys(before.union(after), changed_keys.select(*_RAW_KEY))
        .groupBy(*layer.columns)
        .agg(F.sum(count_delta).alias("gain"))
        .filter(count_delta != 0)
        .select(
            *layer.columns,
            change_type.alias("change_type"),
            F.abs(count_delta).alias("n_copies"),
        )
    )


def roll_back(lake: Lake, version: int, buckets: Sequence[str] = ()) -> DataFrame:
    """Restore the raw layer, or selected indexes in it, to an earlier version and republish the dependent days.

    A snapshot absent from that version is deleted, so reads fall back to the imported one if it exists. Quarantined
    rows are retained. The rollback is a regular commit: it is visible to streams, can itself be rolled back, and is
    safe to rerun after an interruption. Returns the republished (bucket, day) pairs.
    """
    layer = lake.raw
    layer.log.complete()
    latest_version = layer.log.last()
    if not 0 <= version <= latest_version:
        raise ValueError(
            f"Version {version} is not one of those from 0 to {latest_version}"
        )
    changed_keys = lake.scratch.table(
        get_changed_snapshots(layer, version, latest_version, buckets)
    )
    if days := collect_distinct_days(changed_keys):
        rows_to_restore = semi_join_on_keys(
            layer.read_version(version, days), changed_keys.select(*_RAW_KEY)
        )
        log.info(
            "Restored %d raw rows of version %d",
            layer.replace_snapshots(rows_to_restore, changed_keys),
            version,
        )
    return publish_snapshots(lake.history, lake, changed_keys, cascade=True)


@query
def raw_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing snapshots into a new lake, apply the redeliveries and return the added and removed rows."""
    with Lake.temporary(spark) as lake:
        lake.raw.load(read_table(spark, data_dir, "raw_snapshots"))
        base_version = lake.raw.log.last()
        replace_raw_days(read_table(spark, data_dir, "snapshot_redeliveries"), lake)
    return get_row_changes(lake.raw, base_version)


@query
def refine_after_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots into a new lake, publish the redeliveries, roll them back and return the republished days."""
    with Lake.temporary(spark) as lake:
        lake.raw.load(read_table(spark, data_dir, "raw_snapshots"))
        base_version = lake.raw.log.last()
        apply_redeliveries(read_table(spark, data_dir, "snapshot_redeliveries"), lake)
        roll_back(lake, base_version)
    return lake.refined.read()
