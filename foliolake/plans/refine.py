"""Refinement jobs: publish one day, a date range, selected snapshots, or only the latest day of each index."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
)

from foliolake.functions.dates import parse_day, with_lookback
from foliolake.operators.cleaning import (
    filter_date_range,
    filter_valid_dates,
    collect_distinct_days,
)
from foliolake.operators.index_sizes import IndexSizes
from foliolake.operators.joins import skew_join, split_by_key_filter
from foliolake.operators.refining import (
    get_dependent_snapshots,
    get_lookback_snapshots,
    refine_range,
    refine_snapshots,
)
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, SNAPSHOT_KEY, SUCCEEDED
from foliolake.sources.lake import Lake
from foliolake.sources.snapshots import (
    SnapshotSource,
    to_raw_keys,
    compute_snapshot_sizes,
)
from foliolake.sources.tables import SnapshotExport

log = logging.getLogger(__name__)

DEFAULT_PROCESS_DATE = date(2024, 6, 12)


@dataclass(frozen=True)
class RunSummary:
    """Status, row counts and output location of a single-day refinement run."""

    job_name: str
    status: str
    process_date: date
    output_rows: int
    lookback_rows: int
    table: str
    path: str
    elapsed_seconds: float


@dataclass(frozen=True)
class BackfillSummary:
    """Counts of the days and rows written by a backfill, and of the raw rows with an invalid date."""

    days: int
    output_rows: int
    rows_with_invalid_date: int


def publish_day(
    raw: SnapshotSource,
    lake: Lake,
    day: date,
    job_name: str,
    replace_table: bool = False,
) -> RunSummary:
    """Refine one day from its lookback window and overwrite that day's published rows.

    With ``replace_table``, all other days that were published for the source's indexes are dropped.
    """
    start_time = time.monotonic()
    history = raw.read(with_lookback([day], lake.rules.lookback_days))
    rows = refine_range(history, day, day, lake.rules, IndexSizes.of(history))
    size_hint = filter_valid_dates(filter_date_range(history, day, day))
    output_rows = _overwrite_days(
        raw, lake, rows, size_hint, None if replace_table else [day]
    )
    summary = RunSummary(
        job_name,
        SUCCEEDED,
        day,
        output_rows,
        filter_valid_dates(history).count(),
        lake.refined.name,
        lake.refined.path,
        round(time.monotonic() - start_time, 2),
    )
    log.info("%s", summary)
    return summary


def count_run_rows(history: DataFrame, day: date) -> DataFrame:
    """Return one row with a run's expected output and input row counts; a run writes one row per raw row of its day."""
    return filter_valid_dates(history).agg(
        count_if(col(DAY_COLUMN) == day).alias("output_rows"),
        count("*").alias("lookback_rows"),
    )


def publish_snapshots(
    raw: SnapshotSource, lake: Lake, snapshots: DataFrame, cascade: bool = False
) -> DataFrame:
    """Refine the given (bucket, day) pairs in one pass and overwrite only those in the refined table.

    With ``cascade``, later days whose lookback window includes one of them are republished too. Returns the
    distinct republished pairs; a pair without raw rows ends up with no refined rows.
    """
    # Partition by bucket so that the keys, once exploded over the lookback window, are deduplicated without a shuffle.
    keys = (
        snapshots.select(*SNAPSHOT_KEY).filter(raw.speaks_for()).repartition("bucket")
    )
    lookback_days = lake.rules.lookback_days
    lookback_keys = lake.scratch.table(
        get_lookback_snapshots(
            get_dependent_snapshots(keys, lookback_days) if cascade else keys,
            lookback_days,
        )
    )
    target_keys, (rows, size_hint) = lookback_keys.filter("wanted").drop(
        "wanted"
    ), _refine_with_sizes(raw, lake, lookback_keys)
    lake.refined.replace_snapshots(rows, target_keys, size_hint)
    return target_keys


def with_output_rows(snapshots: DataFrame, lake: Lake) -> DataFrame:
    """Add an ``output_rows`` column with the refined table's row count for each (bucket, day) pair."""
    row_counts = (
        lake.refined.read_covering(snapshots)
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("output_rows"))
    )
    return snapshots.join(row_counts, SNAPSHOT_KEY, "left").fillna(0, "output_rows")


def backfill(
    raw: SnapshotSource, lake: Lake, first: date | None = None, last: date | None = None
) -> BackfillSummary:
    """Rebuild the refined days from ``first`` to ``last`` (all days by default) in one pass.

    The result depends only on the raw rows, so the backfill is idempotent and can be rerun after an interruption.
    """

    def in_range(day: date | None) -> bool:
        return day is not None and (first or date.min) <= day <= (last or date.max)

    history = raw.read()
    date_filter = parse_day(col("dt")).between(
        str(first or date.min), str(last or date.max)
    )
    sizes = lake.scratch.table(
        compute_snapshot_sizes(history.filter(coalesce(date_filter, lit(True))))
    )
    rows_per_day = dict(sizes.groupBy(parse_day(col("dt"))).sum("n_rows").collect())
    raw_days = [day for day in rows_per_day if in_range(day)]
    published_days = [day for day in lake.refined.days() if in_range(day)]
    # A range with a start date also reads the lookback days before it, which ``sizes`` does not cover.
    lookback_start = first and with_lookback([first], lake.rules.lookback_days)[0]
    sizing_input = (
        filter_date_range(history, lookback_start, last) if lookback_start else sizes
    )
    rows = refine_range(history, first, last, lake.rules, IndexSizes.of(sizing_input))
    size_hint = filter_valid_dates(sizes)
    output_rows = _overwrite_days(
        raw, lake, rows, size_hint, {*raw_days, *published_days}
    )

    summary = BackfillSummary(len(raw_days), output_rows, rows_per_day.get(None, 0))
    log.info("%s", summary)
    return summary


def publish_latest_only(raw: SnapshotSource, lake: Lake) -> None:
    """Overwrite the refined table with each index's latest day, dropping all previously published days."""
    latest = (
        filter_valid_dates(raw.read())
        .groupBy("bucket")
        .agg(F.max(DAY_COLUMN).alias(DAY_COLUMN))
    )
    lookback_keys = lake.scratch.table(
        get_lookback_snapshots(latest, lake.rules.lookback_days)
    )
    _overwrite_days(raw, lake, *_refine_with_sizes(raw, lake, lookback_keys), None)


def _refine_with_sizes(
    raw: SnapshotSource, lake: Lake, lookback_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the refined rows of the ``wanted`` snapshots, and their raw sizes as a size hint for the write."""
    # The files often contain many unrelated snapshots, so filter those out before any shuffle.
    history, _ = split_by_key_filter(
        raw.read_covering(lookback_keys), to_raw_keys(lookback_keys)
    )
    sizes = filter_valid_dates(lake.scratch.table(compute_snapshot_sizes(history)))
    rows = refine_snapshots(history, lookback_keys, lake.rules, IndexSizes.of(sizes))
    return rows, skew_join(
        sizes, lookback_keys.filter("wanted"), SNAPSHOT_KEY, "left_semi"
    )


def _overwrite_days(
    raw: SnapshotSource,
    lake: Lake,
    rows: DataFrame,
    size_hint: DataFrame,
    days: Collection[date] | None,
) -> int:
    """Overwrite ``days`` (all days if None) of the source's indexes with ``rows`` and return the row count."""
    table = lake.refined
    if not raw.buckets:
        return (
            table.overwrite(rows, size_hint)
            if days is None
            else table.replace_partitions(rows, days, size_hint)
        )
    days = {*collect_distinct_days(size_hint), *table.days()} if days is None else days
    buckets = lake.spark.range(1).select(
        explode(lit(list(raw.buckets))).alias("bucket")
    )
    days_array = from_json(lit(json.dumps(list(map(str, days)))), "array<date>")
    return table.replace_snapshots(
        rows, buckets.withColumn(DAY_COLUMN, explode(days_array)), size_hint
    )


@query
def refine_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Load a day's lookback window into a new lake, publish the day by ticker and return the refined table."""
    with Lake.temporary(spark, by_ticker=True) as lake:
        lake.raw.load(SnapshotExport(spark, data_dir).read(with_lookback([day])))
        publish_day(lake.raw, lake, day, "refine_day")
    return lake.refined.read()


@query
def refine_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full history of every index in a new lake and return the refined table."""
    with Lake.temporary(spark) as lake:
        backfill(SnapshotExport(spark, data_dir), lake)
    return lake.refined.read()


@query
def refine_latest_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only each index's latest day, by ticker, in a new lake and return the refined table."""
    with Lake.temporary(spark, by_ticker=True) as lake:
        publish_latest_only(SnapshotExport(spark, data_dir), lake)
    return lake.refined.read()
