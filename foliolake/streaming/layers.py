"""Streaming jobs that ingest pages into the raw layer and publish raw snapshots to the refined layer."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from foliolake.functions.dates import parse_day
from foliolake.operators.cleaning import filter_valid_dates
from foliolake.operators.joins import skew_join
from foliolake.plans.ingest import ingest
from foliolake.plans.refine import backfill, publish_snapshots
from foliolake.plans.repair import apply_redeliveries, replace_raw_days
from foliolake.registry import query
from foliolake.schemas import (
    DAY_COLUMN,
    FETCH_KEY,
    INPUT_SCHEMAS,
    RAW_SCHEMA,
    SNAPSHOT_KEY,
)
from foliolake.sources.lake import Lake
from foliolake.sources.snapshots import SnapshotSource
from foliolake.sources.tables import SnapshotExport, read_table, stream_table
from foliolake.streaming.batches import KeyedStateStore, start_stream


def ingest_as_pages_land(
    pages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Ingest a daily snapshot once all pages of its fetch have arrived, in any order.

    Pages are buffered in a state store, where a redelivered page replaces its previous version. Each micro-batch
    re-evaluates all fetches for the affected buckets and dates.
    """

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        schema = f"{INPUT_SCHEMAS['portfolio_pages']}, {DAY_COLUMN} DATE"
        state_store = KeyedStateStore(
            lake,
            "page_inbox",
            schema,
            SNAPSHOT_KEY,
            col(DAY_COLUMN),
            _deduplicate_pages,
        )
        lake.raw.log.complete()
        ingest(
            state_store.add(
                batch_df.withColumn(DAY_COLUMN, col("fetched_at").cast("date")),
                batch_id,
            ),
            lake,
            retract=True,
        )

    return start_stream(pages, lake, "ingest_pages", process_batch, interval)


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    latest_page = max_by(struct("*"), struct("page_id", "batch_id")).alias("page")
    return pages.groupBy(*FETCH_KEY, "page_number").agg(latest_page).select("page.*")


def stored_snapshots(lake: Lake) -> DataFrame:
    """Return each snapshot in the raw layer with its fetch time and its page, row and ticker counts."""
    group_columns = (
        "bucket",
        col(DAY_COLUMN).alias("dt"),
        col("landed_at").alias("fetched_at"),
    )
    return (
        filter_valid_dates(lake.raw.read())
        .groupBy(*group_columns)
        .agg(
            count_distinct("file_name").alias("n_pages"),
            count("*").alias("n_rows"),
            count_distinct("codigo").alias("n_tickers"),
        )
    )


def refine_on_arrival(
    raw: SnapshotSource,
    lake: Lake,
    interval: str | None = None,
    files_per_batch: int | None = None,
    cascade: bool = True,
) -> StreamingQuery:
    """Republish each added, updated or deleted snapshot, however old, and the dates whose lookback includes it.

    The stream only identifies changed snapshots; their history is batch-read from the same source.
    Each set of indexes has its own checkpoint, since several queries may consume the same source.
    """

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        publish_snapshots(
            raw,
            lake,
            filter_valid_dates(batch_df).select(*SNAPSHOT_KEY).distinct(),
            cascade,
        )

    checkpoint_suffix = (
        hashlib.sha256(repr(sorted(raw.buckets)).encode()).hexdigest()[:16]
        if raw.buckets
        else "all"
    )
    return start_stream(
        raw.changes(files_per_batch),
        lake,
        f"refine_on_arrival_{checkpoint_suffix}",
        process_batch,
        interval,
    )


def redelivery_inbox(lake: Lake) -> KeyedStateStore:
    """Return the state store that retains only the latest delivery of each redelivered snapshot."""

    def filter_latest_deliveries(df: DataFrame) -> DataFrame:
        latest_deliveries = df.groupBy("bucket", "dt").agg(
            F.max("landed_at").alias("landed_at")
        )
        return skew_join(df, latest_deliveries, latest_deliveries.columns, "left_semi")

    return KeyedStateStore(
        lake,
        "redelivery_inbox",
        RAW_SCHEMA,
        ["bucket", "dt"],
        parse_day(col("dt")),
        filter_latest_deliveries,
    )


def apply_late_snapshots(
    redeliveries: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Apply corrected snapshots to the raw layer and the refined table as they arrive.

    The state store reassembles deliveries that span micro-batches and ignores any that arrive after
    a newer one. Deliveries with a missing bucket or an invalid date are quarantined.
    """

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        apply_redeliveries(redelivery_inbox(lake).add(batch_df, batch_id), lake)

    return start_stream(redeliveries, lake, "late_snapshots", process_batch, interval)


@query
def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages into a temporary lake and summarize each snapshot in its raw layer."""
    lake = Lake.temporary(spark)
    ingest_as_pages_land(
        stream_table(spark, data_dir, "portfolio_pages"), lake
    ).awaitTermination()
    return stored_snapshots(lake)


@query
def stream_refine_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the raw files into a temporary lake as they arrive and return the refined table."""
    lake = Lake.temporary(spark)
    refine_on_arrival(SnapshotExport(spark, data_dir), lake).awaitTermination()
    return lake.refined.read()


@query
def stream_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a temporary lake from the existing snapshots, stream in the corrections and return the refined table."""
    lake = Lake.temporary(spark)
    lake.raw.load(read_table(spark, data_dir, "raw_snapshots"))
    backfill(lake.history, lake)
    apply_late_snapshots(
        stream_table(spark, data_dir, "snapshot_redeliveries"), lake
    ).awaitTermination()
    return lake.refined.read()


@query
def stream_refine_logged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the refined table from a temporary lake's change log.

    Processes the initial load, then restarts the query to process the corrections.
    """
    lake = Lake.temporary(spark)
    lake.raw.load(read_table(spark, data_dir, "raw_snapshots"))
    refine_on_arrival(lake.history, lake).awaitTermination()
    replace_raw_days(read_table(spark, data_dir, "snapshot_redeliveries"), lake)
    refine_on_arrival(lake.history, lake).awaitTermination()
    return lake.refined.read()
