"""Streaming jobs over storage notifications: request deduplication, burst sessionization and traffic monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    trunc,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from foliolake.functions.dates import parse_day, parse_instant, time_bucket
from foliolake.registry import query
from foliolake.session import scoped_settings
from foliolake.sources.lake import Lake
from foliolake.sources.notifications import (
    accepted_requests,
    flatten_records,
    is_created_event,
    route_records,
    unusable_records,
)
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.tables import stream_table
from foliolake.streaming.batches import merge_idempotent, start_stream

# Maximum gap between consecutive requests in the same burst.
BURST_GAP = timedelta(minutes=10)
# A notification received more than this long after its event time counts as delayed.
DELAY_LIMIT = timedelta(minutes=5)

_REQUEST_KEY = ["bucket", "job_date"]
_FILE_KEY = [*_REQUEST_KEY, "object_key"]


def file_requests(lake: Lake) -> ParquetTable:
    """Return the table with exactly one refinement request per raw file."""
    schema = """
        bucket STRING, object_key STRING, job_date STRING, first_received_at TIMESTAMP_NTZ, n_notices BIGINT,
        batch_id BIGINT
    """
    return lake.table("file_requests", schema, {"day": parse_day(col("job_date"))})


def dead_letter_table(lake: Lake) -> ParquetTable:
    """Return the dead-letter table of malformed payloads and invalid records skipped by the request stream."""
    schema = "delivery_id BIGINT, received_at TIMESTAMP_NTZ, record_index INT, verdict STRING"
    return lake.table(
        "set_aside_records",
        schema,
        {"month": trunc(col("received_at").cast("date"), "month")},
    )


def deduplicate_requests(
    notifications: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate at-least-once notifications into one request per file; duplicates increment ``n_notices``."""

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        routed_records = lake.scratch.table(batch_df)
        invalid_records = unusable_records(routed_records)
        dead_letter_table(lake).replace_keys(
            invalid_records, invalid_records.select("delivery_id", "received_at")
        )
        requests = accepted_requests(routed_records).withColumns(
            {"first_received_at": col("received_at"), "n_notices": lit(1)}
        )
        merge_idempotent(
            file_requests(lake),
            _aggregate_notification_totals(requests),
            batch_id,
            _FILE_KEY,
            _aggregate_notification_totals,
        )

    return start_stream(
        route_records(notifications), lake, "file_requests", process_batch, interval
    )


def _aggregate_notification_totals(notices: DataFrame) -> DataFrame:
    return notices.groupBy(*_FILE_KEY).agg(
        F.min("first_received_at").alias("first_received_at"),
        F.sum("n_notices").alias("n_notices"),
    )


def request_bursts(lake: Lake) -> ParquetTable:
    """Return the table with one row per burst of requests for the same bucket and date."""
    schema = """
        bucket STRING, job_date STRING, first_received_at TIMESTAMP_NTZ, last_received_at TIMESTAMP_NTZ,
        n_requests BIGINT, batch_id BIGINT
    """
    return lake.table("request_bursts", schema, {"day": parse_day(col("job_date"))})


def fold_bursts(
    notifications: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Sessionize requests into bursts. Bursts are never finalized: a late request may extend one or merge two."""

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        # All requests in a slot of length BURST_GAP belong to the same burst, so pre-aggregating
        # reduces a traffic spike to one row per slot before the shuffle.
        slot_totals = batch_df.groupBy(
            *_REQUEST_KEY, time_bucket(col("received_at"), BURST_GAP).alias("slot")
        ).agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("n_requests"),
        )
        merge_idempotent(
            request_bursts(lake),
            lake.scratch.table(slot_totals),
            batch_id,
            _REQUEST_KEY,
            _merge_bursts,
        )

    requests = accepted_requests(route_records(notifications)).select(
        *_REQUEST_KEY, "received_at"
    )
    return start_stream(requests, lake, "request_bursts", process_batch, interval)


def _merge_bursts(spans: DataFrame) -> DataFrame:
    """Merge time intervals that overlap or are at most ``BURST_GAP`` apart."""
    window_spec = Window.partitionBy(*_REQUEST_KEY).orderBy("first_received_at")
    burst_cutoff = (
        F.max("last_received_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        + BURST_GAP
    )
    return (
        spans.withColumn("starts_burst", col("first_received_at") > burst_cutoff)
        .withColumn("burst", count_if("starts_burst").over(window_spec))
        .groupBy(*_REQUEST_KEY, "burst")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("n_requests").alias("n_requests"),
        )
    )


def traffic_windows(lake: Lake) -> ParquetTable:
    """Return the table with one row per one-hour sliding window of event time."""
    schema = """
        window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, n_records BIGINT, n_created BIGINT,
        created_bytes BIGINT, n_delayed BIGINT
    """
    return lake.table(
        "traffic_windows",
        schema,
        {"month": trunc(col("window_start").cast("date"), "month")},
    )


def monitor_traffic(
    notifications: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Count records, created objects and delayed notifications in one-hour windows that slide every 15 minutes.

    State grows by only 96 rows per day regardless of data volume, so it stays in Spark's built-in state store.
    """
    is_created = is_created_event(col("event_name"))
    windowed_counts = (
        flatten_records(notifications)
        .withColumn("event_time", parse_instant(col("event_time")))
        .groupBy(window("event_time", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("n_records"),
            count_if(is_created).alias("n_created"),
            coalesce(F.sum(when(is_created, col("size_bytes"))), lit(0)).alias(
                "created_bytes"
            ),
            count_if(col("received_at") > col("event_time") + DELAY_LIMIT).alias(
                "n_delayed"
            ),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        updated_windows = lake.scratch.table(batch_df)
        traffic_windows(lake).replace_keys(
            updated_windows, updated_windows.select("window_start")
        )

    # Each micro-batch writes one file per state partition. The state is small, so one partition per core is enough.
    spark = notifications.sparkSession
    with scoped_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        return start_stream(
            windowed_counts,
            lake,
            "traffic_windows",
            process_batch,
            interval,
            output_mode="update",
        )


@query
def stream_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notifications into a temporary lake and return one refinement request per raw file."""
    lake = Lake.temporary(spark)
    deduplicate_requests(
        stream_table(spark, data_dir, "object_notifications"), lake
    ).awaitTermination()
    return file_requests(lake).read().drop("batch_id")


@query
def stream_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notifications into a temporary lake and return the request bursts."""
    lake = Lake.temporary(spark)
    fold_bursts(
        stream_table(spark, data_dir, "object_notifications"), lake
    ).awaitTermination()
    return request_bursts(lake).read().drop("batch_id")


@query
def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notifications into a temporary lake and return the write traffic per one-hour sliding window."""
    lake = Lake.temporary(spark)
    monitor_traffic(
        stream_table(spark, data_dir, "object_notifications"), lake
    ).awaitTermination()
    return traffic_windows(lake).read()
