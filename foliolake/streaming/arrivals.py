"""Streaming jobs that register raw file arrivals and check whether each was followed by a timely run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, least, lit, struct
from pyspark.sql.streaming import StreamingQuery

from foliolake.functions.dates import parse_day, time_bucket
from foliolake.functions.object_keys import DAY_FOLDER_PREFIX, PARQUET_SUFFIX, day_text
from foliolake.operators.cleaning import filter_valid_dates
from foliolake.operators.joins import skew_join
from foliolake.plans.repair import replace_raw_days
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, SNAPSHOT_KEY
from foliolake.sources.lake import Lake
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.snapshots import SnapshotSource
from foliolake.sources.tables import read_table, stream_table
from foliolake.streaming.batches import KeyedStateStore, merge_idempotent, start_stream

# A run matches a file if it starts at most this long after the file was written.
MATCH_WINDOW = timedelta(minutes=10)

_FILE_KEY = ["bucket", "dt", "file_name"]
_REQUEST_KEY = ["bucket", "job_date"]
_EVENT_SCHEMA = (
    "bucket STRING, job_date STRING, at TIMESTAMP_NTZ, object_key STRING, run_id BIGINT"
)


def file_register(lake: Lake) -> ParquetTable:
    """Return the file register table, which has one row per raw file."""
    schema = f"""
        bucket STRING, dt STRING, file_name STRING, n_rows BIGINT, landed_at TIMESTAMP_NTZ,
        {DAY_COLUMN} DATE, days_late INT, batch_id BIGINT
    """
    return lake.table("file_register", schema, {DAY_COLUMN: col(DAY_COLUMN)})


def register_arrivals(
    raw: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Record the row count and lateness of each incoming Parquet file, even if it spans micro-batches.

    Requires exactly-once delivery of input rows.
    """

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        file_totals = lake.scratch.table(
            _aggregate_file_totals(batch_df.withColumn("n_rows", lit(1)))
        )
        merge_idempotent(
            file_register(lake),
            file_totals,
            batch_id,
            [*_FILE_KEY, DAY_COLUMN],
            _aggregate_file_totals,
        )

    return start_stream(
        _filter_parquet_rows(raw), lake, "file_register", process_batch, interval
    )


def watch_arrivals(
    source: SnapshotSource,
    lake: Lake,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain the file register for a source whose snapshots can be overwritten, such as the lake's own history.

    The stream only identifies changed snapshots. Their file totals are recomputed, which overwrites the counts of
    redelivered files and deletes the entries for files removed by a reload.
    """

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        changed_snapshots = lake.scratch.table(
            filter_valid_dates(batch_df).select(*SNAPSHOT_KEY).distinct()
        )
        # Aggregate before the join so that it shuffles only one row per file.
        rows = _filter_parquet_rows(
            filter_valid_dates(source.read_covering(changed_snapshots))
        )
        file_totals = skew_join(
            _aggregate_file_totals(rows.withColumn("n_rows", lit(1))),
            changed_snapshots,
            SNAPSHOT_KEY,
            "left_semi",
        )
        file_register(lake).replace_keys(
            file_totals.withColumn("batch_id", lit(None).cast("bigint")),
            changed_snapshots,
        )

    return start_stream(
        source.changes(files_per_batch), lake, "watch_files", process_batch, interval
    )


def _filter_parquet_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(col("file_name").endswith(PARQUET_SUFFIX)).select(
        *_FILE_KEY, "landed_at"
    )


def _aggregate_file_totals(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy(*_FILE_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), F.min("landed_at").alias("landed_at"))
        .withColumn(DAY_COLUMN, parse_day(col("dt")))
        .withColumn("days_late", datediff(col("landed_at").cast("date"), DAY_COLUMN))
    )


def run_matches(lake: Lake) -> ParquetTable:
    """Return the table with one row per raw file, summarizing its matching runs."""
    schema = """
        bucket STRING, object_key STRING, job_date STRING, n_runs BIGINT, first_run_id BIGINT,
        first_started_at TIMESTAMP_NTZ
    """
    return lake.table("run_matches", schema, {"day": parse_day(col("job_date"))})


def match_arrivals_to_runs(
    objects: DataFrame, runs: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Match each raw file to the runs for its bucket and date that started within ``MATCH_WINDOW`` after it.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, both streams are unioned
    into one state store, and each micro-batch recomputes the matches for the affected buckets and dates.
    """
    object_key = col("object_key")
    file_events = objects.filter(
        object_key.startswith(DAY_FOLDER_PREFIX) & object_key.endswith(PARQUET_SUFFIX)
    ).select(
        "bucket",
        day_text(object_key).alias("job_date"),
        col("last_modified").alias("at"),
        object_key,
    )
    run_events = runs.select(*_REQUEST_KEY, col("started_at").alias("at"), "run_id")

    def deduplicate_events(events: DataFrame) -> DataFrame:
        return events.groupBy(*_REQUEST_KEY, "at", "object_key", "run_id").agg(
            F.max("batch_id").alias("batch_id")
        )

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        state_store = KeyedStateStore(
            lake,
            "match_inbox",
            _EVENT_SCHEMA,
            _REQUEST_KEY,
            parse_day(col("job_date")),
            deduplicate_events,
        )
        events = lake.scratch.table(state_store.add(batch_df, batch_id))
        run_matches(lake).replace_keys(
            match_runs(events), events.select(*_REQUEST_KEY).distinct()
        )

    return start_stream(
        file_events.unionByName(run_events, allowMissingColumns=True),
        lake,
        "run_matches",
        process_batch,
        interval,
    )


def match_runs(events: DataFrame, window: timedelta = MATCH_WINDOW) -> DataFrame:
    """For each file, return the count and earliest of the runs for its bucket and date within ``window`` after it.

    Avoids a range join by splitting time into slots of length ``window``. A file matches the runs at or after it
    in its own slot, plus the runs in the next slot that fall at or before it when shifted back by one slot.
    Both are computed as cumulative aggregates over the distinct timestamps in a slot.
    """
    event_time = col("at")
    run = struct(
        col("at").alias("first_started_at"), col("run_id").alias("first_run_id")
    )
    files = (
        events.filter(col("object_key").isNotNull())
        .groupBy(*_REQUEST_KEY, "object_key")
        .agg(F.max(event_time).alias("at"))
    )
    runs = events.filter(col("run_id").isNotNull())
    runs_by_timestamp = (
        runs.select(*_REQUEST_KEY, event_time, run.alias("own"))
        .unionByName(
            runs.select(
                *_REQUEST_KEY, (event_time - window).alias("at"), run.alias("next")
            ),
            allowMissingColumns=True,
        )
        .unionByName(files.select(*_REQUEST_KEY, event_time), allowMissingColumns=True)
        .groupBy(*_REQUEST_KEY, "at")
        .agg(
            count("own").alias("n_own"),
            F.min("own").alias("own"),
            count("next").alias("n_next"),
            F.min("next").alias("next"),
        )
        .withColumn("slot", time_bucket(event_time, window))
    )

    def apply_slot_windows(
        same_slot_agg: Column, next_slot_agg: Column
    ) -> tuple[Column, Column]:
        slot_window = Window.partitionBy(*_REQUEST_KEY, "slot")
        return same_slot_agg.over(
            slot_window.orderBy(event_time.desc())
        ), next_slot_agg.over(slot_window.orderBy(event_time))

    n_same_slot, n_next_slot = apply_slot_windows(F.sum("n_own"), F.sum("n_next"))
    first_run = least(*apply_slot_windows(F.min("own"), F.min("next")))
    matches = runs_by_timestamp.select(
        *_REQUEST_KEY,
        event_time,
        (n_same_slot + n_next_slot).alias("n_runs"),
        first_run.alias("first"),
    )
    return skew_join(files, matches, [*_REQUEST_KEY, "at"]).select(
        *_REQUEST_KEY, "object_key", "n_runs", "first.*"
    )


@query
def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows into a temporary lake and return its file register."""
    lake = Lake.temporary(spark)
    register_arrivals(
        stream_table(spark, data_dir, "raw_snapshots"), lake
    ).awaitTermination()
    return file_register(lake).read().drop("batch_id")


@query
def stream_logged_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file register built from a temporary lake's change log after an initial load and corrections."""
    lake = Lake.temporary(spark)
    lake.raw.load(read_table(spark, data_dir, "raw_snapshots"))
    watch_arrivals(lake.history, lake).awaitTermination()
    replace_raw_days(read_table(spark, data_dir, "snapshot_redeliveries"), lake)
    watch_arrivals(lake.history, lake).awaitTermination()
    return file_register(lake).read().drop("batch_id")


@query
def stream_arrival_run_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored objects and runs into a temporary lake and return each raw file with its matching runs."""
    lake = Lake.temporary(spark)
    objects = stream_table(spark, data_dir, "lake_objects")
    runs = stream_table(spark, data_dir, "refine_runs")
    match_arrivals_to_runs(objects, runs, lake).awaitTermination()
    return run_matches(lake).read()
