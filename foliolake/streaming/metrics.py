"""Streaming jobs that incrementally maintain each holding's latest moving average and volatility."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from foliolake.analytics.panel import ticker_rows
from foliolake.functions.dates import date_sequence, lookback_start
from foliolake.operators.cleaning import filter_valid_dates, parse_numeric_columns
from foliolake.operators.joins import skew_join
from foliolake.operators.moments import (
    MOMENTS_TYPE,
    merge_moments,
    statistics_columns,
    aggregate_moments,
)
from foliolake.operators.refining import (
    METRIC_NAMES,
    get_dependent_snapshots,
    get_lookback_snapshots,
)
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, SNAPSHOT_KEY
from foliolake.sources.lake import Lake
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.snapshots import SnapshotSource
from foliolake.sources.tables import stream_table
from foliolake.streaming.batches import merge_idempotent, start_stream


def latest_metrics(lake: Lake) -> ParquetTable:
    """Return the table with one row per holding. ``recent`` holds the weight moments for each day in its window."""
    schema = f"""
        bucket STRING, ticker STRING, {DAY_COLUMN} DATE, n_values BIGINT, media_movel_part_7d DOUBLE,
        volatilidade_part_7d DOUBLE, recent ARRAY<STRUCT<day: DATE, weights: {MOMENTS_TYPE}>>, batch_id BIGINT
    """
    return lake.table_by_bucket("latest_metrics", schema)


def track_latest_metrics(
    raw: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert metrics for the holdings in each micro-batch. Requires exactly-once delivery of input rows.

    A holding's latest date never decreases, so days that leave its window can be evicted. State is
    therefore bounded to one aggregate per holding and lookback day, regardless of input volume.
    """

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        combine = partial(_merge_current_window, days=lake.rules.lookback_days)
        merge_idempotent(
            latest_metrics(lake),
            lake.scratch.table(combine(_aggregate_daily(batch_df))),
            batch_id,
            HOLDING_KEY,
            combine,
        )

    return start_stream(
        _select_weights(raw, lake), lake, "latest_metrics", process_batch, interval
    )


def watch_latest_metrics(
    source: SnapshotSource,
    lake: Lake,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain the latest metrics for a source whose snapshots can be overwritten, such as the lake's own history.

    The stream only identifies changed snapshots. Holdings that are or were in them are recomputed from their lookback
    window. Earlier history is scanned only when a correction removes a holding from its latest snapshot.
    """

    def process_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        table = latest_metrics(lake)
        days = lake.rules.lookback_days
        materialize = lake.scratch.table
        table.log.complete()
        changed_snapshots = materialize(
            filter_valid_dates(batch_df).select(*SNAPSHOT_KEY).distinct()
        )
        incoming = skew_join(
            _select_weights(source.read_covering(changed_snapshots), lake),
            changed_snapshots,
            SNAPSHOT_KEY,
            "left_semi",
        )
        incoming = materialize(
            incoming.groupBy(*HOLDING_KEY).agg(F.max(DAY_COLUMN).alias(DAY_COLUMN))
        )
        existing = table.read_near(changed_snapshots).select(*HOLDING_KEY, DAY_COLUMN)
        dependent_holdings = skew_join(
            existing,
            get_dependent_snapshots(changed_snapshots, days),
            SNAPSHOT_KEY,
            "left_semi",
        )
        affected_keys = materialize(
            dependent_holdings.select(*HOLDING_KEY)
            .union(incoming.select(*HOLDING_KEY))
            .distinct()
        )

        existing = existing.join(affected_keys, HOLDING_KEY, "left_semi")
        candidate_dates = incoming.union(
            skew_join(existing, changed_snapshots, SNAPSHOT_KEY, "left_anti")
        )
        reloaded = skew_join(
            existing, changed_snapshots, SNAPSHOT_KEY, "left_semi"
        ).withColumnRenamed(DAY_COLUMN, "was")
        retracted = materialize(
            reloaded.join(incoming, HOLDING_KEY, "left").filter(
                ~(col(DAY_COLUMN) >= col("was")).eqNullSafe(True)
            )
        )
        if not retracted.isEmpty():
            history = skew_join(
                _select_weights(source.read(), lake),
                retracted.select(*HOLDING_KEY),
                HOLDING_KEY,
                "left_semi",
            )
            candidate_dates = candidate_dates.union(
                history.select(*HOLDING_KEY, DAY_COLUMN)
            )
        lookbacks = materialize(
            get_lookback_snapshots(
                candidate_dates.groupBy(*HOLDING_KEY).agg(
                    F.max(DAY_COLUMN).alias(DAY_COLUMN)
                ),
                days,
            )
        )
        weights = skew_join(
            _select_weights(source.read_covering(lookbacks), lake),
            affected_keys,
            HOLDING_KEY,
            "left_semi",
        )
        metrics = _merge_current_window(_aggregate_daily(weights), days)
        table.replace_keys(
            metrics.withColumn("batch_id", lit(None).cast("bigint")), affected_keys
        )

    return start_stream(
        source.changes(files_per_batch), lake, "watch_metrics", process_batch, interval
    )


def _select_weights(raw: DataFrame, lake: Lake) -> DataFrame:
    return ticker_rows(parse_numeric_columns(raw, lake.rules.number_format)).select(
        *HOLDING_KEY, DAY_COLUMN, "percentual_part"
    )


def _aggregate_daily(weights: DataFrame) -> DataFrame:
    daily_moments = struct(
        col(DAY_COLUMN).alias("day"),
        aggregate_moments("percentual_part").alias("weights"),
    )
    return weights.groupBy(*HOLDING_KEY, DAY_COLUMN).agg(
        array(daily_moments).alias("recent")
    )


def _merge_current_window(parts: DataFrame, days: int) -> DataFrame:
    """Merge each holding's partial aggregates into one per day of the window ending on its latest date."""

    def merge_daily_moments(day: Column) -> Column:
        moments = merge_moments(
            F.filter("seen", lambda entry: entry["day"] == day)["weights"]
        )
        return struct(day.alias("day"), moments.alias("weights"))

    return (
        parts.groupBy(*HOLDING_KEY)
        .agg(
            F.max(DAY_COLUMN).alias(DAY_COLUMN),
            flatten(collect_list("recent")).alias("seen"),
        )
        .withColumn(
            "recent",
            transform(
                date_sequence(lookback_start(col(DAY_COLUMN), days), days),
                merge_daily_moments,
            ),
        )
        .withColumn("window", merge_moments(col("recent.weights")))
        .select(*HOLDING_KEY, DAY_COLUMN, *statistics_columns(col("window")), "recent")
        .withColumnsRenamed(METRIC_NAMES)
    )


@query
def stream_latest_ticker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows into a temporary lake and return each holding's latest 7-day metrics."""
    lake = Lake.temporary(spark)
    track_latest_metrics(
        stream_table(spark, data_dir, "raw_snapshots"), lake
    ).awaitTermination()
    return latest_metrics(lake).read().drop("recent", "batch_id")
