"""Point-in-time versions of the rolling metrics, so that backtests avoid look-ahead bias from late-arriving files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    inline,
    lag,
    lead,
    lit,
    size,
    struct,
    unix_date,
    when,
)

from foliolake.functions.dates import date_sequence
from foliolake.operators.cleaning import clean_raw_rows
from foliolake.operators.index_sizes import IndexSizes
from foliolake.operators.joins import skew_join
from foliolake.operators.moments import (
    merge_moments,
    statistics_columns,
    aggregate_moments,
)
from foliolake.operators.refining import METRIC_NAMES
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, SNAPSHOT_KEY
from foliolake.sources.lake import Lake
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.scratch import Scratch
from foliolake.sources.tables import read_table

_HOLDING_DAY_KEY = [*HOLDING_KEY, DAY_COLUMN]
# The boundary columns of a validity period, and the change each makes to the number of active rows.
_BOUNDARY_DELTAS = {"known_from": 1, "known_to": -1}


def metric_versions(lake: Lake) -> ParquetTable:
    """Return the table with one row per holding, day and validity period of unchanged lookback weights."""
    schema = f"""
        bucket STRING, {DAY_COLUMN} DATE, ticker STRING, known_from TIMESTAMP_NTZ, known_to TIMESTAMP_NTZ,
        n_weights BIGINT, media_movel_part_7d DOUBLE, volatilidade_part_7d DOUBLE
    """
    return lake.table("metric_versions", schema, {DAY_COLUMN: col(DAY_COLUMN)})


def build_metric_versions(raw: DataFrame, redeliveries: DataFrame, lake: Lake) -> int:
    """Rebuild the metric versions table and return its row count.

    A raw row is valid from its landing time until its day is first redelivered, and a redelivered row until the next
    delivery. Rows are pre-aggregated by validity period, so each holding and day has one entry per landing time in
    its lookback window.
    """
    days = lake.rules.lookback_days
    cleaned_inputs = [
        clean_raw_rows(df, lake.rules.number_format) for df in (raw, redeliveries)
    ]
    periods = lake.scratch.table(_build_validity_periods(*cleaned_inputs, lake.scratch))
    weight_changes = lake.scratch.table(
        _find_weight_changes(periods, days, lake.scratch)
    )
    entries = periods.unionByName(weight_changes, allowMissingColumns=True)
    versions = IndexSizes.of(entries).apply(
        entries, lambda df: _split_into_versions(_build_lookbacks(df, days))
    )
    return metric_versions(lake).overwrite(versions)


def get_metrics_as_of(lake: Lake, as_of: datetime) -> DataFrame:
    """Return the version of each holding and day that was current at the given wall-clock time."""
    return (
        metric_versions(lake)
        .read()
        .filter(
            _is_valid_at(
                struct(*_BOUNDARY_DELTAS), lit(str(as_of)).cast("timestamp_ntz")
            )
        )
    )


def _is_valid_at(period: Column, timestamp: Column) -> Column:
    return (period["known_from"] <= timestamp) & coalesce(
        timestamp < period["known_to"], lit(True)
    )


def _build_validity_periods(
    raw: DataFrame, redeliveries: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return every row that was ever valid, with its validity period."""
    deliveries = redeliveries.select(*SNAPSHOT_KEY, "landed_at").distinct()
    delivery_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy("landed_at")
    delivery_periods = deliveries.withColumn(
        "known_to", lead("landed_at").over(delivery_window)
    )
    first_redeliveries = scratch.table(
        deliveries.groupBy(*SNAPSHOT_KEY).agg(F.min("landed_at").alias("known_to"))
    )
    corrections = skew_join(
        redeliveries, delivery_periods, [*SNAPSHOT_KEY, "landed_at"]
    )
    rows = skew_join(raw, first_redeliveries, SNAPSHOT_KEY, "left").unionByName(
        corrections, allowMissingColumns=True
    )
    periods = rows.select(
        *_HOLDING_DAY_KEY,
        "percentual_part",
        col("landed_at").alias("known_from"),
        "known_to",
    )
    return periods.filter(
        col("ticker").isNotNull()
        & _is_valid_at(struct(*_BOUNDARY_DELTAS), col("known_from"))
    )


def _find_weight_changes(periods: DataFrame, days: int, scratch: Scratch) -> DataFrame:
    """Return, as ``changed_at``, the row expiry times at which the lookback weights of a holding and day change.

    Weights are compared as multisets: they change when the added and expired rows leave a nonzero net count for some
    weight. At all other times an index only gains rows, so nothing can cancel out and no row-level check is needed.
    """
    expiry_times = scratch.table(
        periods.select("bucket", col("known_to").alias("at")).dropna().distinct()
    )
    boundaries = array(
        *[
            struct(col(boundary).alias("at"), lit(delta).alias("step"))
            for boundary, delta in _BOUNDARY_DELTAS.items()
        ]
    )
    events = periods.select(
        *_HOLDING_DAY_KEY, "percentual_part", inline(boundaries)
    ).dropna()

    def get_net_changes(df: DataFrame) -> DataFrame:
        net_counts = df.groupBy(*_HOLDING_DAY_KEY, "at", "percentual_part").agg(
            F.sum("step").alias("step")
        )
        return net_counts.filter(col("step") != 0)

    daily_changes = get_net_changes(
        skew_join(events, expiry_times, expiry_times.columns, "left_semi")
    )
    lookback_changes = get_net_changes(
        daily_changes.withColumn(
            DAY_COLUMN, explode(date_sequence(col(DAY_COLUMN), days))
        )
    )
    return lookback_changes.select(
        *_HOLDING_DAY_KEY, col("at").alias("changed_at")
    ).distinct()


def _build_lookbacks(entries: DataFrame, days: int) -> DataFrame:
    """Collect each holding and day's periods (``own``), lookback periods (``parts``) and change times (``changes``)."""
    lookback_window = (
        Window.partitionBy(*HOLDING_KEY)
        .orderBy(unix_date(DAY_COLUMN))
        .rangeBetween(1 - days, 0)
    )
    period = when(col("known_from").isNotNull(), struct(*_BOUNDARY_DELTAS, "weights"))
    return (
        entries.groupBy(*_HOLDING_DAY_KEY, *_BOUNDARY_DELTAS, "changed_at")
        .agg(aggregate_moments("percentual_part").alias("weights"))
        .groupBy(*_HOLDING_DAY_KEY)
        .agg(
            collect_list(period).alias("own"),
            collect_list("changed_at").alias("changes"),
        )
        .filter(size("own") > 0)
        .withColumn("parts", flatten(collect_list("own").over(lookback_window)))
    )


def _split_into_versions(days: DataFrame) -> DataFrame:
    """Split each holding and day into versions at the times it is added, removed, or changes weights while present."""
    event_time = col("at")
    history_window = Window.partitionBy(*_HOLDING_DAY_KEY).orderBy("at")
    boundary_times = array_distinct(
        array_compact(concat("parts.known_from", "parts.known_to"))
    )
    is_present = col("is_present")

    def has_weights_at_boundary(boundary: str) -> Column:
        return exists(
            "parts",
            lambda period: period[boundary].eqNullSafe(event_time)
            & period["weights"].isNotNull(),
        )

    has_changed = array_contains("changes", event_time) | (
        has_weights_at_boundary("known_from") & ~has_weights_at_boundary("known_to")
    )
    starts_version = (is_present != lag(is_present, 1, False).over(history_window)) | (
        is_present & col("has_changed")
    )
    return (
        days.withColumn("at", explode(boundary_times))
        .filter(event_time >= array_min("own.known_from"))
        .withColumn(
            "current",
            F.filter("parts", lambda period: _is_valid_at(period, event_time)),
        )
        .select(
            *_HOLDING_DAY_KEY,
            event_time,
            has_changed.alias("has_changed"),
            exists("own", lambda period: _is_valid_at(period, event_time)).alias(
                "is_present"
            ),
            merge_moments(col("current.weights")).alias("weights"),
        )
        .withColumn("starts_version", starts_version)
        .filter("starts_version")
        .withColumn("known_to", lead(event_time).over(history_window))
        .filter(is_present)
        .select(
            *_HOLDING_DAY_KEY,
            event_time.alias("known_from"),
            "known_to",
            *statistics_columns(col("weights")),
        )
        .withColumnsRenamed({"n_values": "n_weights", **METRIC_NAMES})
    )


@query
def point_in_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each holding's 7-day metrics as late and corrected files arrived."""
    with Lake.temporary(spark) as lake:
        tables = (
            read_table(spark, data_dir, name)
            for name in ("raw_snapshots", "snapshot_redeliveries")
        )
        build_metric_versions(*tables, lake)
    return metric_versions(lake).read()
