"""Incrementally maintained constituent tables: latest state and attribute history (SCD Type 2).

Both merges resolve conflicts using only min and max, so they are idempotent and order-independent.
A load can be replayed, split or applied out of order without changing the resulting tables.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    flatten,
    lag,
    lead,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from foliolake.analytics.panel import ticker_rows
from foliolake.operators.cleaning import filter_date_range, parse_numeric_columns
from foliolake.operators.joins import skew_join
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY
from foliolake.sources.lake import Lake
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.tables import read_raw

DEFAULT_SECOND_LOAD_DATE = date(2024, 6, 1)

# A holding's latest state is its last row when sorted by these columns in ascending order, nulls first.
_PRECEDENCE_COLUMNS = [
    "last_seen",
    "landed_at",
    "percentual_part",
    "qtd_teorica",
    "nome_empresa",
    "tipo_acao",
]
_ATTRIBUTES = ["nome_empresa", "tipo_acao"]


def constituent_states(lake: Lake) -> ParquetTable:
    """Return the latest-state table, which has one row per holding ever seen."""
    schema = """
        bucket STRING, ticker STRING, first_seen DATE, last_seen DATE, landed_at TIMESTAMP_NTZ,
        nome_empresa STRING, tipo_acao STRING, percentual_part DOUBLE, qtd_teorica BIGINT
    """
    return lake.table_by_bucket("constituent_states", schema)


def upsert_holding_states(batch_df: DataFrame, lake: Lake) -> None:
    """Upsert the holdings from a batch of raw rows into the latest-state table."""
    updates_df = ticker_rows(parse_numeric_columns(batch_df, lake.rules.number_format))
    updates_df = updates_df.withColumns(
        {"first_seen": col(DAY_COLUMN), "last_seen": col(DAY_COLUMN)}
    )
    constituent_states(lake).merge(
        lake.scratch.table(_get_latest_states(updates_df)),
        HOLDING_KEY,
        _get_latest_states,
    )


def get_current_constituents(lake: Lake) -> DataFrame:
    """Return each holding's latest state, with ``is_member`` set if it is in its bucket's latest snapshot."""
    states_df = constituent_states(lake).read().drop("landed_at")
    latest_days_df = states_df.groupBy("bucket").agg(
        F.max("last_seen").alias("latest_day")
    )
    is_member = col("last_seen") == col("latest_day")
    return skew_join(states_df, latest_days_df, ["bucket"]).select(
        *states_df.columns, is_member.alias("is_member")
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest_df = states.groupBy(*HOLDING_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max(struct(*_PRECEDENCE_COLUMNS)).alias("latest"),
    )
    return latest_df.select(*HOLDING_KEY, "first_seen", "latest.*")


def attribute_versions(lake: Lake) -> ParquetTable:
    """Return the SCD Type 2 table, which has one row per version of a holding's name and share class.

    ``days`` lists the days on which the version was observed, so late-arriving data can split it correctly.
    """
    schema = """
        bucket STRING, ticker STRING, version INT, nome_empresa STRING, tipo_acao STRING,
        valid_from DATE, valid_to DATE, days ARRAY<DATE>
    """
    return lake.table_by_bucket("attribute_versions", schema)


def merge_attribute_versions(batch_df: DataFrame, lake: Lake) -> None:
    """Merge a batch of raw rows into the attribute history, extending, closing and opening versions as needed."""
    incoming_df = lake.scratch.table(_build_versions(_to_single_day_spans(batch_df)))
    attribute_versions(lake).merge(incoming_df, HOLDING_KEY, _reconcile_versions)


def get_attribute_history(lake: Lake) -> DataFrame:
    """Return each version with its validity interval (``valid_to`` is exclusive) and the number of days observed."""
    return (
        attribute_versions(lake)
        .read()
        .withColumn("n_days", size("days").cast("bigint"))
        .drop("days")
    )


def _to_single_day_spans(batch_df: DataFrame) -> DataFrame:
    return ticker_rows(batch_df).select(
        *HOLDING_KEY, *_ATTRIBUTES, array(DAY_COLUMN).alias("days")
    )


def _build_versions(spans_df: DataFrame) -> DataFrame:
    """Collapse consecutive spans of ``days`` with equal attributes into versions.

    Any two spans of a holding must either be the same single day or not overlap.
    """
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("valid_from")
    attributes = struct(*_ATTRIBUTES)
    is_new_version = ~attributes.eqNullSafe(lag(attributes).over(holding_window))
    return (
        spans_df.groupBy(*HOLDING_KEY, "days")
        .agg(*[F.max(attribute).alias(attribute) for attribute in _ATTRIBUTES])
        .withColumn("valid_from", col("days")[0])
        .withColumn("starts_version", is_new_version)
        .withColumn(
            "version", count_if("starts_version").over(holding_window).cast("int")
        )
        .groupBy(*HOLDING_KEY, "version", *_ATTRIBUTES)
        .agg(
            F.min("valid_from").alias("valid_from"),
            sort_array(flatten(collect_list("days"))).alias("days"),
        )
        .withColumn("valid_to", lead("valid_from").over(holding_window))
    )


def _reconcile_versions(versions: DataFrame) -> DataFrame:
    """Merge existing and incoming versions into one history. Only overlapping versions are exploded by day."""
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("valid_from")
    last_day = element_at("days", -1)
    has_overlap = (
        F.max(last_day).over(holding_window.rowsBetween(Window.unboundedPreceding, -1))
        >= col("valid_from")
    ) | (lead("valid_from").over(holding_window) <= last_day)
    spans = when(has_overlap, transform("days", lambda day: array(day))).otherwise(
        array("days")
    )
    spans_df = versions.withColumn("spans", spans).select(
        *HOLDING_KEY, *_ATTRIBUTES, explode("spans").alias("days")
    )
    return _build_versions(spans_df)


def _split_into_loads(raw_df: DataFrame, second_load: date) -> list[DataFrame]:
    return [
        filter_date_range(raw_df, last=second_load - timedelta(days=1)),
        filter_date_range(raw_df, first=second_load),
    ]


@query
def current_constituents_upsert(
    spark: SparkSession, data_dir: str, second_load: date = DEFAULT_SECOND_LOAD_DATE
) -> DataFrame:
    """Upsert the history into a temporary lake in two batches split at ``second_load`` and return the latest states."""
    with Lake.temporary(spark) as lake:
        for batch_df in _split_into_loads(read_raw(spark, data_dir), second_load):
            upsert_holding_states(batch_df, lake)
    return get_current_constituents(lake)


@query
def constituent_attribute_history(
    spark: SparkSession, data_dir: str, second_load: date = DEFAULT_SECOND_LOAD_DATE
) -> DataFrame:
    """Merge the history into a temporary lake in two batches split at ``second_load`` and return the versions."""
    with Lake.temporary(spark) as lake:
        for batch_df in _split_into_loads(read_raw(spark, data_dir), second_load):
            merge_attribute_versions(batch_df, lake)
    return get_attribute_history(lake)
