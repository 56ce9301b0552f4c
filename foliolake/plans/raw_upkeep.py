"""Raw layer maintenance: compact days with multiple snapshots and quarantine invalid rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, trim, when

from foliolake.functions.dates import parse_day
from foliolake.functions.numbers import NumberFormat, parse_decimal, parse_integer
from foliolake.operators.cleaning import filter_valid_dates, clean_raw_rows
from foliolake.operators.index_sizes import IndexSizes
from foliolake.operators.joins import skew_join
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, RAW_SCHEMA, RAW_VALUE_COLUMNS, SNAPSHOT_KEY
from foliolake.sources.file_cuts import with_row_sizes
from foliolake.sources.lake import Lake
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.tables import read_table

log = logging.getLogger(__name__)


def compact(raw: DataFrame, lake: Lake) -> DataFrame:
    """Deduplicate each day's latest snapshot and write it to the lake's raw layer.

    ``raw`` may be read from that same layer. A compacted day counts as one file, named after the first
    file of its latest delivery. Returns the superseded and duplicate row counts per bucket and day.
    """
    rows = filter_valid_dates(raw)
    delivery_key = [*SNAPSHOT_KEY, "landed_at"]
    n_bytes = F.sum("n_bytes").alias("n_bytes")
    file_stats = (
        with_row_sizes(rows)
        .groupBy(*delivery_key, "file_name")
        .agg(count("*").alias("count"), n_bytes)
    )
    file_stats = lake.scratch.table(file_stats)
    latest = file_stats.groupBy(*delivery_key).agg(
        F.min("file_name").alias("file_name"), F.sum("count").alias("n"), n_bytes
    )
    latest = latest.groupBy(*SNAPSHOT_KEY).agg(
        F.max(struct("landed_at", "file_name", "n", "n_bytes")).alias("newest")
    )
    counts_before = file_stats.groupBy(*SNAPSHOT_KEY).agg(
        count_distinct("file_name").alias("files_before"),
        F.sum("count").alias("rows_before"),
    )
    day_stats = lake.scratch.table(
        counts_before.join(latest.select(*SNAPSHOT_KEY, "newest.*"), SNAPSHOT_KEY)
    )

    def deduplicate_with_window(df: DataFrame) -> DataFrame:
        snapshot_window = Window.partitionBy(*SNAPSHOT_KEY)
        latest_rows = df.withColumn(
            "last", F.max("landed_at").over(snapshot_window)
        ).filter("landed_at <=> last")
        with_file_name = latest_rows.withColumn(
            "file_name", F.min("file_name").over(snapshot_window)
        )
        return with_file_name.select(
            *delivery_key, "dt", *RAW_VALUE_COLUMNS, "file_name"
        ).distinct()

    def deduplicate_with_join(df: DataFrame) -> DataFrame:
        distinct_rows = df.select(*delivery_key, "dt", *RAW_VALUE_COLUMNS).distinct()
        return skew_join(
            distinct_rows,
            day_stats.filter(index_sizes.is_large()).select(*delivery_key, "file_name"),
            delivery_key,
        )

    index_sizes = IndexSizes.of(day_stats.withColumnRenamed("rows_before", "n_rows"))
    size_hint = day_stats.withColumn("dt", col(DAY_COLUMN).cast("string"))
    lake.raw.replace_snapshots(
        index_sizes.apply(rows, deduplicate_with_window, deduplicate_with_join),
        day_stats,
        size_hint,
    )

    counts_after = (
        filter_valid_dates(lake.raw.read())
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("rows_after"))
    )
    return day_stats.join(counts_after, SNAPSHOT_KEY).select(
        "bucket",
        col(DAY_COLUMN).alias("dt"),
        "files_before",
        "rows_before",
        (col("rows_before") - col("n")).alias("rows_superseded"),
        (col("n") - col("rows_after")).alias("rows_repeated"),
        "rows_after",
    )


def with_rejection_reason(
    raw: DataFrame, number_format: NumberFormat = NumberFormat.BRAZILIAN
) -> DataFrame:
    """Add a ``reason`` column with the first validation check that each row fails, or null for a valid row."""
    weight = parse_decimal(col("participacao"), number_format)
    quantity = parse_integer(col("qtd_teorica"), number_format)
    has_valid_date = parse_day(col("dt")).isNotNull()
    has_ticker = trim("codigo") != ""
    # The first branch is a fast path: it matches nearly all rows and parses each value as few times as possible.
    reason = (
        when(
            has_valid_date & has_ticker & weight.between(0, 100) & (quantity >= 0), None
        )
        .when(~has_valid_date, "bad_date")
        .when(~has_ticker.eqNullSafe(True), "no_ticker")
        .when(weight.isNull(), "bad_weight")
        .when(~weight.between(0, 100), "weight_out_of_range")
        .when(quantity.isNull(), "bad_quantity")
        .otherwise("negative_quantity")
    )
    return raw.withColumn("reason", reason)


def clean_rows(lake: Lake) -> ParquetTable:
    """Return the table of rows that passed validation, with renamed and typed columns."""
    schema = f"""
        bucket STRING, {DAY_COLUMN} DATE, file_name STRING, landed_at TIMESTAMP_NTZ, ticker STRING,
        nome_empresa STRING, tipo_acao STRING, percentual_part DOUBLE, qtd_teorica BIGINT
    """
    return lake.table_by_bucket("clean_rows", schema, {DAY_COLUMN: col(DAY_COLUMN)})


def quarantine(lake: Lake) -> ParquetTable:
    """Return the table of rejected raw rows, stored unmodified with their rejection reason."""
    return lake.table("quarantine", f"{RAW_SCHEMA}, reason STRING")


def validate(raw: DataFrame, lake: Lake) -> dict[str, int]:
    """Split raw rows into the clean and quarantine tables and return the rejection counts by reason."""
    validated = with_rejection_reason(raw, lake.rules.number_format)
    quarantine_table = quarantine(lake)
    clean_rows(lake).overwrite(
        clean_raw_rows(
            validated.filter(col("reason").isNull()), lake.rules.number_format
        ),
        filter_valid_dates(raw),
    )
    quarantine_table.overwrite(validated.filter(col("reason").isNotNull()))
    reason_counts = dict(
        sorted(quarantine_table.read().groupBy("reason").count().collect())
    )
    log.info(
        "Quarantined rows by reason: %s. They are kept in %s",
        reason_counts,
        quarantine_table.path,
    )
    return reason_counts


@query
def compact_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the existing snapshots into a new lake and return the dropped row counts per bucket and day."""
    return compact(read_table(spark, data_dir, "raw_snapshots"), Lake.temporary(spark))


@query
def validate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the existing snapshots into a new lake and return the quarantined rows."""
    lake = Lake.temporary(spark)
    validate(read_table(spark, data_dir, "raw_snapshots"), lake)
    return quarantine(lake).read().drop("landed_at", "acao", "tipo")
