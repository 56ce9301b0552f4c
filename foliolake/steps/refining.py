"""Queries for each step from raw rows to the published table."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from foliolake.functions.dates import lookback_start, parse_day, with_lookback
from foliolake.functions.numbers import NumberFormat, parse_decimal, parse_integer
from foliolake.operators.cleaning import (
    filter_date_range,
    filter_valid_dates,
    rename_to_business_columns,
    clean_raw_rows,
)
from foliolake.operators.index_sizes import IndexSizes
from foliolake.operators.joins import skew_join
from foliolake.operators.refining import (
    METRIC_NAMES,
    SHARE_CLASS_KEY,
    compute_class_totals,
    get_lookback_snapshots,
    refine_range,
    refine_snapshots,
    compute_rolling_weight_stats,
)
from foliolake.plans.refine import DEFAULT_PROCESS_DATE, count_run_rows, publish_day
from foliolake.plans.serve import run_sql
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, SNAPSHOT_KEY
from foliolake.sources.lake import Lake
from foliolake.sources.scratch import Scratch
from foliolake.sources.tables import SnapshotExport, read_table


@query
def trading_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ``dt`` partition value into a trading date, or null if it is invalid."""
    return (
        _read_raw_snapshots(spark, data_dir)
        .select("bucket", "dt")
        .distinct()
        .withColumn(DAY_COLUMN, parse_day(col("dt")))
    )


@query
def lookback_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with the start date of its lookback window."""
    snapshots = (
        filter_valid_dates(_read_raw_snapshots(spark, data_dir))
        .select(*SNAPSHOT_KEY)
        .distinct()
    )
    return snapshots.withColumn("lookback_start", lookback_start(col(DAY_COLUMN)))


@query
def lookback_filter(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Return the raw rows in the lookback window for ``day``."""
    return filter_valid_dates(
        filter_date_range(
            _read_raw_snapshots(spark, data_dir), with_lookback([day])[0], day
        )
    )


@query
def business_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to their business names."""
    return rename_to_business_columns(_read_raw_snapshots(spark, data_dir))


@query
def weight_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw weight string with its parsed value in each number format."""
    return _parse_in_all_formats(
        _read_raw_snapshots(spark, data_dir), "participacao", parse_decimal
    )


@query
def quantity_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw quantity string with its parsed value in each number format."""
    return _parse_in_all_formats(
        _read_raw_snapshots(spark, data_dir), "qtd_teorica", parse_integer
    )


@query
def moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's mean weight over a trailing window of seven calendar days."""
    return _rolling_metric(_read_raw_snapshots(spark, data_dir), "mean")


@query
def volatility_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each holding's weight over a trailing window of seven calendar days."""
    return _rolling_metric(_read_raw_snapshots(spark, data_dir), "stddev")


@query
def class_quantity_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with the total quantity of its share class on that date."""
    return _with_class_total(_read_raw_snapshots(spark, data_dir), "total_qtd_por_tipo")


@query
def class_ticker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with the number of tickers in its share class on that date."""
    return _with_class_total(
        _read_raw_snapshots(spark, data_dir), "contagem_papeis_tipo"
    )


@query
def process_date_filter(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Compute the refined rows for ``day`` from its lookback window, without publishing them."""
    return refine_range(_read_raw_snapshots(spark, data_dir), day, day)


@query
def refine_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refined rows for every bucket and date in the run log in one pass, without publishing them."""
    runs = read_table(spark, data_dir, "refine_runs").select(
        "bucket", col("job_date").alias("dt")
    )
    raw = _read_raw_snapshots(spark, data_dir)
    lookbacks = Scratch(spark).table(
        get_lookback_snapshots(filter_valid_dates(runs.distinct()))
    )
    return refine_snapshots(raw, lookbacks, sizes=IndexSizes.of(raw))


@query
def output_row_count(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Count the rows written when refining ``day``."""
    return count_run_rows(lookback_filter(spark, data_dir, day), day).select(
        "output_rows"
    )


@query
def lookback_row_count(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Count the rows read when refining ``day``."""
    return count_run_rows(lookback_filter(spark, data_dir, day), day).select(
        "lookback_rows"
    )


@query
def refined_partitioned_write(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Publish ``day`` to a temporary lake, partitioned by ticker, and count the rows read back per partition."""
    lake = Lake.temporary(spark, by_ticker=True)
    publish_day(SnapshotExport(spark, data_dir), lake, day, "refined_partitioned_write")
    return (
        lake.refined.read()
        .groupBy(DAY_COLUMN, "ticker")
        .agg(count("*").alias("n_rows"))
    )


@query
def catalog_register(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Publish ``day`` to a temporary lake and count the rows per index by querying the catalog table."""
    lake = Lake.temporary(spark)
    publish_day(SnapshotExport(spark, data_dir), lake, day, "catalog_register")
    return run_sql(
        lake,
        f"SELECT bucket, {DAY_COLUMN}, count(*) AS n_rows FROM refined GROUP BY ALL",
    )


@query
def run_summary(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Publish ``day`` to a temporary lake and return the run summary as a row, excluding the lake name and time."""
    lake = Lake.temporary(spark)
    summary = asdict(
        publish_day(SnapshotExport(spark, data_dir), lake, day, "run_summary")
    )
    return spark.sql(
        "SELECT :job_name AS job_name, :status AS status, :process_date AS process_date,"
        " bigint(:output_rows) AS output_rows, bigint(:lookback_rows) AS lookback_rows",
        summary,
    )


def _read_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_snapshots")


def _parse_in_all_formats(raw: DataFrame, column: str, parser) -> DataFrame:
    def parse_with_format(number_format: NumberFormat) -> Column:
        return parser(col(column), number_format).alias(number_format.name.lower())

    return raw.select(
        "bucket", "dt", "codigo", column, *map(parse_with_format, NumberFormat)
    )


def _rolling_metric(raw: DataFrame, statistic: str) -> DataFrame:
    return compute_rolling_weight_stats(clean_raw_rows(raw)).select(
        *HOLDING_KEY, DAY_COLUMN, col(statistic).alias(METRIC_NAMES[statistic])
    )


def _with_class_total(raw: DataFrame, total_column: str) -> DataFrame:
    cleaned = clean_raw_rows(raw)
    return skew_join(cleaned, compute_class_totals(cleaned), SHARE_CLASS_KEY).select(
        *SHARE_CLASS_KEY, "ticker", total_column
    )
