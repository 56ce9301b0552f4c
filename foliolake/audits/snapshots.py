"""Snapshot data quality audits: unparseable values, missing sessions, duplicates and pending corrections."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    lag,
    least,
    lit,
    sequence,
    when,
)

from foliolake.functions.numbers import NumberFormat, parse_decimal, parse_integer
from foliolake.operators.cleaning import filter_valid_dates, clean_raw_rows
from foliolake.operators.deliveries import get_latest_deliveries, get_latest_rows
from foliolake.operators.joins import skew_join
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, SNAPSHOT_KEY
from foliolake.sources.scratch import Scratch
from foliolake.sources.tables import read_table

DEFAULT_LAST_DUE_DAY = date(2024, 6, 28)

# A snapshot counts as complete if the sum of its weights, in percent, is within this range.
WEIGHT_SUM_RANGE = (99.5, 100.5)


def profile_number_formats(raw: DataFrame) -> DataFrame:
    """Count, per bucket and numeric field, the values each number format parses and those on which they disagree."""

    def profile_field(field: str, parser) -> DataFrame:
        text = col(field)
        plain = col("plain")
        brazilian = col("brazilian")
        return (
            raw.select(
                "bucket",
                text,
                parser(text, NumberFormat.PLAIN).alias("plain"),
                parser(text).alias("brazilian"),
            )
            .groupBy("bucket", lit(field).alias("field"))
            .agg(
                count("*").alias("n_rows"),
                count_if(text.isNull()).alias("n_null"),
                count(plain).alias("n_plain"),
                count(brazilian).alias("n_brazilian"),
                count_if(text.isNotNull() & plain.isNull() & brazilian.isNull()).alias(
                    "n_neither"
                ),
                count_if(plain != brazilian).alias("n_ambiguous"),
                count_if(~brazilian.between(-(2**31), 2**31 - 1)).alias(
                    "n_beyond_int32"
                ),
            )
        )

    return profile_field("participacao", parse_decimal).unionByName(
        profile_field("qtd_teorica", parse_integer)
    )


def snapshot_quality(raw: DataFrame) -> DataFrame:
    """Count each snapshot's null, duplicate and conflicting tickers and unparseable numbers, and sum its weights."""
    weight = col("percentual_part")
    has_ticker = col("ticker").isNotNull()
    row_count = col("n")
    ticker_stats = (
        clean_raw_rows(raw)
        .groupBy(*SNAPSHOT_KEY, "ticker")
        .agg(
            count("*").alias("n"),
            count(weight).alias("n_weights"),
            count("qtd_teorica").alias("n_quantities"),
            (F.min(weight) != F.max(weight)).alias("conflicts"),
            F.sum(weight).alias("weight"),
        )
    )
    report = ticker_stats.groupBy(*SNAPSHOT_KEY).agg(
        F.sum(row_count).alias("n_rows"),
        count("ticker").alias("n_tickers"),
        F.sum(when(has_ticker, 0).otherwise(row_count)).alias("n_null_tickers"),
        count_if(has_ticker & (row_count > 1)).alias("n_repeated_tickers"),
        count_if(has_ticker & col("conflicts")).alias("n_conflicting_tickers"),
        F.sum(row_count - col("n_weights")).alias("n_bad_weights"),
        F.sum(row_count - col("n_quantities")).alias("n_bad_quantities"),
        F.sum("weight").alias("weight_sum"),
    )
    is_complete = F.round("weight_sum", 6).between(*WEIGHT_SUM_RANGE)
    return report.withColumn("sums_to_100", coalesce(is_complete, lit(False)))


def session_gaps(
    indexes: DataFrame, calendar: DataFrame, raw: DataFrame, last_due_day: date
) -> DataFrame:
    """Return one row per gap of consecutive trading sessions in which a registered, active index has no snapshot."""
    first_day = col("enrolled_on")
    last_day = least("retired_on", lit(last_due_day))
    expected_sessions = (
        indexes.filter(first_day <= last_day)
        .select(
            "bucket",
            "index_code",
            explode(sequence(first_day, last_day)).alias(DAY_COLUMN),
        )
        .join(
            calendar.filter("is_session").select(col("cal_date").alias(DAY_COLUMN)),
            DAY_COLUMN,
            "left_semi",
        )
    )
    loaded_days = filter_valid_dates(raw.select("bucket", "dt").distinct()).select(
        *SNAPSHOT_KEY, lit(True).alias("loaded")
    )
    # Gaps and islands: all sessions in a gap share the same running count of loaded sessions.
    gap_id = count("loaded").over(Window.partitionBy("bucket").orderBy(DAY_COLUMN))
    return (
        expected_sessions.join(loaded_days, SNAPSHOT_KEY, "left")
        .withColumn("gap", gap_id)
        .filter(col("loaded").isNull())
        .groupBy("bucket", "index_code", "gap")
        .agg(
            F.min(DAY_COLUMN).alias("gap_start"),
            F.max(DAY_COLUMN).alias("gap_end"),
            count("*").alias("n_sessions"),
        )
        .select("bucket", "gap_start", "index_code", "gap_end", "n_sessions")
    )


def unchanged_snapshots(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return snapshots whose tickers, weights and quantities are identical to the previous snapshot's.

    A snapshot is unchanged if it has as many distinct rows as the previous one and each was last seen there.
    This comparison is exact and avoids collecting a whole snapshot in one place.
    """
    row_key = ["bucket", "ticker", "percentual_part", "qtd_teorica"]
    last_seen = lag(DAY_COLUMN).over(Window.partitionBy(*row_key).orderBy(DAY_COLUMN))
    snapshot_stats = (
        clean_raw_rows(raw)
        .select(*row_key, DAY_COLUMN)
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("n_holdings"),
            count("last_seen").alias("n_seen"),
            F.min("last_seen").alias("oldest"),
        )
    )
    bucket_window = Window.partitionBy("bucket").orderBy(DAY_COLUMN)
    n_holdings = col("n_holdings")
    previous_day = lag(DAY_COLUMN).over(bucket_window)
    is_unchanged = (
        (col("n_seen") == n_holdings)
        & (lag(n_holdings).over(bucket_window) == n_holdings)
        & (col("oldest") == previous_day)
    )
    return (
        snapshot_stats.withColumns(
            {
                "previous_day": previous_day,
                "repeats": coalesce(is_unchanged, lit(False)),
            }
        )
        .withColumn(
            "original_day",
            F.max(when(~col("repeats"), col(DAY_COLUMN))).over(bucket_window),
        )
        .filter("repeats")
        .join(calendar.withColumnRenamed("cal_date", DAY_COLUMN), DAY_COLUMN, "left")
        .select(
            *SNAPSHOT_KEY, "previous_day", "original_day", "n_holdings", "is_session"
        )
    )


def pending_changes(
    redeliveries: DataFrame, raw: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the tickers that each day's latest redelivery would add, remove or change."""
    deliveries = scratch.table(get_latest_deliveries(redeliveries))
    old_rows = skew_join(
        clean_raw_rows(raw), deliveries, SNAPSHOT_KEY, "left_semi"
    ).withColumn("is_new", lit(False))
    new_rows = clean_raw_rows(get_latest_rows(redeliveries, deliveries)).withColumn(
        "is_new", lit(True)
    )

    def max_for_side(column: str, is_new: bool) -> Column:
        return F.max(when(col("is_new") == is_new, col(column)))

    comparison = (
        old_rows.unionByName(new_rows)
        .filter(col("ticker").isNotNull())
        .groupBy(*SNAPSHOT_KEY, "ticker")
        .agg(
            when(bool_and("is_new"), "added")
            .when(~bool_or("is_new"), "removed")
            .alias("change_type"),
            max_for_side("percentual_part", False).alias("old_weight"),
            max_for_side("percentual_part", True).alias("new_weight"),
            max_for_side("qtd_teorica", False).alias("old_quantity"),
            max_for_side("qtd_teorica", True).alias("new_quantity"),
        )
    )
    is_unchanged = equal_null("old_weight", "new_weight") & equal_null(
        "old_quantity", "new_quantity"
    )
    return comparison.filter(col("change_type").isNotNull() | ~is_unchanged).fillna(
        "changed", "change_type"
    )


@query
def number_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how weights and quantities parse in Brazilian and plain formats, and how many would overflow int32."""
    return profile_number_formats(read_table(spark, data_dir, "raw_snapshots"))


@query
def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's duplicate or null tickers, unparseable numbers, and whether its weights sum to 100."""
    return snapshot_quality(read_table(spark, data_dir, "raw_snapshots"))


@query
def missing_session_gaps(
    spark: SparkSession, data_dir: str, last_due_day: date = DEFAULT_LAST_DUE_DAY
) -> DataFrame:
    """List the ranges of trading sessions for which an index has no snapshot, for planning backfills."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("index_buckets", "market_calendar", "raw_snapshots")
    )
    return session_gaps(*tables, last_due_day)


@query
def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that duplicate the previous one and so cause volatility to be understated."""
    find_unchanged = partial(
        unchanged_snapshots, calendar=read_table(spark, data_dir, "market_calendar")
    )
    return find_unchanged(read_table(spark, data_dir, "raw_snapshots"))


@query
def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that the corrected snapshots would make to the raw layer."""
    redeliveries = read_table(spark, data_dir, "snapshot_redeliveries")
    return pending_changes(
        redeliveries, read_table(spark, data_dir, "raw_snapshots"), Scratch(spark)
    )
