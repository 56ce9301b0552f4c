"""Approximate lake-wide aggregates from mergeable sketches, using one scan and a shuffle independent of data size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    posexplode,
    trunc,
    when,
    xxhash64,
)

from foliolake.analytics.panel import ticker_rows
from foliolake.functions.dates import date_sequence
from foliolake.operators.cleaning import clean_raw_rows
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, LOOKBACK_DAYS
from foliolake.sources.tables import read_raw

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_LOG2_REGISTERS = 14
# A quantile's rank error is at most 1 / _QUANTILE_ACCURACY of the group's value count.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(raw: DataFrame) -> DataFrame:
    """Return each day's row count and approximate distinct tickers, plus distinct tickers and holdings over its lookback."""
    # Hash the keys so the sketch can count composite keys and the empty string, which it would otherwise ignore.
    daily_sketches = (
        ticker_rows(raw)
        .groupBy(DAY_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("ticker"), _LOG2_REGISTERS).alias("tickers"),
            hll_sketch_agg(xxhash64(*HOLDING_KEY), _LOG2_REGISTERS).alias("holdings"),
        )
    )
    is_current_day = col("age") == 0
    window_end_days = date_sequence(col(DAY_COLUMN), LOOKBACK_DAYS)
    return (
        daily_sketches.select(
            "n_rows",
            "tickers",
            "holdings",
            posexplode(window_end_days).alias("age", DAY_COLUMN),
        )
        .groupBy(DAY_COLUMN)
        .agg(
            F.max(when(is_current_day, col("n_rows"))).alias("n_rows"),
            _estimate_cardinality(
                hll_union_agg(when(is_current_day, col("tickers")))
            ).alias("tickers_day"),
            _estimate_cardinality(hll_union_agg("tickers")).alias("tickers_7d"),
            _estimate_cardinality(hll_union_agg("holdings")).alias("holdings_7d"),
        )
        .filter(col("n_rows").isNotNull())
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    # makes the estimate depend only on the set of values.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def weight_quantiles(raw: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of valid weights per month and share class."""
    weight = col("percentual_part")
    quantiles = percentile_approx(weight, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        clean_raw_rows(raw)
        .groupBy(trunc(DAY_COLUMN, "month").alias("month_start"), "tipo_acao")
        .agg(
            count(weight).alias("n_values"),
            F.min(weight).alias("min_weight"),
            F.max(weight).alias("max_weight"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
        .filter(col("n_values") > 0)
    )


@query
def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and holdings across the lake, per day and per 7-day lookback."""
    return estimate_distinct_counts(read_raw(spark, data_dir))


@query
def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly distribution of weights for each share class across the lake."""
    return weight_quantiles(read_raw(spark, data_dir))
