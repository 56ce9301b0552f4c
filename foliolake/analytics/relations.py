"""Relationships among indexes and tickers: constituent overlap, active share and company lineage."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    nullif,
    trim,
    when,
)

from foliolake.analytics.panel import daily_weights, ticker_rows
from foliolake.operators.graphs import connected_components
from foliolake.operators.joins import skew_join
from foliolake.operators.set_similarity import find_similar_sets
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, SNAPSHOT_KEY
from foliolake.sources.scratch import Scratch
from foliolake.sources.tables import read_raw


def latest_portfolios(raw: DataFrame) -> DataFrame:
    """Return the distinct tickers in each bucket's latest snapshot."""
    last_seen = (
        ticker_rows(raw).groupBy(*HOLDING_KEY).agg(F.max(DAY_COLUMN).alias(DAY_COLUMN))
    )
    latest_days = last_seen.groupBy("bucket").agg(F.max(DAY_COLUMN).alias(DAY_COLUMN))
    return skew_join(last_seen, latest_days, SNAPSHOT_KEY, "left_semi").drop(DAY_COLUMN)


def overlapping_indexes(
    raw: DataFrame, scratch: Scratch, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return all bucket pairs whose latest portfolios have a Jaccard similarity of at least ``threshold``."""
    members = scratch.table(latest_portfolios(raw).toDF("owner", "item"))
    n_a = col("n_a")
    n_b = col("n_b")
    n_shared = col("n_shared")
    is_ordered = col("a") < col("b")
    return find_similar_sets(members, threshold, scratch).select(
        least("a", "b").alias("bucket_a"),
        greatest("a", "b").alias("bucket_b"),
        when(is_ordered, n_a).otherwise(n_b).alias("n_a"),
        when(is_ordered, n_b).otherwise(n_a).alias("n_b"),
        n_shared,
        (n_shared / (n_a + n_b - n_shared)).alias("jaccard"),
    )


def find_largest_index(raw: DataFrame) -> str | None:
    """Return the bucket with the most raw rows, breaking ties by name, or ``None`` if the input is empty."""
    top_row = raw.groupBy("bucket").count().orderBy(desc("count"), "bucket").first()
    return top_row and top_row["bucket"]


def active_shares(raw: DataFrame, benchmark: str | None, scratch: Scratch) -> DataFrame:
    """Compute each snapshot's active share: the fraction of its weight that differs from the same-day benchmark.

    Positive weights are first normalized to sum to 1. Days on which the benchmark has no positive weights are omitted.
    """
    weights = scratch.table(daily_weights(raw).filter(col("weight") > 0))
    is_benchmark = col("bucket") == lit(benchmark)
    benchmark_shares = _normalize_weights(weights.filter(is_benchmark)).select(
        DAY_COLUMN, "ticker", col("share").alias("benchmark_share")
    )
    overlap = when(
        col("benchmark_share").isNotNull(), least("share", "benchmark_share")
    ).otherwise(0.0)
    snapshots = (
        skew_join(
            _normalize_weights(weights.filter(~is_benchmark)),
            benchmark_shares,
            [DAY_COLUMN, "ticker"],
            "left",
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            lit(benchmark).cast("string").alias("benchmark"),
            count("*").alias("n_tickers"),
            count("benchmark_share").alias("n_in_benchmark"),
            greatest(1 - F.sum(overlap), lit(0.0)).alias("active_share"),
        )
    )
    return skew_join(
        snapshots,
        weights.filter(is_benchmark).select(DAY_COLUMN).distinct(),
        [DAY_COLUMN],
        "left_semi",
    )


def _normalize_weights(weights: DataFrame) -> DataFrame:
    totals = weights.groupBy(*SNAPSHOT_KEY).agg(F.sum("weight").alias("total"))
    return skew_join(weights, totals, SNAPSHOT_KEY).withColumn(
        "share", col("weight") / col("total")
    )


def compute_ticker_lineages(raw: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each ticker to a lineage: the connected component of tickers linked by shared company names."""
    name = nullif(trim("acao"), lit("")).alias("name")
    rows_with_ticker = raw.filter(col("codigo").isNotNull())
    ticker_names = scratch.table(
        rows_with_ticker.select(col("codigo").alias("ticker"), name).distinct()
    )
    # Link each ticker to the minimum ticker with the same name, giving one edge per ticker instead of one per pair.
    min_tickers = (
        ticker_names.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("ticker").alias("first"))
    )
    components = connected_components(
        skew_join(ticker_names, min_tickers, ["name"]).select("first", "ticker"),
        scratch,
    )

    members = skew_join(
        ticker_names, components.toDF("ticker", "component"), ["ticker"], "left"
    ).withColumn("component", coalesce("component", "ticker"))
    component_stats = members.groupBy("component").agg(
        F.min("ticker").alias("lineage_id"),
        count_distinct("ticker").alias("n_tickers"),
        count_distinct("name").alias("n_names"),
    )
    return skew_join(
        members.select("ticker", "component").distinct(), component_stats, ["component"]
    ).drop("component")


@query
def index_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of indexes that hold largely the same tickers."""
    return overlapping_indexes(read_raw(spark, data_dir), Scratch(spark))


@query
def index_active_share(
    spark: SparkSession, data_dir: str, benchmark: str | None = None
) -> DataFrame:
    """Return each index's daily active share against a benchmark, which defaults to the largest index."""
    raw = read_raw(spark, data_dir)
    return active_shares(raw, benchmark or find_largest_index(raw), Scratch(spark))


@query
def company_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a common lineage ID to all tickers linked through company renames and ticker changes."""
    return compute_ticker_lineages(read_raw(spark, data_dir), Scratch(spark))
