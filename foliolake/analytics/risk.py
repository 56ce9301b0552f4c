"""Weight volatility analytics: rankings, outliers, smoothing, persistence and correlation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    explode,
    expr,
    floor,
    inline,
    lead,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from foliolake.analytics.composition import top_k_by_weight
from foliolake.analytics.panel import (
    DECIMALS,
    holding_range_window,
    daily_weights,
    with_adjacent_snapshots,
    read_weights,
    snapshot_days,
    ticker_rows,
)
from foliolake.functions.dates import week_start
from foliolake.operators.index_sizes import IndexSizes
from foliolake.operators.joins import skew_join
from foliolake.operators.moments import group_statistics
from foliolake.operators.ranking import with_rank_counts
from foliolake.operators.refining import compute_rolling_weight_stats
from foliolake.operators.top_k import top_k
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, SNAPSHOT_KEY
from foliolake.sources.scratch import Scratch, SnapshotScratch
from foliolake.sources.tables import read_raw


def top_k_by_volatility(raw: DataFrame, k: int = 5) -> DataFrame:
    """Return each snapshot's top ``k`` tickers by 7-day volatility."""
    candidates = compute_rolling_weight_stats(ticker_rows(raw)).filter(
        col("n_values") >= 2
    )
    ranked = top_k(
        candidates,
        SNAPSHOT_KEY,
        [F.round("stddev", DECIMALS).desc(), "ticker"],
        k,
        "volatility_rank",
    )
    return ranked.select(
        *SNAPSHOT_KEY,
        "volatility_rank",
        "ticker",
        col("stddev").alias("volatility"),
        col("mean").alias("moving_average"),
        "n_values",
    )


def band_breaches(
    weights: DataFrame, days: int = 28, min_values: int = 10, z_threshold: float = 3.0
) -> DataFrame:
    """Return weights more than ``z_threshold`` standard deviations from the mean of the preceding ``days`` days."""
    baseline_window = holding_range_window(-days, -1)
    z_score = try_divide(col("weight") - col("baseline_mean"), "baseline_stddev")
    return (
        weights.select(
            *HOLDING_KEY,
            DAY_COLUMN,
            "weight",
            count("*").over(baseline_window).alias("n_baseline"),
            avg("weight").over(baseline_window).alias("baseline_mean"),
            stddev_samp("weight").over(baseline_window).alias("baseline_stddev"),
        )
        .withColumn("z_score", z_score)
        .filter(
            (col("n_baseline") >= min_values)
            & (F.round(F.abs("z_score"), DECIMALS) > z_threshold)
        )
    )


def compute_ewma(weights: DataFrame, span: int = 7) -> DataFrame:
    """Compute each holding's exponentially weighted moving average (EWMA) and volatility for every observed day."""
    series = weights.groupBy(*HOLDING_KEY).agg(
        sort_array(collect_list(struct(DAY_COLUMN, "weight"))).alias("days")
    )
    smoothed = series.withColumn(
        "smoothed", _ewma_scan(col("days.weight"), 2 / (span + 1))
    )
    return smoothed.select(*HOLDING_KEY, inline(arrays_zip("days", "smoothed"))).select(
        *HOLDING_KEY,
        "days.*",
        col("smoothed.mean").alias("ewma"),
        sqrt("smoothed.variance").alias("ew_volatility"),
    )


def _ewma_scan(series: Column, alpha: float) -> Column:
    """Compute the running EWMA and variance over an array. Uses a UDF because window functions cannot be recursive."""

    @arrow_udf("array<struct<mean: double, variance: double>>")
    def ewma_udf(batch: pa.Array) -> pa.Array:
        offsets = batch.offsets.to_numpy()
        values = batch.values.to_numpy()
        mean = values.copy()
        variance = np.zeros_like(values)
        # Vectorize across all series in the batch, advancing one position per iteration.
        idx, ends = offsets[:-1] + 1, offsets[1:]
        while (active_mask := idx < ends).any():
            idx, ends = idx[active_mask], ends[active_mask]
            delta = values[idx] - mean[idx - 1]
            mean[idx] = mean[idx - 1] + alpha * delta
            variance[idx] = (1 - alpha) * (variance[idx - 1] + alpha * delta * delta)
            idx = idx + 1
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([mean, variance], ["mean", "variance"])
        )

    return ewma_udf(series)


def weekly_volatilities(raw: DataFrame) -> DataFrame:
    """Compute each holding's ``volatility`` for every ``week`` with at least two valid weights."""
    rows = ticker_rows(raw).withColumn("week", week_start(col(DAY_COLUMN)))
    return (
        group_statistics(rows, [*HOLDING_KEY, "week"], "percentual_part")
        .filter(col("n_values") >= 2)
        .select(*HOLDING_KEY, "week", F.round("stddev", DECIMALS).alias("volatility"))
    )


def quintile_transitions(raw: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each bucket's week-over-week transition counts and probabilities between volatility quintiles."""
    # Ranks are joined back by value, so materialize the volatilities: recomputing in another order could change them.
    volatilities = scratch.table(weekly_volatilities(raw))
    # At six decimals, a block of one percentage point holds at most a million distinct volatilities.
    ranked = with_rank_counts(
        volatilities, ["bucket", "week"], "volatility", floor("volatility")
    )
    week_window = Window.partitionBy(*HOLDING_KEY).orderBy("week")
    next_quintile = when(
        datediff(lead("week").over(week_window), "week") == 7,
        lead("from_quintile").over(week_window),
    )
    transition_counts = (
        ranked.withColumn("from_quintile", expr("int(1 + 5 * n_below div n_rows)"))
        .withColumn("to_quintile", next_quintile)
        .filter(col("to_quintile").isNotNull())
        .groupBy("bucket", "from_quintile", "to_quintile")
        .agg(count("*").alias("n_transitions"))
    )
    from_quintile_total = F.sum("n_transitions").over(
        Window.partitionBy("bucket", "from_quintile")
    )
    return transition_counts.withColumn(
        "probability", col("n_transitions") / from_quintile_total
    )


def top_holding_correlations(
    weights: DataFrame, k: int = 10, min_days: int = 20
) -> DataFrame:
    """Compute pairwise Pearson correlations of daily weight changes among each bucket's current top ``k`` tickers.

    Only the top ``k`` are paired, so each snapshot yields at most k(k-1)/2 pairs regardless of its size.
    """
    days = snapshot_days(weights)
    top_holdings = top_k_by_weight(
        skew_join(
            weights, days.filter(col("next_day").isNull()), SNAPSHOT_KEY, "left_semi"
        ),
        k,
    )
    weight_change = F.round(col("weight") - col("previous_weight"), DECIMALS).alias(
        "change"
    )
    snapshots = (
        with_adjacent_snapshots(
            skew_join(weights, top_holdings, HOLDING_KEY, "left_semi"), days
        )
        .filter("held_before")
        .groupBy(*SNAPSHOT_KEY)
        .agg(sort_array(collect_list(struct("ticker", weight_change))).alias("changes"))
    )
    pairs = snapshots.select(
        "bucket", "changes", posexplode("changes").alias("position", "a")
    ).select(
        "bucket", "a", explode(F.slice("changes", col("position") + 2, k)).alias("b")
    )
    x, y = col("a.change"), col("b.change")
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = when(
        both_have_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
    return (
        pairs.groupBy(
            "bucket",
            col("a.ticker").alias("ticker_a"),
            col("b.ticker").alias("ticker_b"),
        )
        .agg(count("*").alias("n_days"), correlation.alias("correlation"))
        .filter(col("n_days") >= min_days)
    )


@query
def most_volatile_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's top five constituents per day by 7-day volatility."""
    return top_k_by_volatility(read_raw(spark, data_dir))


@query
def weight_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights that are outliers against their rolling baseline, whether from market events or feed errors."""
    return band_breaches(read_weights(spark, data_dir))


@query
def ewma_weight_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituent's exponentially smoothed weight and volatility, with a span of seven observations."""
    raw = read_raw(spark, data_dir)
    index_sizes = IndexSizes.of(raw)

    def compute_large_index_ewma(rows: DataFrame) -> DataFrame:
        # Deduplicate before repartitioning, so each task receives at most one row per holding and day.
        weights = SnapshotScratch(spark).table(daily_weights(rows))
        return compute_ewma(weights.repartition(index_sizes.n_tasks, *HOLDING_KEY))

    return index_sizes.apply(
        raw, lambda rows: compute_ewma(daily_weights(rows)), compute_large_index_ewma
    )


@query
def volatility_quintile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week transitions between each index's volatility quintiles, a measure of risk persistence."""
    return quintile_transitions(read_raw(spark, data_dir), Scratch(spark))


@query
def top_constituent_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations of daily weight changes among each index's top ten constituents by weight."""
    return top_holding_correlations(read_weights(spark, data_dir))
