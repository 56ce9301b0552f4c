"""Stock splits and payouts inferred from portfolio snapshots.

Both events apply to a ticker rather than an index, so every index that holds the ticker reports them. A
majority vote distinguishes them from a single index's rebalance or a feed error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from foliolake.analytics.panel import (
    daily_quantities,
    with_previous_quantity,
    ticker_rows,
)
from foliolake.functions.share_classes import payout_flag
from foliolake.operators.joins import skew_join
from foliolake.operators.voting import majority_vote
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY
from foliolake.sources.tables import read_raw

# A split or reverse split has an integer ratio of at least 2. The observed ratio may deviate by 0.1% (relative),
# capped at 0.01 (absolute) so that a large ratio does not match an integer by chance.
SPLIT_TOLERANCE = 0.001
MAX_SPLIT_MISS = 0.01

_TICKER_DAY = ["ticker", DAY_COLUMN]


def splits(quantities: DataFrame) -> DataFrame:
    """Detect days on which a majority of indexes multiply or divide a ticker's quantity by the same integer.

    ``factor`` is the number of new shares per old share. An index with no snapshot on the split day shows
    the same change on its next load; this is not counted as a second split.
    """
    old_quantity = col("old_quantity")
    new_quantity = col("new_quantity")
    ratio = greatest(old_quantity, new_quantity) / least(old_quantity, new_quantity)
    rounded_ratio = F.round(ratio)
    is_split = (rounded_ratio >= 2) & (
        F.abs(ratio - rounded_ratio)
        <= least(SPLIT_TOLERANCE * rounded_ratio, lit(MAX_SPLIT_MISS))
    )
    factor = when(
        is_split,
        when(new_quantity > old_quantity, rounded_ratio).otherwise(1 / rounded_ratio),
    )
    return (
        with_previous_quantity(quantities.filter(col("quantity") > 0))
        .groupBy(*_TICKER_DAY, factor.alias("factor"))
        .agg(
            count("*").alias("n_agreeing"), F.max("previous_day").alias("previous_day")
        )
        .withColumn(
            "n_indexes", F.sum("n_agreeing").over(Window.partitionBy(*_TICKER_DAY))
        )
        .filter(col("factor").isNotNull() & (2 * col("n_agreeing") > col("n_indexes")))
        .withColumn(
            "earlier_split",
            lag(DAY_COLUMN).over(
                Window.partitionBy("ticker", "factor").orderBy(DAY_COLUMN)
            ),
        )
        .filter(
            col("earlier_split").isNull()
            | (col("earlier_split") <= col("previous_day"))
        )
        .select(*_TICKER_DAY, "factor", "n_agreeing", "n_indexes")
    )


def adjust_for_splits(quantities: DataFrame, split_events: DataFrame) -> DataFrame:
    """Add the cumulative factor of each ticker's subsequent splits and the split-adjusted quantity."""
    splits_by_ticker = split_events.groupBy("ticker").agg(
        sort_array(collect_list(struct(DAY_COLUMN, "factor"))).alias("splits")
    )
    later_splits = F.filter("splits", lambda split: split[DAY_COLUMN] > col(DAY_COLUMN))
    adjustment = coalesce(
        aggregate(later_splits["factor"], lit(1.0), lambda acc, x: acc * x), lit(1.0)
    )
    return (
        skew_join(quantities, splits_by_ticker, ["ticker"], "left")
        .select(*HOLDING_KEY, DAY_COLUMN, "quantity", adjustment.alias("adjustment"))
        .withColumn("adjusted_quantity", col("quantity") * col("adjustment"))
    )


def find_payout_flag_periods(raw: DataFrame) -> DataFrame:
    """Find each ticker's runs of consecutive observed days with the same majority-vote payout flag."""
    flags = (
        ticker_rows(raw)
        .groupBy(*HOLDING_KEY, DAY_COLUMN)
        .agg(F.max(payout_flag(col("tipo_acao"))).alias("payout_flag"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy(DAY_COLUMN)
    return (
        majority_vote(flags, _TICKER_DAY, "payout_flag")
        .withColumn(
            "changes",
            ~col("payout_flag").eqNullSafe(lag("payout_flag").over(ticker_window)),
        )
        .withColumn("period", count_if("changes").over(ticker_window))
        .filter(col("payout_flag").isNotNull())
        .groupBy("ticker", "period", "payout_flag")
        .agg(
            F.min(DAY_COLUMN).alias("first_day"),
            F.max(DAY_COLUMN).alias("last_day"),
            count("*").alias("n_days"),
        )
        .drop("period")
    )


@query
def share_split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return splits and reverse splits: integer-ratio quantity changes reported by most of a ticker's indexes."""
    return splits(daily_quantities(read_raw(spark, data_dir)))


@query
def split_adjusted_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return theoretical quantities restated in current shares, so they are comparable across splits."""
    quantities = daily_quantities(read_raw(spark, data_dir))
    return adjust_for_splits(quantities, splits(quantities))


@query
def payout_flag_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a ticker's share class flags it as trading ex-dividend or ex another payout."""
    return find_payout_flag_periods(read_raw(spark, data_dir))
