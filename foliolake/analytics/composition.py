"""Daily portfolio composition: share classes, companies and top constituents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    grouping,
    least,
    lit,
    struct,
    trim,
    try_divide,
    unix_date,
    upper,
    when,
)

from foliolake.analytics.panel import read_weights, ticker_rows
from foliolake.functions.numbers import exact_sum
from foliolake.functions.share_classes import SHARE_TYPES, classify_share_type
from foliolake.operators.cleaning import clean_raw_rows
from foliolake.operators.joins import skew_join
from foliolake.operators.top_k import top_k
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, SNAPSHOT_KEY
from foliolake.sources.scratch import Scratch
from foliolake.sources.tables import read_raw

TOP_SIZE = 10
DEFAULT_CAP_PERCENT = 10.0


def rollup_by_share_class(raw: DataFrame) -> DataFrame:
    """Aggregate quantity, weight and ticker count by snapshot and share class, with a total row per snapshot."""
    return (
        clean_raw_rows(raw)
        .groupingSets(
            [[*SNAPSHOT_KEY, "tipo_acao"], SNAPSHOT_KEY], *SNAPSHOT_KEY, "tipo_acao"
        )
        .agg(
            (grouping("tipo_acao") == 1).alias("is_total"),
            exact_sum("qtd_teorica").alias("total_qtd_por_tipo"),
            F.sum("percentual_part").alias("total_weight"),
            count("ticker").alias("contagem_papeis_tipo"),
        )
        .select(
            *SNAPSHOT_KEY,
            "is_total",
            "tipo_acao",
            "total_qtd_por_tipo",
            "total_weight",
            "contagem_papeis_tipo",
        )
    )


def weight_by_share_type(raw: DataFrame) -> DataFrame:
    """Pivot each snapshot's weight by share type: common (ON), preferred (PN variants), units (UNT) and other."""
    by_share_type = clean_raw_rows(raw).groupBy(
        *SNAPSHOT_KEY, classify_share_type(col("tipo_acao")).alias("kind")
    )
    weights = by_share_type.agg(F.sum("percentual_part").alias("weight"))
    pivot_columns = [
        coalesce(F.sum(when(col("kind") == share_type, col("weight"))), lit(0.0)).alias(
            f"{share_type}_weight"
        )
        for share_type in SHARE_TYPES
    ]
    return weights.groupBy(*SNAPSHOT_KEY).agg(*pivot_columns)


def multi_ticker_companies(raw: DataFrame) -> DataFrame:
    """Return each snapshot's multi-ticker companies with their total weight and highest-weighted ticker."""
    tickers = (
        ticker_rows(raw)
        .groupBy(*SNAPSHOT_KEY, "ticker")
        .agg(
            F.max("percentual_part").alias("weight"),
            F.max(upper(trim("nome_empresa"))).alias("company"),
        )
        .filter(col("weight").isNotNull() & (col("company") != ""))
    )
    return (
        tickers.groupBy(*SNAPSHOT_KEY, "company")
        .agg(
            count("*").alias("n_tickers"),
            F.sum("weight").alias("total_weight"),
            F.min(struct(-col("weight"), "ticker"))["ticker"].alias("main_ticker"),
            F.max("weight").alias("main_weight"),
        )
        .filter(col("n_tickers") >= 2)
    )


def top_k_by_weight(weights: DataFrame, k: int = TOP_SIZE) -> DataFrame:
    """Return each snapshot's top ``k`` tickers by weight with their ``weight_rank``, breaking ties by ticker."""
    return top_k(weights, SNAPSHOT_KEY, [desc("weight"), "ticker"], k, "weight_rank")


def rank_top_holdings(weights: DataFrame, k: int = TOP_SIZE) -> DataFrame:
    """Return the top ``k`` tickers with cumulative weight and rank in the previous snapshot, even if outside its top ``k``.

    To avoid sorting a full snapshot, the previous rank is computed by counting the tickers ranked at or above each one.
    ``weights`` is scanned three times, so pass a materialized table.
    """
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy("weight_rank")
    )
    prior_days_window = (
        Window.partitionBy("bucket")
        .orderBy(unix_date(DAY_COLUMN))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    top_holdings = top_k_by_weight(weights, k).withColumn(
        "cumulative_weight", cumulative_weight
    )
    previous_weights = weights.withColumnsRenamed(
        {DAY_COLUMN: "previous_day", "weight": "was"}
    )
    with_previous_day = top_holdings.withColumn(
        "previous_day", F.max(DAY_COLUMN).over(prior_days_window)
    )
    with_previous_weight = skew_join(
        with_previous_day,
        previous_weights,
        ["bucket", "previous_day", "ticker"],
        "left",
    )

    # Join new entrants on their current day so they survive the inner join; their previous rank is left null.
    was_held = col("was").isNotNull()
    rank_targets = with_previous_weight.withColumn(
        "contest_day", when(was_held, col("previous_day")).otherwise(col(DAY_COLUMN))
    )
    peers = weights.withColumnsRenamed(
        {DAY_COLUMN: "contest_day", "ticker": "rival", "weight": "rival_weight"}
    )
    target_weight = coalesce("was", "weight")
    peer_weight = col("rival_weight")
    return (
        skew_join(peers, rank_targets, ["bucket", "contest_day"])
        .filter(
            (peer_weight > target_weight)
            | ((peer_weight == target_weight) & (col("rival") <= col("ticker")))
        )
        .groupBy(*SNAPSHOT_KEY, "weight_rank", "ticker", "weight", "cumulative_weight")
        .agg(F.sum(when(was_held, 1)).cast("int").alias("previous_rank"))
    )


def compute_concentration(weights: DataFrame) -> DataFrame:
    """Compute each snapshot's Herfindahl index (HHI) and top-1 and top-10 shares over its positive weights."""
    positive_weights = weights.filter(col("weight") > 0)
    weight = col("weight")
    total = col("total")
    snapshot_totals = positive_weights.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("n_tickers"),
        F.sum(weight).alias("total"),
        F.sum(weight * weight).alias("squares"),
    )
    top_totals = (
        top_k_by_weight(positive_weights)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max(weight).alias("top"), F.sum(weight).alias("top10"))
    )
    return snapshot_totals.join(top_totals, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY,
        "n_tickers",
        (col("squares") / total / total).alias("hhi"),
        try_divide(total * total, "squares").alias("effective_tickers"),
        (col("top") / total).alias("top_share"),
        (col("top10") / total).alias("top10_share"),
    )


def cap_weights(
    weights: DataFrame, cap_percent: float = DEFAULT_CAP_PERCENT
) -> DataFrame:
    """Rescale each snapshot's positive weights to sum to 100, redistributing any excess above the cap.

    No iteration is needed. If exactly the top k tickers were capped, the rest would be scaled by
    (100 - k * cap) / (their total weight). The correct factor is the maximum over k, where k is less than
    100 / cap. A snapshot with too few tickers to reach 100 under the cap is equal-weighted.
    """
    with_factor = _with_scaling_factor(weights.filter(col("weight") > 0), cap_percent)
    capped_weight = when(col("n") * cap_percent <= 100, 100 / col("n")).otherwise(
        least(lit(float(cap_percent)), col("factor") * col("weight"))
    )
    return with_factor.select(
        *SNAPSHOT_KEY, "ticker", "weight", capped_weight.alias("capped_weight")
    )


def _with_scaling_factor(weights: DataFrame, cap_percent: float) -> DataFrame:
    # Each ticker that might be capped gets its own tier; all other tickers share one tier with a null rank.
    candidates = top_k_by_weight(weights, int(100 // cap_percent) + 1).drop("weight")
    tiers = (
        weights.join(candidates, [*SNAPSHOT_KEY, "ticker"], "left")
        .groupBy(*SNAPSHOT_KEY, "weight_rank")
        .agg(count("*").alias("n"), F.sum("weight").alias("weight"))
    )
    remaining_weight = F.sum("weight").over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(desc_nulls_first("weight_rank"))
    )
    factors = (
        tiers.withColumn(
            "factor", (100 - (col("weight_rank") - 1) * cap_percent) / remaining_weight
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.sum("n").alias("n"), F.max("factor").alias("factor"))
    )
    return skew_join(weights, factors, SNAPSHOT_KEY)


def cross_index_exposure(weights: DataFrame) -> DataFrame:
    """Compute each ticker's daily index count, mean and maximum weight, and the index where its weight is highest."""
    ticker_stats = weights.groupBy("ticker", DAY_COLUMN).agg(
        count("*").alias("n_indexes"),
        avg("weight").alias("mean_weight"),
        F.max("weight").alias("max_weight"),
        F.min(struct(-col("weight"), "bucket"))["bucket"].alias("top_bucket"),
    )
    index_counts = weights.groupBy(DAY_COLUMN).agg(
        count_distinct("bucket").alias("all_indexes")
    )
    index_share = col("n_indexes") / col("all_indexes")
    return skew_join(ticker_stats, index_counts, [DAY_COLUMN]).select(
        *ticker_stats.columns, index_share.alias("index_share")
    )


@query
def class_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity, weight and ticker count per share class and day, with a total row per snapshot."""
    return rollup_by_share_class(read_raw(spark, data_dir))


@query
def share_class_weight_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's daily weight breakdown across common shares, preferred shares and units."""
    return weight_by_share_type(read_raw(spark, data_dir))


@query
def company_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined weight of each issuer that has multiple tickers in an index."""
    return multi_ticker_companies(read_raw(spark, data_dir))


@query
def top_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten constituents by weight per index and day, with cumulative weight and previous rank."""
    return rank_top_holdings(Scratch(spark).table(read_weights(spark, data_dir)))


@query
def index_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily concentration metrics for each index."""
    return compute_concentration(read_weights(spark, data_dir))


@query
def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily portfolio with constituent weights capped at 10 percent."""
    return cap_weights(Scratch(spark).table(read_weights(spark, data_dir)))


@query
def ticker_index_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per ticker and day, the number of indexes holding it and the index where its weight is highest."""
    return cross_index_exposure(read_weights(spark, data_dir))
