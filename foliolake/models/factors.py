"""A statistical risk model that uses PCA to extract common factors from the tickers' daily weight changes.

Each ticker is one observation and each day one dimension, so the covariance matrix has one row and one
column per day regardless of the number of tickers. Its leading eigenvectors are the factors' daily
moves, and a ticker's exposure to a factor is its regression coefficient on those moves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    datediff,
    exists,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    negative,
    posexplode,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from foliolake.analytics.panel import holding_window, read_weights
from foliolake.operators.cleaning import collect_distinct_days
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, LOOKBACK_DAYS
from foliolake.sources.scratch import Scratch

_EXPOSURES_SCHEMA = """
    ticker STRING, factor INT, exposure DOUBLE, factor_variance_share DOUBLE, explained_share DOUBLE,
    specific_volatility DOUBLE, n_days BIGINT, n_limited BIGINT
"""
_MOVES_SCHEMA = f"factor INT, {DAY_COLUMN} DATE, move DOUBLE"


@dataclass(frozen=True)
class FactorModel:
    """``exposures`` has a row per ticker and factor; ``moves`` has one per factor and day, with unit variance."""

    exposures: DataFrame
    moves: DataFrame


def compute_ticker_changes(weights: DataFrame, max_change: float) -> DataFrame:
    """Compute the change in log weight per ticker and day, averaged over the indexes that hold the ticker.

    Each index's change is clipped to ``max_change`` in absolute value; ``n_limited`` counts the clipped changes.
    """
    window = holding_window()
    limit = lit(max_change)
    is_within_lookback = (
        datediff(DAY_COLUMN, lag(DAY_COLUMN).over(window)) < LOOKBACK_DAYS
    )
    return (
        weights.filter((col("weight") > 0) & (col("weight") <= 100))
        .withColumn(
            "change",
            when(is_within_lookback, log(col("weight") / lag("weight").over(window))),
        )
        .filter(col("change").isNotNull())
        .groupBy("ticker", DAY_COLUMN)
        .agg(
            avg(greatest(-limit, least(limit, "change"))).alias("change"),
            count_if(F.abs("change") > limit).alias("n_limited"),
        )
    )


def fit_factors(
    weights: DataFrame,
    scratch: Scratch,
    n_factors: int = 3,
    min_days: int = 20,
    max_change: float = 0.1,
) -> FactorModel:
    """Fit the model on the tickers with at least ``min_days`` changes, filling missing days with 0.

    Every ticker with a change gets exposures; ``n_days`` and ``n_limited`` count its observed days and clipped changes.
    ``factor_variance_share`` is the fraction of total variance that the factor explains,
    ``explained_share`` is the fraction of the ticker's variance that all factors explain together, and
    ``specific_volatility`` is the ticker's daily residual volatility.
    """
    spark = weights.sparkSession
    series = scratch.table(
        compute_ticker_changes(weights, max_change)
        .groupBy("ticker")
        .agg(
            collect_list(struct(DAY_COLUMN, "change")).alias("changes"),
            F.sum("n_limited").alias("n_limited"),
        )
    )
    has_min_days = size("changes") >= min_days
    if series.filter(
        has_min_days & exists("changes", lambda entry: entry["change"] != 0)
    ).isEmpty():
        return FactorModel(
            spark.createDataFrame([], _EXPOSURES_SCHEMA),
            spark.createDataFrame([], _MOVES_SCHEMA),
        )

    days = collect_distinct_days(series.select(inline("changes")))
    all_days = split(lit(",".join(map(str, days))), ",").cast("array<date>")
    zero_padding = transform(
        array_except(all_days, f"changes.{DAY_COLUMN}"),
        lambda day: struct(day.alias(DAY_COLUMN), lit(0.0).alias("change")),
    )
    vectors = series.withColumn(
        "values", sort_array(concat("changes", zero_padding))["change"]
    )

    # PCA mean-centres each day, which would remove a market-wide factor. Adding negated rows makes the mean 0.
    both_signs = array("values", transform("values", negative))
    train_df = vectors.filter(has_min_days).select(explode(both_signs).alias("values"))
    model = PCA(k=min(n_factors, len(days)), inputCol="vector", outputCol="scores").fit(
        _with_vector(train_df)
    )
    components = model.pc.toArray()
    signs = np.where(components.max(axis=0) >= -components.min(axis=0), 1.0, -1.0)

    def sum_of_squares(array_col: str):
        return aggregate(array_col, lit(0.0), lambda acc, x: acc + x * x)

    scores = (
        model.transform(_with_vector(vectors))
        .withColumn("scores", vector_to_array("scores"))
        .select(
            "ticker",
            size("changes").cast("bigint").alias("n_days"),
            "n_limited",
            sum_of_squares("values").alias("total"),
            least(sum_of_squares("scores"), sum_of_squares("values")).alias(
                "explained"
            ),
            "scores",
        )
    )
    position = col("position")
    scale = len(days) ** 0.5
    exposures = scores.select(
        "*", posexplode("scores").alias("position", "score")
    ).select(
        "ticker",
        (position + 1).alias("factor"),
        (col("score") * lit(signs.tolist())[position] / scale).alias("exposure"),
        lit(model.explainedVariance.toArray().tolist())[position].alias(
            "factor_variance_share"
        ),
        try_divide("explained", "total").alias("explained_share"),
        (sqrt(col("total") - col("explained")) / scale).alias("specific_volatility"),
        "n_days",
        "n_limited",
    )
    moves = [
        (factor + 1, day, float(move))
        for factor, factor_moves in enumerate((components * signs * scale).T)
        for day, move in zip(days, factor_moves)
    ]
    return FactorModel(exposures, spark.createDataFrame(moves, _MOVES_SCHEMA))


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector("values"))


@query
def weight_change_factors(
    spark: SparkSession, data_dir: str, min_days: int = 20, max_change: float = 0.1
) -> DataFrame:
    """Compute each ticker's exposure to the three common factors of daily weight changes, and its residual risk.

    The factors are fitted on the tickers with at least ``min_days`` changes. Log weight changes are clipped to
    ``max_change`` so that feed errors do not dominate the factors; pass ``inf`` to disable clipping.
    """
    weights = read_weights(spark, data_dir)
    return fit_factors(
        weights, Scratch(spark), min_days=min_days, max_change=max_change
    ).exposures
