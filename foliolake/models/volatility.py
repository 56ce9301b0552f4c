"""Forecast each holding's volatility for the next week.

Weekly volatility is estimated from about five values and is mostly noise. A linear regression on log-transformed
features therefore combines it with the holding's recent volatility, long-run volatility and mean weight.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    exp,
    greatest,
    lead,
    least,
    lit,
    when,
)

from foliolake.analytics.panel import read_weights
from foliolake.functions.dates import week_start
from foliolake.models.evaluation import HoldoutResult
from foliolake.operators.moments import group_statistics
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY
from foliolake.sources.scratch import Scratch

log = logging.getLogger(__name__)

DEFAULT_HOLDOUT_START_WEEK = date(2024, 4, 29)

# Smallest increment of a published weight, added before taking logarithms to avoid log(0).
WEIGHT_TICK_SIZE = 0.001

_FEATURES = [
    "log_volatility",
    "log_weight",
    "recent_volatility",
    "usual_relative_volatility",
]


def build_weekly_samples(weights_df: DataFrame) -> DataFrame:
    """Build one sample per holding and week where both that week and the next have a volatility.

    Features only use data up to and including the sample's week.
    """
    valid_df = weights_df.filter(col("weight").between(0, 100)).withColumn(
        "week_start", week_start(col(DAY_COLUMN))
    )
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("week_start")
    has_next_week = datediff(lead("week_start").over(holding_window), "week_start") == 7
    log_volatility = _smoothed_log(col("stddev"))
    log_weight = _smoothed_log(col("mean"))
    return (
        group_statistics(valid_df, [*HOLDING_KEY, "week_start"], "weight")
        .filter(col("n_values") >= 3)
        .select(
            *HOLDING_KEY,
            "week_start",
            col("stddev").alias("current_volatility"),
            when(has_next_week, lead("stddev").over(holding_window)).alias(
                "next_volatility"
            ),
            log_volatility.alias("log_volatility"),
            log_weight.alias("log_weight"),
            avg(log_volatility)
            .over(holding_window.rowsBetween(-3, 0))
            .alias("recent_volatility"),
            avg(log_volatility - log_weight)
            .over(holding_window)
            .alias("usual_relative_volatility"),
        )
        .filter(col("next_volatility").isNotNull())
    )


def forecast_volatility(
    weights_df: DataFrame, first_held_out_week: date, scratch: Scratch
) -> HoldoutResult:
    """Train on the weeks before ``first_held_out_week`` and forecast the remaining weeks.

    Scores are mean absolute errors on the log scale; the baseline predicts the current volatility.
    If the training set is empty, the forecast falls back to the holding's recent volatility.
    """
    samples_df = scratch.table(
        build_weekly_samples(weights_df).withColumn(
            "label", _smoothed_log(col("next_volatility"))
        )
    )
    is_training = col("week_start") < first_held_out_week
    train_df = samples_df.filter(is_training)
    holdout_df = samples_df.filter(~is_training)
    if train_df.isEmpty():
        scored_df = holdout_df.withColumn("prediction", col("recent_volatility"))
    else:
        stages = [
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LinearRegression(solver="normal", regParam=1e-4),
        ]
        scored_df = Pipeline(stages=stages).fit(train_df).transform(holdout_df)

    forecast = least(
        greatest(exp("prediction") - WEIGHT_TICK_SIZE, lit(0.0)), lit(100.0)
    )
    predictions_df = scored_df.select(
        *HOLDING_KEY,
        "week_start",
        "current_volatility",
        "next_volatility",
        forecast.alias("forecast"),
    )
    error_exprs = [
        avg(
            F.abs(
                _smoothed_log(col(prediction_col))
                - _smoothed_log(col("next_volatility"))
            )
        )
        for prediction_col in ("forecast", "current_volatility")
    ]
    model_error, baseline_error = predictions_df.agg(*error_exprs).first()
    log.info(
        "Held-out error: forecast %s, current volatility %s",
        model_error,
        baseline_error,
    )
    return HoldoutResult(predictions_df, model_error, baseline_error)


def _smoothed_log(value: Column) -> Column:
    return F.log(value + WEIGHT_TICK_SIZE)


@query
def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    first_held_out_week: date = DEFAULT_HOLDOUT_START_WEEK,
) -> DataFrame:
    """Return each constituent's next-week volatility forecast for the holdout weeks."""
    return forecast_volatility(
        read_weights(spark, data_dir), first_held_out_week, Scratch(spark)
    ).predictions
