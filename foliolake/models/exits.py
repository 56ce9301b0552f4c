"""Predict the probability that a constituent exits its index within a month.

Index reviews tend to drop low-weight tickers, and a ticker that is missing from some snapshots is often a
temporary spelling variant or a recent addition. A logistic regression combines the two signals.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    exp,
    expr,
    floor,
    lead,
    lit,
    struct,
    trunc,
)

from foliolake.analytics.panel import ticker_rows
from foliolake.models.evaluation import HoldoutResult
from foliolake.operators.joins import skew_join
from foliolake.operators.ranking import with_rank_counts
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY
from foliolake.sources.scratch import Scratch
from foliolake.sources.tables import read_raw

log = logging.getLogger(__name__)

DEFAULT_HOLDOUT_START_DAY = date(2024, 4, 1)

_FEATURES = ["baseline", "near_bottom", "lacks_weight", "absence"]


def build_month_end_samples(raw: DataFrame, scratch: Scratch) -> DataFrame:
    """Build one sample per ticker in each month's last snapshot, with point-in-time features and an exit label.

    ``baseline`` is the fraction of the snapshot's tickers that have a strictly higher weight.
    """
    rows = ticker_rows(raw).withColumn("month", trunc(DAY_COLUMN, "month"))
    # Store each month's days as a bitmask, which can be merged without a second shuffle.
    days_seen = bit_or(expr(f"shiftleft(1L, day({DAY_COLUMN}))")).alias("days_seen")
    ticker_months = scratch.table(
        rows.groupBy(*HOLDING_KEY, "month").agg(
            F.max(struct(DAY_COLUMN, "percentual_part")).alias("last"), days_seen
        )
    )
    index_months = ticker_months.groupBy("bucket", "month").agg(
        F.max(f"last.{DAY_COLUMN}").alias("as_of"), bit_or("days_seen").alias("days")
    )
    next_month = add_months("month", 1)
    has_next_month = (
        lead("month").over(Window.partitionBy("bucket").orderBy("month")) == next_month
    )
    is_retained = (
        lead("month")
        .over(Window.partitionBy(*HOLDING_KEY).orderBy("month"))
        .eqNullSafe(next_month)
    )
    samples = scratch.table(
        skew_join(
            ticker_months,
            index_months.withColumn("has_successor", has_next_month),
            ["bucket", "month"],
        )
        .filter(col(f"last.{DAY_COLUMN}") == col("as_of"))
        .withColumn("exited", ~is_retained)
        .filter("has_successor")
        .select(
            *HOLDING_KEY,
            "as_of",
            "exited",
            coalesce("last.percentual_part", lit(0.0)).alias("weight"),
            (1 - bit_count("days_seen") / bit_count("days")).alias("absence"),
        )
    )
    baseline = col("n_above") / col("n_rows")
    return with_rank_counts(
        samples, ["bucket", "as_of"], "weight", floor("weight")
    ).withColumns(
        {
            "baseline": baseline,
            "near_bottom": baseline**4,
            "lacks_weight": (col("weight") <= 0).cast("double"),
        }
    )


def estimate_exit_risk(
    raw: DataFrame, first_held_out_day: date, scratch: Scratch
) -> HoldoutResult:
    """Train on the month-ends before ``first_held_out_day`` and evaluate on the rest.

    The scores are ROC AUC. The risk falls back to the baseline unless the training set contains both classes.
    """
    samples = scratch.table(
        build_month_end_samples(raw, scratch).withColumn(
            "label", col("exited").cast("double")
        )
    )
    is_training = col("as_of") < first_held_out_day
    train_df = samples.filter(is_training)
    holdout_df = samples.filter(~is_training)
    has_both_classes = dict(
        samples.groupBy(is_training).agg(F.min("label") < F.max("label")).collect()
    )

    if has_both_classes.get(True):
        features_df = VectorAssembler(
            inputCols=_FEATURES, outputCol="features"
        ).transform(train_df)
        risk = _probability_expr(
            LogisticRegression(regParam=1e-3, tol=1e-5).fit(features_df)
        )
    else:
        risk = col("baseline")
    scored = holdout_df.withColumn("exit_risk", risk)

    model_auc, baseline_auc = (
        (
            BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(scored)
            if has_both_classes.get(False)
            else None
        )
        for column in ("exit_risk", "baseline")
    )
    log.info(
        "Held-out area under the ROC curve: model %s, baseline %s",
        model_auc,
        baseline_auc,
    )
    return HoldoutResult(
        scored.select("bucket", "as_of", "ticker", "exited", "exit_risk"),
        model_auc,
        baseline_auc,
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a SQL expression.

    ``model.transform`` serializes the session into the tasks, which fails once that session has observed a write.
    """
    terms = (
        float(coefficient) * col(name)
        for coefficient, name in zip(model.coefficients, _FEATURES)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


@query
def index_exit_risk(
    spark: SparkSession,
    data_dir: str,
    first_held_out_day: date = DEFAULT_HOLDOUT_START_DAY,
) -> DataFrame:
    """Predict each constituent's probability of exiting its index within a month, for the holdout months."""
    return estimate_exit_risk(
        read_raw(spark, data_dir), first_held_out_day, Scratch(spark)
    ).predictions
