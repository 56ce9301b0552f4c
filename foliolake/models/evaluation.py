"""Holdout evaluation results for supervised models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class HoldoutResult:
    """Predictions on the holdout set, with the scores of the model and of a naive baseline.

    A score is ``None`` if the metric is undefined on the holdout set.
    """

    predictions: DataFrame
    model_score: float | None
    baseline_score: float | None
