"""Tests for model samples against brute-force references, and for model accuracy on held-out data."""

import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from foliolake.analytics.panel import holdings, read_weights
from foliolake.models.exits import estimate_exit_risk, build_month_end_samples
from foliolake.models.factors import fit_factors
from foliolake.models.profiles import cluster_risk_profiles
from foliolake.models.volatility import forecast_volatility, build_weekly_samples
from foliolake.sources.tables import read_raw
from tests.builders import frame, load, raw, collect_sorted

WEIGHTS_SCHEMA = "bucket STRING, data_pregao DATE, ticker STRING, weight DOUBLE"


@pytest.fixture
def sample(test_data):
    return str(test_data / "sf0.01")


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()[labels]
    n_positives = sum(labels)
    return (
        (ranks.sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (len(labels) - n_positives)
    )


def test_weekly_samples_match_reference(spark, odd_data):
    weights_df = read_weights(spark, odd_data)
    weekly_weights = defaultdict(list)
    for bucket, day, ticker, weight in collect_sorted(weights_df):
        if 0 <= weight <= 100:
            weekly_weights[bucket, ticker, day - timedelta(day.weekday())].append(
                weight
            )
    volatility = {
        key: statistics.stdev(values)
        for key, values in weekly_weights.items()
        if len(values) >= 3
    }
    expected = [
        (*key, pytest.approx(volatility[key]), pytest.approx(volatility[next_week_key]))
        for key in sorted(volatility)
        if (next_week_key := (*key[:2], key[2] + timedelta(7))) in volatility
    ]
    assert (
        collect_sorted(
            build_weekly_samples(weights_df),
            "bucket",
            "ticker",
            "week_start",
            "current_volatility",
            "next_volatility",
        )
        == expected
    )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample, scratch):
    weights_df = read_weights(spark, sample)
    cutoff = date(2024, 4, 29)
    result = forecast_volatility(weights_df, cutoff, scratch)
    predictions = result.predictions.toPandas()
    error = np.abs(
        np.log(predictions.forecast + 0.001)
        - np.log(predictions.next_volatility + 0.001)
    ).mean()
    assert predictions.week_start.min() == cutoff and (predictions.forecast >= 0).all()
    assert result.model_score == pytest.approx(error)
    assert result.model_score <= 0.9 * result.baseline_score

    # Truncating the input three days into the next week must not change the first held-out week's forecasts.
    truncated = forecast_volatility(
        weights_df.where("data_pregao <= '2024-05-08'"), cutoff, scratch
    ).predictions.toPandas()
    merged = truncated.merge(predictions, on=["bucket", "ticker", "week_start"])
    assert len(merged) == len(truncated) > 0
    assert np.allclose(merged.forecast_x, merged.forecast_y)


def test_forecast_handles_empty_training_set(spark, odd_data, scratch):
    result = forecast_volatility(
        read_weights(spark, odd_data), date(2024, 1, 1), scratch
    )
    assert np.isfinite(result.predictions.toPandas().forecast).all()


def test_month_end_samples_match_reference(spark, odd_data, scratch):
    raw_df = read_raw(spark, odd_data)
    snapshots = defaultdict(dict)
    for bucket, day, ticker, weight in collect_sorted(holdings(raw_df)):
        snapshots[bucket, day][ticker] = weight or 0.0
    month_ends = {(bucket, day.month): day for bucket, day in sorted(snapshots)}
    expected = [
        (
            bucket,
            day,
            ticker,
            ticker not in snapshots[bucket, month_ends[bucket, month + 1]],
            np.mean([w > weight for w in weights_by_ticker.values()]),
        )
        for (bucket, month), day in month_ends.items()
        if (bucket, month + 1) in month_ends
        for weights_by_ticker in [snapshots[bucket, day]]
        for ticker, weight in sorted(weights_by_ticker.items())
    ]
    assert (
        collect_sorted(
            build_month_end_samples(raw_df, scratch),
            "bucket",
            "as_of",
            "ticker",
            "exited",
            "baseline",
        )
        == expected
    )


def test_exit_risk_holdout_auc_is_comparable_to_baseline(spark, sample, scratch, lake):
    # After writing to a lake, the session can no longer be serialized to tasks, so scoring must not capture it.
    load(lake, [raw(12, "A")])
    result = estimate_exit_risk(read_raw(spark, sample), date(2024, 4, 1), scratch)
    predictions = result.predictions.toPandas()
    assert (
        predictions.as_of.min() >= date(2024, 4, 1)
        and predictions.exit_risk.between(0, 1).all()
    )
    assert result.model_score == pytest.approx(
        area_under_curve(predictions.exit_risk, predictions.exited), abs=0.005
    )
    assert result.model_score >= result.baseline_score - 0.05


def test_exit_risk_falls_back_to_baseline_without_positive_labels(spark, scratch):
    rows = [
        raw(f"2024-0{month}-28", ticker, weight)
        for month in (3, 4, 5)
        for ticker, weight in {"A": "2", "B": None}.items()
    ]
    result = estimate_exit_risk(
        frame(spark, "raw_snapshots", rows), date(2024, 4, 1), scratch
    )
    assert collect_sorted(result.predictions, "ticker", "exited", "exit_risk") == [
        ("A", False, 0.0),
        ("B", False, 0.5),
    ]
    assert result.model_score is result.baseline_score is None


def test_risk_profiles_form_four_compact_clusters(spark, sample, scratch):
    profiles = cluster_risk_profiles(read_weights(spark, sample), scratch).toPandas()
    log_features = np.log(profiles[["mean_weight", "relative_volatility"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(profiles.cluster).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == profiles.cluster).mean() >= 0.95
    assert (
        distances[profiles.index, profiles.cluster].sum()
        <= 0.45 * (scaled_features**2).to_numpy().sum()
    )


def test_risk_profiles_exclude_invalid_weights_and_short_or_constant_series(
    spark, scratch
):
    series = {
        "KEPT": [1.0, 3.0] * 10 + [0.0, 101.0],
        "FLAT": [2.0] * 25,
        "SHORT": [1.0, 3.0] * 9 + [2.0, -1.0],
    }
    rows = [
        ("a", date(2024, 6, day + 1), ticker, weight)
        for ticker in series
        for day, weight in enumerate(series[ticker])
    ]
    assert collect_sorted(
        cluster_risk_profiles(frame(spark, WEIGHTS_SCHEMA, rows), scratch)
    ) == [("a", "KEPT", 2.0, pytest.approx(statistics.stdev([1, 3] * 10) / 2), 0)]


def test_fit_factors_recovers_synthetic_factors(spark, scratch):
    rng = np.random.default_rng(1)
    factor_moves = rng.normal(size=(2, 60))
    exposures = np.c_[rng.normal(0.012, 0.002, 80), rng.normal(0, 0.005, 80)]
    log_changes = exposures @ factor_moves + rng.normal(0, 0.001, (80, 60))
    weights = np.exp(np.c_[np.zeros(80), log_changes.cumsum(axis=1)])
    days = [date(2024, 1, 1) + timedelta(n) for n in range(61)]
    rows = [
        (bucket, day, f"T{n:02}", weight)
        for bucket in "ab"
        for n in range(80)
        for day, weight in zip(days, weights[n])
    ]
    rows += [("a", day, "FLAT", 1.0) for day in days[:30]] + [
        ("a", days[0], "BRIEF", 1.0),
        ("a", days[1], "BRIEF", 90.0),
    ]

    model = fit_factors(frame(spark, WEIGHTS_SCHEMA, rows), scratch, n_factors=2)
    fitted = model.exposures.toPandas()
    constant = fitted[fitted.ticker == "FLAT"]
    synthetic = fitted[fitted.ticker.str.startswith("T")]
    # BRIEF is too short to influence the factors, but it still gets exposures and its single outlier is reported.
    assert (
        fitted[fitted.ticker == "BRIEF"][["n_days", "n_limited"]].values.tolist()
        == [[1, 1]] * 2
    )
    reconstructed = synthetic.pivot(
        index="ticker", columns="factor", values="exposure"
    ).to_numpy()
    reconstructed = (
        reconstructed
        @ model.moves.toPandas()
        .pivot(index="factor", columns="data_pregao", values="move")
        .to_numpy()
    )
    # The reconstruction is closer to the noise-free changes than the training data is.
    assert np.std(reconstructed - exposures @ factor_moves) < 0.0004
    assert synthetic.specific_volatility.mean() == pytest.approx(0.001, rel=0.1)
    assert synthetic.explained_share.min() > 0.95
    assert synthetic.groupby("factor").factor_variance_share.first().sum() > 0.98
    assert (constant.exposure == 0).all() and constant.explained_share.isna().all()
