"""Tests for reports on small datasets with hand-computed expected results."""

import math

import pytest

from foliolake.analytics import composition, membership, trends
from foliolake.analytics.corporate_actions import splits
from foliolake.analytics.panel import daily_quantities, daily_weights, holdings
from foliolake.audits.runs import daily_peak_concurrency
from foliolake.plans.versions import (
    build_metric_versions,
    metric_versions,
    get_metrics_as_of,
)
from tests.builders import at, frame, june, raw, collect_sorted, run


def snapshots(spark, weights_by_day):
    rows = [
        raw(day, ticker, str(weight))
        for day, weights in weights_by_day.items()
        for ticker, weight in weights.items()
    ]
    return frame(spark, "raw_snapshots", rows)


def test_open_spell_is_not_counted_as_surviving_past_last_snapshot(spark):
    raw_df = snapshots(
        spark, {3: {"OLD": 1}, 4: {"OLD": 1, "LEFT": 1}, 5: {"OLD": 1, "JOINED": 1}}
    )
    assert collect_sorted(
        membership.survival_curves(
            membership.compute_membership_spells(holdings(raw_df))
        )
    ) == [("alpha", 1, 1, 1, 0.0)]


def test_survival_is_cumulative_product_of_retention_rates(spark):
    tickers_by_day = {3: "O", 4: "OABCD", 5: "OBCD", 6: "OCDE", 7: "OCDE"}
    raw_df = snapshots(
        spark,
        {day: dict.fromkeys(tickers, 1) for day, tickers in tickers_by_day.items()},
    )
    assert collect_sorted(
        membership.survival_curves(
            membership.compute_membership_spells(holdings(raw_df))
        )
    ) == [
        ("alpha", 1, 5, 1, pytest.approx(4 / 5)),
        ("alpha", 2, 3, 1, pytest.approx(4 / 5 * 2 / 3)),
        ("alpha", 3, 2, 0, pytest.approx(4 / 5 * 2 / 3)),
    ]


def test_peak_concurrency_includes_in_progress_runs(spark):
    runs = [
        run(1, "", "RUNNING", "2024-06-12T23:00"),
        run(2, "", "SUCCEEDED", "2024-06-13T08:00", "2024-06-13T09:00"),
    ]
    runs = frame(
        spark, "refine_runs", [*runs, run(3, "", "RUNNING", "2024-06-13T08:30")]
    )
    expected_peaks = [
        (june(12), 1, 1, at("2024-06-12T23:00")),
        (june(13), 3, 3, at("2024-06-13T08:30")),
    ]
    assert collect_sorted(daily_peak_concurrency(runs)) == expected_peaks
    assert collect_sorted(daily_peak_concurrency(runs, at("2024-06-14T12:00"))) == [
        *expected_peaks,
        (june(14), 2, 2, at("2024-06-14T00:00")),
    ]


def test_detects_large_splits_but_ignores_non_split_ratios(spark):
    quantities = {
        "REVERSE": ("5.000.000.000", "5.000.000"),
        "NO_SPLIT": ("1.000.000", "700.400.000"),
    }
    rows = [
        raw(day, ticker, quantity=quantity)
        for ticker, pair in quantities.items()
        for day, quantity in zip((3, 4), pair)
    ]
    splits_df = splits(daily_quantities(frame(spark, "raw_snapshots", rows)))
    assert collect_sorted(splits_df, "ticker", "data_pregao", "factor") == [
        ("REVERSE", june(4), 0.001)
    ]


def test_interpolates_invalid_weights_regardless_of_gap_length(spark):
    raw_df = snapshots(
        spark,
        {1: {"A": 2, "B": 7}, 11: {"A": "n/a", "B": 101, "C": "n/a"}, 26: {"A": 12}},
    )
    assert collect_sorted(
        trends.interpolate_invalid_weights(holdings(raw_df)),
        "ticker",
        "estimate",
        "day_before",
        "day_after",
    ) == [
        ("A", 6.0, june(1), june(26)),
        ("B", 7.0, june(1), None),
        ("C", None, None, None),
    ]


def test_capping_redistributes_excess_until_no_weight_exceeds_cap(spark):
    weights_df = daily_weights(
        snapshots(spark, {3: {"A": 70, "B": 20, "C": 6, "D": 4}, 4: {"A": 9, "B": 1}})
    )
    capped_rows = collect_sorted(
        composition.cap_weights(weights_df, 35),
        "data_pregao",
        "ticker",
        "capped_weight",
    )
    assert [weight for *_, weight in capped_rows] == pytest.approx(
        [35, 35, 18, 12, 50, 50]
    )


def test_top_holdings_include_previous_rank_outside_top_k(spark):
    weights_df = daily_weights(
        snapshots(spark, {3: {"A": 5, "B": 5, "C": 1}, 10: {"C": 9, "D": 8, "A": 1}})
    )
    top_holdings_df = composition.rank_top_holdings(weights_df, 2).filter(
        "data_pregao = '2024-06-10'"
    )
    assert collect_sorted(
        top_holdings_df, "weight_rank", "ticker", "cumulative_weight", "previous_rank"
    ) == [
        (1, "C", 9.0, 3),
        (2, "D", 17.0, None),
    ]


def test_concentration_uses_normalized_weights(spark):
    weights_df = daily_weights(snapshots(spark, {3: {"A": 2, "B": 1, "C": 1, "D": 0}}))
    assert collect_sorted(
        composition.compute_concentration(weights_df),
        "n_tickers",
        "hhi",
        "effective_tickers",
        "top_share",
    ) == [(3, 0.375, pytest.approx(8 / 3), 0.5)]


def test_correction_closes_version_only_when_weights_change(spark, lake):
    original_rows = [
        raw(11, "A", "1", landed="2024-06-11"),
        raw(12, "A", "3", landed="2024-06-12"),
    ]
    redelivered_rows = [
        raw(11, "A", "1,0", landed="2024-07-01"),
        raw(11, "A", "5", landed="2024-07-02"),
    ]
    redelivered_rows += [raw(12, "B", "n/a", landed="2024-07-03")]
    build_metric_versions(
        frame(spark, "raw_snapshots", original_rows),
        frame(spark, "snapshot_redeliveries", redelivered_rows),
        lake,
    )
    assert collect_sorted(
        metric_versions(lake).read([june(12)]).drop("bucket", "data_pregao")
    ) == [
        ("A", at("2024-06-12"), at("2024-07-02"), 2, 2.0, pytest.approx(math.sqrt(2))),
        ("A", at("2024-07-02"), at("2024-07-03"), 2, 4.0, pytest.approx(math.sqrt(2))),
        ("B", at("2024-07-03"), None, 0, None, None),
    ]
    assert collect_sorted(
        get_metrics_as_of(lake, at("2024-07-02")), "data_pregao", "media_movel_part_7d"
    ) == [
        (june(11), 5.0),
        (june(12), 4.0),
    ]
