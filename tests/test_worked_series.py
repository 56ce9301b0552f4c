"""Tests for time series reports on short holding histories with hand-computed expected results."""

import math
from datetime import date

from pytest import approx

from foliolake.analytics import membership, risk, trends
from foliolake.analytics.panel import daily_quantities, daily_weights, holdings
from tests.builders import frame, june, raw, collect_sorted


def make_weight_series_df(spark, days, **weights):
    """Build raw snapshots from each ticker's weights on ``days``. ``None`` omits the ticker from that snapshot."""
    observations = [
        (day, ticker, weight)
        for ticker, series in weights.items()
        for day, weight in zip(days, series, strict=True)
    ]
    rows = [
        raw(day, ticker, str(weight))
        for day, ticker, weight in observations
        if weight is not None
    ]
    return frame(spark, "raw_snapshots", rows)


def make_calendar_df(spark, sessions):
    return frame(
        spark,
        "cal_date DATE, is_session BOOLEAN",
        [(june(day), day in sessions) for day in range(1, 31)],
    )


def test_session_metrics_skip_non_trading_days_and_span_gaps(spark):
    weights_df = daily_weights(
        make_weight_series_df(spark, [3, 4, 8, 20], A=[1, 3, 100, 8])
    )
    metrics_df = trends.session_metrics(
        weights_df, make_calendar_df(spark, {3, 4, 5, 20}), sessions=2
    )
    assert collect_sorted(
        metrics_df,
        "data_pregao",
        "n_values",
        "first_day",
        "moving_average",
        "volatility",
    ) == [
        (june(3), 1, june(3), 1.0, None),
        (june(4), 2, june(3), 2.0, approx(math.sqrt(2))),
        (june(20), 2, june(4), 5.5, approx(5 / math.sqrt(2))),
    ]


def test_monthly_bar_takes_previous_close_only_from_prior_calendar_month(spark):
    days = [
        "2024-03-29",
        "2024-05-02",
        "2024-05-10",
        "2024-05-15",
        "2024-05-31",
        "2024-06-03",
    ]
    bars_df = trends.monthly_bars(
        daily_weights(make_weight_series_df(spark, days, A=[9, 2, 6, 1, 3, 4]))
    )
    assert collect_sorted(bars_df.drop("bucket", "ticker")) == [
        (date(2024, 3, 1), 9, 9, 9, 9, 9, 1, None),
        (date(2024, 5, 1), 2, 6, 1, 3, 3, 4, None),
        (june(1), 4, 4, 4, 4, 4, 1, 3),
    ]


def test_equal_moving_averages_neither_trigger_nor_mask_crossover(spark):
    weights_df = daily_weights(
        make_weight_series_df(spark, range(3, 9), A=[1, 3, 3, 1, 0, 4])
    )
    crossovers_df = trends.crossovers(weights_df, short_days=1, long_days=2)
    assert collect_sorted(crossovers_df.drop("bucket", "ticker")) == [
        (june(6), "down", 1, 2),
        (june(8), "up", 4, 2),
    ]


def test_drawdown_starts_at_first_peak_and_ends_on_recovery(spark):
    raw_df = make_weight_series_df(
        spark,
        range(3, 9),
        BACK=[5, 8, 8, 2, 7, 8],
        DOWN=[4, 3, 3, 3, 3, 3],
        UP=[1, 2, 3, 4, 5, 6],
    )
    assert collect_sorted(trends.drawdowns(daily_weights(raw_df)).drop("bucket")) == [
        ("BACK", 6, june(4), 8, june(6), june(8)),
        ("DOWN", 1, june(3), 4, june(4), None),
        ("UP", 0, None, None, None, None),
    ]


def test_trend_lines_regress_on_calendar_days_since_first_observation(spark):
    raw_df = make_weight_series_df(
        spark,
        [3, 4, 7],
        BUMP=[0, 3, 0],
        FLAT=[2, 2, 2],
        LINE=[1, 3, 9],
        SHORT=[1, None, 2],
    )
    assert collect_sorted(
        trends.trend_lines(daily_weights(raw_df), 3),
        "ticker",
        "slope",
        "intercept",
        "r_squared",
    ) == [
        ("BUMP", approx(-3 / 13), approx(18 / 13), approx(1 / 13)),
        ("FLAT", 0, 2, None),
        ("LINE", approx(2), approx(1), approx(1)),
    ]


def test_daily_movers_break_ties_by_ticker_and_ignore_week_old_weights(spark):
    raw_df = make_weight_series_df(
        spark,
        [3, 4, 10],
        A=[5, 7, None],
        B=[5, 7, None],
        C=[5, 1, None],
        STALE=[5, None, 9],
    )
    movers_df = trends.daily_movers(trends.weight_changes(daily_weights(raw_df)), k=1)
    assert collect_sorted(
        movers_df, "data_pregao", "direction", "ticker", "weight_change"
    ) == [
        (june(4), "gain", "A", 2),
        (june(4), "loss", "C", -4),
    ]


def test_volatility_ranking_requires_two_weights_and_breaks_ties_by_ticker(spark):
    ranked_df = risk.top_k_by_volatility(
        make_weight_series_df(
            spark, [3, 4], A=[1, 3], B=[7, 5], CALM=[1, 2], NEW=[None, 90]
        ),
        k=2,
    )
    assert collect_sorted(ranked_df.drop("bucket")) == [
        (june(4), 1, "A", approx(math.sqrt(2)), 2, 2),
        (june(4), 2, "B", approx(math.sqrt(2)), 6, 2),
    ]


def test_band_excludes_current_day_and_breach_is_strictly_outside(spark):
    raw_df = make_weight_series_df(
        spark,
        range(3, 7),
        BEYOND=[1, 2, 3, 6],
        NO_BAND=[2, 2, 2, 9],
        ON_EDGE=[1, 2, 3, 5],
    )
    breaches_df = risk.band_breaches(daily_weights(raw_df), days=3, min_values=3)
    assert collect_sorted(breaches_df.drop("bucket")) == [
        ("BEYOND", june(6), 6, 3, approx(2), approx(1), approx(4))
    ]


def test_ewma_updates_once_per_observed_day(spark):
    weights_df = daily_weights(
        make_weight_series_df(spark, [3, 4, 20], A=[2, 6, 4], B=[None, 5, None])
    )
    assert collect_sorted(
        risk.compute_ewma(weights_df, span=3),
        "ticker",
        "data_pregao",
        "ewma",
        "ew_volatility",
    ) == [
        ("A", june(3), 2, 0),
        ("A", june(4), 4, 2),
        ("A", june(20), 4, approx(math.sqrt(2))),
        ("B", june(4), 5, 0),
    ]


def test_reversed_ranking_inverts_quintiles(spark, scratch):
    weights = {ticker: [0, 1 + i, 0, 5 - i] for i, ticker in enumerate("ABCDE")}
    transitions_df = risk.quintile_transitions(
        make_weight_series_df(spark, [3, 4, 10, 11], **weights), scratch
    )
    assert collect_sorted(transitions_df.drop("bucket")) == [
        (1, 5, 1, 1),
        (2, 4, 1, 1),
        (3, 3, 1, 1),
        (4, 2, 1, 1),
        (5, 1, 1, 1),
    ]


def test_top_holding_correlations_use_weight_changes_and_are_null_for_constant_change(
    spark,
):
    raw_df = make_weight_series_df(
        spark,
        range(3, 7),
        A=[10, 11, 13, 12],
        B=[20, 18, 14, 16],
        C=[5, 6, 7, 8],
        LIGHT=[1, 2, 1, 2],
    )
    correlations_df = risk.top_holding_correlations(
        daily_weights(raw_df), k=3, min_days=3
    )
    assert collect_sorted(correlations_df.drop("bucket")) == [
        ("A", "B", 3, approx(-1)),
        ("A", "C", 3, None),
        ("B", "C", 3, None),
    ]


def test_reentry_produces_exit_entry_and_two_spells(spark):
    holdings_df = holdings(
        make_weight_series_df(spark, [3, 4, 10], BACK=[2, None, 5], STAYS=[1, 1, 1])
    )
    assert collect_sorted(membership.entries_and_exits(holdings_df).drop("bucket")) == [
        (june(4), "BACK", june(3), "exit", 2),
        (june(10), "BACK", june(4), "entry", 5),
    ]
    assert collect_sorted(
        membership.compute_membership_spells(holdings_df).drop("bucket", "is_initial")
    ) == [
        ("BACK", 1, june(3), june(3), 1, False),
        ("BACK", 2, june(10), june(10), 1, True),
        ("STAYS", 1, june(3), june(10), 3, True),
    ]


def test_whole_portfolio_is_forward_filled_up_to_last_snapshot(spark):
    holdings_df = holdings(
        make_weight_series_df(spark, [3, 6], A=[1, None], B=[None, 2])
    )
    assert collect_sorted(
        membership.portfolios_as_of_sessions(
            holdings_df, make_calendar_df(spark, {2, 3, 4, 6, 7})
        ).drop("bucket")
    ) == [
        (june(3), "A", june(3), 1, 0),
        (june(4), "A", june(3), 1, 1),
        (june(6), "B", june(6), 2, 0),
    ]


def test_turnover_is_half_total_absolute_change_including_entries_and_exits(spark):
    weights_df = daily_weights(
        make_weight_series_df(
            spark, [3, 5], STAYS=[60, 50], GOES=[40, None], COMES=[None, 30]
        )
    )
    assert collect_sorted(membership.turnover(weights_df).drop("bucket")) == [
        (june(5), june(3), 40, 30, 40)
    ]


def test_quantity_revisions_include_daily_revision_count_per_index(spark):
    quantities = {
        "MORE": ("1.000", "1.500"),
        "LESS": ("10", "5"),
        "SAME": ("1.000", "1000"),
    }
    rows = [
        raw(day, ticker, quantity=quantity)
        for ticker, pair in quantities.items()
        for day, quantity in zip((3, 4), pair)
    ]
    revisions_df = membership.find_quantity_revisions(
        daily_quantities(frame(spark, "raw_snapshots", rows))
    )
    assert collect_sorted(revisions_df, "ticker", "ratio", "n_revised_in_index") == [
        ("LESS", 0.5, 2),
        ("MORE", 1.5, 2),
    ]
