"""Tests for split and payout detection on a history with known corporate actions."""

import pytest

from foliolake.analytics.corporate_actions import (
    find_payout_flag_periods,
    adjust_for_splits,
    splits,
)
from foliolake.analytics.panel import daily_quantities
from foliolake.sources.tables import read_raw
from tests.builders import june, collect_sorted


@pytest.fixture
def history(spark, odd_data):
    return read_raw(spark, odd_data).filter("codigo = 'SPLIT3'")


def test_split_requires_majority_of_indexes_and_is_counted_once(history):
    quantities_df = daily_quantities(history)
    splits_df = splits(quantities_df)
    assert collect_sorted(splits_df, "data_pregao", "factor") == [
        (june(4), 2.0),
        (june(7), 0.1),
        (june(8), 2.0),
    ]
    adjusted_rows = collect_sorted(
        adjust_for_splits(quantities_df, splits_df).filter("bucket = 'beta'"),
        "adjusted_quantity",
    )
    assert adjusted_rows == [(pytest.approx(28),)] * 4


def test_payout_period_ends_when_most_indexes_drop_or_change_flag(history):
    assert collect_sorted(
        find_payout_flag_periods(history), "first_day", "last_day", "payout_flag"
    ) == [
        (june(4), june(5), "ED"),
        (june(6), june(6), "EJ"),
        (june(8), june(8), "EJ"),
    ]
