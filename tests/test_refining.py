"""Tests for refined metrics and their consistency across single-day, selected-snapshot and full-history runs."""

import pytest
from pyspark.sql.functions import rand

from foliolake.functions.numbers import NumberFormat
from foliolake.operators.refining import (
    RefineConfig,
    get_lookback_snapshots,
    refine_range,
    refine_snapshots,
)
from foliolake.sources.tables import read_table
from tests.builders import frame, june, raw, collect_sorted
from tests.comparing import assert_same_table

METRIC_COLUMNS = [
    "ticker",
    "media_movel_part_7d",
    "volatilidade_part_7d",
    "total_qtd_por_tipo",
    "contagem_papeis_tipo",
]


def test_computes_single_day_metrics(spark):
    rows = [
        raw(day, "AAA3", weight, "1000")
        for day, weight in {
            5: "100",
            6: "1",
            7: "2",
            10: "3",
            11: "4",
            12: "5",
            13: "50",
        }.items()
    ]
    rows += [
        raw(12, "BBB3", "2.5", "3000000000"),
        raw(10, "CCC4", "1", "500", kind="PN"),
        raw(11, "CCC4", "3", "500", kind="PN"),
        raw(12, "CCC4", None, None, kind="PN"),
        raw(11, "DDD3", "9", "700"),
        raw(11, "EEE3", "0.75", "200", kind="ON NM"),
        raw(12, "EEE3", "0.75", "200", kind="ON NM"),
        raw(12, None, "1", "10"),
        raw(11, "AAA3", "99", "1", bucket="other"),
        raw("2024-06-1", "AAA3", "99", "1"),
    ]
    config = RefineConfig(NumberFormat.PLAIN)
    assert collect_sorted(
        refine_range(frame(spark, "raw_snapshots", rows), june(12), june(12), config),
        *METRIC_COLUMNS
    ) == [
        ("AAA3", 3.0, pytest.approx(2.5**0.5), 3000001010, 2),
        ("BBB3", 2.5, None, 3000001010, 2),
        ("CCC4", 2.0, pytest.approx(2**0.5), None, 1),
        ("EEE3", 0.75, 0.0, 200, 1),
        (None, 1.0, None, 3000001010, 2),
    ]


def test_lookback_is_configurable(spark):
    raw_df = frame(
        spark,
        "raw_snapshots",
        [raw(10, "A", "9"), raw(11, "A", "1"), raw(12, "A", "2")],
    )
    refined_df = refine_range(raw_df, june(12), rules=RefineConfig(lookback_days=2))
    assert collect_sorted(refined_df, "media_movel_part_7d") == [(1.5,)]


def test_total_is_null_on_bigint_overflow(spark):
    raw_df = frame(
        spark,
        "raw_snapshots",
        [raw(12, ticker, quantity=str(2**63 - 1)) for ticker in "AB"],
    )
    assert collect_sorted(refine_range(raw_df), "total_qtd_por_tipo") == [(None,)] * 2


def test_total_is_correct_when_only_partial_sum_exceeds_bigint(spark):
    quantities = [2**63 - 1, 2**63 - 1, -(2**63) + 1]
    raw_df = frame(
        spark,
        "raw_snapshots",
        [raw(12, "A", quantity=str(quantity)) for quantity in quantities],
    )
    assert (
        collect_sorted(refine_range(raw_df.coalesce(1)), "total_qtd_por_tipo")
        == [(2**63 - 1,)] * 3
    )


def test_single_day_metrics_match_backfill_exactly(spark):
    raw_df = frame(
        spark,
        "raw_snapshots",
        [raw(day, "A", "0,1") for day in (10, 11, 12)] + [raw(1, "A", "9")],
    )
    single_day_df = refine_range(raw_df, june(12), june(12))
    backfill_df = refine_range(raw_df).filter("dt = '2024-06-12'")
    assert (
        collect_sorted(single_day_df, *METRIC_COLUMNS)
        == collect_sorted(backfill_df, *METRIC_COLUMNS)
        == [("A", 0.1, 0.0, 1000, 1)]
    )


def test_selected_snapshots_match_full_history_refinement(spark, odd_data):
    raw_df = read_table(spark, odd_data, "raw_snapshots")
    snapshot_keys = [
        ("alpha", june(12)),
        ("alpha", june(12)),
        ("alpha", june(14)),
        ("beta", june(1)),
        ("nowhere", june(1)),
    ]
    selected_df = frame(spark, "bucket STRING, data_pregao DATE", snapshot_keys)
    assert_same_table(
        refine_snapshots(raw_df.orderBy(rand(1)), get_lookback_snapshots(selected_df)),
        refine_range(raw_df).join(selected_df, selected_df.columns, "left_semi"),
    )


def test_rejects_zero_day_lookback():
    with pytest.raises(ValueError, match="at least one day"):
        RefineConfig(lookback_days=0)
