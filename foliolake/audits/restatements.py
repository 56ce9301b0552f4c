"""Reconciliation of refined rows: published versus expected, or before versus after a correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    greatest,
    least,
    lit,
    struct,
    when,
)

from foliolake.operators.cleaning import filter_valid_dates
from foliolake.operators.deliveries import get_latest_deliveries, get_latest_rows
from foliolake.operators.index_sizes import IndexSizes
from foliolake.operators.joins import skew_join
from foliolake.operators.refining import (
    METRIC_NAMES,
    RefineConfig,
    get_dependent_snapshots,
    get_lookback_snapshots,
    refine_snapshots,
)
from foliolake.registry import query
from foliolake.schemas import SNAPSHOT_KEY
from foliolake.sources.scratch import Scratch
from foliolake.sources.tables import read_table

# Relative tolerance (absolute for magnitudes below 1) for floating-point error caused by summation order.
METRIC_TOLERANCE = 1e-9

_ROW_VALUE_COLUMNS = [
    "ticker",
    "nome_empresa",
    "tipo_acao",
    "percentual_part",
    "qtd_teorica",
]
_TOTAL_COLUMNS = ["total_qtd_por_tipo", "contagem_papeis_tipo"]


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per bucket and day on which two sets of refined rows differ.

    ``rows_removed`` and ``rows_added`` count rows present on only one side. ``rows_restated`` counts
    rows present on both sides whose metrics or totals changed. ``max_average_shift`` and
    ``max_volatility_shift`` are the largest absolute metric changes among rows present on both sides.
    """
    is_new = col("is_new")
    derived_columns = [*METRIC_NAMES.values(), *_TOTAL_COLUMNS]
    side_filters = {"old": ~is_new, "new": is_new}
    comparison = (
        old.withColumn("is_new", lit(False))
        .unionByName(new.withColumn("is_new", lit(True)))
        .groupBy(*SNAPSHOT_KEY, *_ROW_VALUE_COLUMNS)
        .agg(
            *[
                count_if(condition).alias(f"{side}_rows")
                for side, condition in side_filters.items()
            ],
            *[
                F.max(when(condition, col(name))).alias(f"{side}_{name}")
                for side, condition in side_filters.items()
                for name in derived_columns
            ],
        )
    )

    def abs_diff(name: str) -> Column:
        return F.abs(col(f"new_{name}") - col(f"old_{name}"))

    def is_close(name: str) -> Column:
        tolerance = METRIC_TOLERANCE * greatest(F.abs(f"old_{name}"), lit(1.0))
        return coalesce(
            abs_diff(name) <= tolerance, equal_null(f"old_{name}", f"new_{name}")
        )

    totals_match = struct(*[f"old_{name}" for name in _TOTAL_COLUMNS]) == struct(
        *[f"new_{name}" for name in _TOTAL_COLUMNS]
    )
    is_unchanged = (
        totals_match & is_close(METRIC_NAMES["mean"]) & is_close(METRIC_NAMES["stddev"])
    )
    n_common = least("old_rows", "new_rows")
    return (
        comparison.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum(col("old_rows") - n_common).alias("rows_removed"),
            F.sum(col("new_rows") - n_common).alias("rows_added"),
            F.sum(when(is_unchanged, 0).otherwise(n_common)).alias("rows_restated"),
            F.max(abs_diff(METRIC_NAMES["mean"])).alias("max_average_shift"),
            F.max(abs_diff(METRIC_NAMES["stddev"])).alias("max_volatility_shift"),
        )
        .filter(greatest("rows_removed", "rows_added", "rows_restated") > 0)
    )


def count_unmatched_rows(
    published: DataFrame, expected: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Count the expected, published, missing and surplus rows for each bucket and day in either input.

    Rows match if their rolling metrics are within ``tolerance`` and all other columns are equal (null-safe).
    Expected rows with the same key have the same metrics, so matches can be counted without a row-level join.
    """
    key_columns = [*SNAPSHOT_KEY, "dt", *_ROW_VALUE_COLUMNS, *_TOTAL_COLUMNS]
    metrics = list(METRIC_NAMES.values())
    is_expected = col("is_due")
    row_count = col("count")
    n_matched = F.sum(least("n_expected", "n_fitting"))
    expected_metrics = {
        f"due_{name}": F.max(when(is_expected, col(name))).over(
            Window.partitionBy(*key_columns)
        )
        for name in metrics
    }
    mean_matches, stddev_matches = (
        equal_null(name, f"due_{name}")
        | (F.abs(col(name) - col(f"due_{name}")) <= tolerance)
        for name in metrics
    )
    count_filters = {
        "n_expected": is_expected,
        "n_published": ~is_expected,
        "n_fitting": ~is_expected & mean_matches & stddev_matches,
    }

    def reconcile(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key_columns, *metrics, "is_due")
            .count()
            .withColumns(expected_metrics)
            .groupBy(*key_columns)
            .agg(
                *[
                    F.sum(when(condition, row_count).otherwise(0)).alias(name)
                    for name, condition in count_filters.items()
                ]
            )
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                F.sum("n_expected").alias("n_expected"),
                F.sum("n_published").alias("n_published"),
                (F.sum("n_expected") - n_matched).alias("n_missing"),
                (F.sum("n_published") - n_matched).alias("n_surplus"),
            )
        )

    combined = published.select(
        *key_columns, *metrics, lit(False).alias("is_due")
    ).union(expected.select(*key_columns, *metrics, lit(True).alias("is_due")))
    return IndexSizes.of(combined).apply(combined, reconcile)


def correction_impact(
    redeliveries: DataFrame,
    raw: DataFrame,
    scratch: Scratch,
    rules: RefineConfig = RefineConfig(),
) -> DataFrame:
    """Compare refined rows before and after the redeliveries with :func:`diff_snapshots`, as a dry run."""
    deliveries = scratch.table(get_latest_deliveries(redeliveries))
    affected_snapshots = get_dependent_snapshots(deliveries, rules.lookback_days)
    lookbacks = scratch.table(
        get_lookback_snapshots(affected_snapshots, rules.lookback_days)
    )
    retained_rows = skew_join(
        filter_valid_dates(raw), deliveries, SNAPSHOT_KEY, "left_anti"
    )
    corrected = retained_rows.unionByName(get_latest_rows(redeliveries, deliveries))
    return diff_snapshots(
        refine_snapshots(raw, lookbacks, rules),
        refine_snapshots(corrected, lookbacks, rules),
    )


@query
def redelivery_metric_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published days the corrected snapshots would restate and how much their metrics would change."""
    redeliveries = read_table(spark, data_dir, "snapshot_redeliveries")
    return correction_impact(
        redeliveries, read_table(spark, data_dir, "raw_snapshots"), Scratch(spark)
    )
