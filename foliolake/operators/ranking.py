"""Exact ranking within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from foliolake.operators.joins import skew_join
from foliolake.operators.running_totals import with_running_totals


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, block_expr: Column
) -> DataFrame:
    """Add the number of rows in the group with a smaller ``value_col`` (``n_below``), with a greater one
    (``n_above``), and in total (``n_rows``). Keys and values must not be null, and ``df`` must be
    deterministic because it is evaluated more than once.

    Ties are aggregated before sorting. ``block_expr`` is a non-decreasing function of the value that
    range-partitions each group into blocks, which are sorted independently.
    """
    value_counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_n_equal"))
    group_sizes_df = value_counts_df.groupBy(*keys).agg(
        F.sum("_n_equal").alias("n_rows")
    )
    cumulative_df = with_running_totals(
        value_counts_df, keys, value_col, block_expr, {"_up_to": col("_n_equal")}
    )
    ranks_df = skew_join(cumulative_df, group_sizes_df, keys).select(
        *keys,
        value_col,
        (col("_up_to") - col("_n_equal")).alias("n_below"),
        (col("n_rows") - col("_up_to")).alias("n_above"),
        "n_rows",
    )
    return skew_join(df, ranks_df, [*keys, value_col])
