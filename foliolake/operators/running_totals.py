"""Cumulative sums over groups that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from foliolake.operators.joins import skew_join


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_expr: Column,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``totals``.

    Each group is split into blocks that are summed in parallel, and each block is then offset by the total
    of the preceding blocks. Rows are ordered by ``block_expr``, then by ``order_col``, which must be unique
    within a block; aggregate ties first. Choose ``block_expr`` so that the rows of a block and the block
    totals of a group each fit in one task.
    """
    blocked_df = df.withColumn("_block", block_expr)
    block_keys = [*keys, "_block"]
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in totals}

    # A group's first block has no offset. Dropping those keeps this side of the join tiny when most groups are small.
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *block_keys,
            *[
                F.sum(name).over(preceding_blocks_window).alias(offset_cols[name])
                for name in totals
            ],
        )
        .filter(coalesce(*offset_cols.values()).isNotNull())
    )
    partial_sums_df = blocked_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    return (
        skew_join(partial_sums_df, offsets_df, block_keys, "left")
        .withColumns(
            {
                name: coalesce(name, lit(0)) + coalesce(offset_cols[name], lit(0))
                for name in totals
            }
        )
        .drop("_block", *offset_cols.values())
    )
