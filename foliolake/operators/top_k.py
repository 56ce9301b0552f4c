"""Select the top k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_by``, adding the 1-based row number as ``rank_col``.

    Spark applies this limit in every task before the shuffle, so a group of any size sends at most
    ``k`` rows per task to its reducer. This holds for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1,000 by default.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)
