"""Resolve conflicting values from multiple sources by majority vote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when


def majority_vote(
    votes_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key with the ``value_col`` value shared by more than half of its rows, or null if none is.

    ``n_votes`` is the key's row count and ``n_agreeing`` is the count of its most frequent value.
    """
    value_counts_df = votes_df.groupBy(*keys, value_col).agg(count("*").alias("_n"))
    modes_df = value_counts_df.groupBy(*keys).agg(
        max_by(value_col, "_n").alias(value_col),
        F.max("_n").alias("n_agreeing"),
        F.sum("_n").alias("n_votes"),
    )
    return modes_df.withColumn(
        value_col, when(2 * col("n_agreeing") > col("n_votes"), col(value_col))
    )
