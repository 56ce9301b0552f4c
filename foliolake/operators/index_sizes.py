"""Repartition by bucket once, so that all per-index transformations share a single shuffle.

Every aggregation, join or window on a new key triggers another shuffle and scatters the rows so that they compress
poorly. An index that fits in one task avoids this: after one shuffle by bucket, all its keys are colocated.
Only an index that is too large for one task has to be aggregated and redistributed at each step.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, when

ROWS_PER_TASK = 400_000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IndexSizes:
    """Size statistics: the buckets that are too ``large`` for one task, and the task count for the total row count.

    These only affect partitioning. Stale statistics cause skewed tasks but do not change the result.
    """

    large: tuple[str, ...]
    n_tasks: int

    @classmethod
    def of(cls, df: DataFrame) -> IndexSizes:
        """Compute the sizes by counting rows per bucket, or by summing ``n_rows`` if that column exists.

        At most one bucket name per ``ROWS_PER_TASK`` rows is collected to the driver.
        """
        count_expr = F.sum("n_rows") if "n_rows" in df.columns else count("*")
        n_rows = col("n_rows")
        counts_df = df.groupBy("bucket").agg(count_expr.alias("n_rows"))
        large_bucket = when(n_rows > ROWS_PER_TASK, col("bucket"))
        large_buckets, total_rows = counts_df.agg(
            collect_list(large_bucket), F.sum(n_rows)
        ).first()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return cls(
            tuple(sorted(large_buckets)),
            max(math.ceil((total_rows or 0) / ROWS_PER_TASK), n_cores, 2),
        )

    def is_large(self) -> Column:
        return col("bucket").isin(list(self.large))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket so that each index is in a single partition."""
        return df.repartition(self.n_tasks, "bucket")

    def apply(
        self, df: DataFrame, transform: Step, large_transform: Step | None = None
    ) -> DataFrame:
        """Repartition by bucket and apply ``transform``, which must process each index independently.

        Large indexes are not repartitioned and use ``large_transform``, which defaults to ``transform``.
        """
        if not self.large:
            return transform(self.deal(df))
        small_df = self.deal(df.filter(~self.is_large() | col("bucket").isNull()))
        return transform(small_df).unionByName(
            (large_transform or transform)(df.filter(self.is_large()))
        )
