"""The base daily panel for the analytics, with one row per index, day and ticker.

Rows are deduplicated first, leaving at most one row per holding and day. Window partitions over a holding
or over a bucket's days are therefore bounded by the number of calendar days. A single snapshot has no such
bound, so snapshots are only aggregated, joined or reduced to their top-k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, unix_date, when

from foliolake.operators.cleaning import clean_raw_rows
from foliolake.operators.joins import skew_join
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, SNAPSHOT_KEY
from foliolake.sources.tables import read_raw

# Differences and deviations are rounded to this many decimals before they are compared or ranked,
# so that floating-point noise cannot break a tie.
DECIMALS = 6


def ticker_rows(raw: DataFrame) -> DataFrame:
    """Return the cleaned rows with a non-null ticker, including duplicates."""
    return clean_raw_rows(raw).filter(col("ticker").isNotNull())


def holdings(raw: DataFrame) -> DataFrame:
    """Return one row per snapshot and ticker with its maximum valid ``weight``, or null if it has none."""
    return (
        ticker_rows(raw)
        .groupBy(*SNAPSHOT_KEY, "ticker")
        .agg(F.max("percentual_part").alias("weight"))
    )


def daily_weights(raw: DataFrame) -> DataFrame:
    """Return the holdings with a non-null weight."""
    return holdings(raw).filter(col("weight").isNotNull())


def daily_quantities(raw: DataFrame) -> DataFrame:
    """Return the maximum valid ``quantity`` per holding and day, omitting days that have none."""
    quantities = (
        ticker_rows(raw)
        .groupBy(*HOLDING_KEY, DAY_COLUMN)
        .agg(F.max("qtd_teorica").alias("quantity"))
    )
    return quantities.filter(col("quantity").isNotNull())


def with_previous_quantity(quantities: DataFrame) -> DataFrame:
    """Pair each ``new_quantity`` with the ``old_quantity`` from its ``previous_day``, dropping each holding's first row."""
    window = holding_window()
    return quantities.select(
        *HOLDING_KEY,
        DAY_COLUMN,
        lag(DAY_COLUMN).over(window).alias("previous_day"),
        lag("quantity").over(window).alias("old_quantity"),
        col("quantity").alias("new_quantity"),
    ).filter(col("previous_day").isNotNull())


def read_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer from ``data_dir`` and return its :func:`daily_weights`."""
    return daily_weights(read_raw(spark, data_dir))


def holding_window() -> WindowSpec:
    """Return a window partitioned by holding and ordered by day."""
    return Window.partitionBy(*HOLDING_KEY).orderBy(DAY_COLUMN)


def holding_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-holding range window from ``start`` to ``end`` calendar days relative to the current row."""
    return (
        Window.partitionBy(*HOLDING_KEY)
        .orderBy(unix_date(DAY_COLUMN))
        .rangeBetween(start, end)
    )


def snapshot_days(panel: DataFrame) -> DataFrame:
    """Return each bucket's distinct snapshot days with their ``previous_day`` and ``next_day``."""
    bucket_window = Window.partitionBy("bucket").orderBy(DAY_COLUMN)
    adjacent_days = {
        "previous_day": lag(DAY_COLUMN).over(bucket_window),
        "next_day": lead(DAY_COLUMN).over(bucket_window),
    }
    return panel.select(*SNAPSHOT_KEY).distinct().withColumns(adjacent_days)


def with_adjacent_snapshots(
    panel: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Join each holding to its bucket's snapshot ``days``, which default to those of the panel.

    Adds the bucket's ``previous_day`` and ``next_day``, the ``held_before`` and ``held_after`` flags for
    whether the ticker is present on those days, and its ``previous_weight`` on ``previous_day``.
    """
    window = holding_window()
    held_before = coalesce(
        lag(DAY_COLUMN).over(window) == col("previous_day"), lit(False)
    )
    held_after = coalesce(lead(DAY_COLUMN).over(window) == col("next_day"), lit(False))
    return skew_join(
        panel, snapshot_days(panel) if days is None else days, SNAPSHOT_KEY
    ).withColumns(
        {
            "held_before": held_before,
            "held_after": held_after,
            "previous_weight": when(held_before, lag("weight").over(window)),
        }
    )
