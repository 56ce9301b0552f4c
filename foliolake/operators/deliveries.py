"""Select the latest deliveries.

A delivery is a batch of rows for one bucket and day that landed together and form a full snapshot of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.operators.cleaning import filter_valid_dates, undated
from foliolake.operators.joins import skew_join
from foliolake.schemas import SNAPSHOT_KEY


def get_latest_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return the latest ``landed_at`` for each bucket and valid date."""
    return (
        filter_valid_dates(raw_df)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("landed_at").alias("landed_at"))
    )


def get_latest_rows(
    raw_df: DataFrame, deliveries_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows of each snapshot's latest delivery. Pass ``deliveries_df`` if it is already computed."""
    deliveries_df = (
        get_latest_deliveries(raw_df) if deliveries_df is None else deliveries_df
    )
    return skew_join(
        filter_valid_dates(raw_df),
        deliveries_df,
        [*SNAPSHOT_KEY, "landed_at"],
        "left_semi",
    )


def get_latest_undated_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows with an invalid date or null bucket from the latest delivery per bucket and ``dt``."""
    undated_df = undated(raw_df)
    deliveries_df = undated_df.groupBy("bucket", "dt").agg(
        F.max("landed_at").alias("landed_at")
    )
    return skew_join(undated_df, deliveries_df, deliveries_df.columns, "left_semi")
