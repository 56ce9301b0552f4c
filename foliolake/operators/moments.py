"""Mean and sample standard deviation, computed from mergeable moments.

Moments are stored as ``struct(n, mean, m2)``: the count, the mean and the sum of squared deviations.
Rows are pre-aggregated before any shuffle, so a key with millions of rows on one day contributes a
single row to a rolling window. For numerical stability, every formula uses differences rather than raw squares:
equal values give a deviation of exactly 0, and a past outlier does not reduce the precision of later windows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lag,
    lit,
    sqrt,
    struct,
    unix_date,
    var_pop,
    when,
)

MOMENTS_TYPE = "STRUCT<n: BIGINT, mean: DOUBLE, m2: DOUBLE>"


def aggregate_moments(value_col: str, window: WindowSpec | None = None) -> Column:
    """Aggregate the non-null values of a group or ``window`` into a moments struct; null if there are none."""
    aggregates = (
        agg_func(value_col) for agg_func in (count, F.min, F.max, avg, var_pop)
    )
    n, min_value, max_value, mean, variance = (
        agg if window is None else agg.over(window) for agg in aggregates
    )
    return when(min_value == max_value, _summary(n, min_value, lit(0.0))).when(
        n > 0, _summary(n, mean, variance * n)
    )


def merge_moments(moments_array: Column) -> Column:
    """Merge an array of moments structs into one, using the pairwise update of Chan, Golub and LeVeque."""

    def merge(left: Column, right: Column) -> Column:
        n = left["n"] + right["n"]
        delta = right["mean"] - left["mean"]
        mean_shift = delta * right["n"] / n
        merged = _summary(
            n,
            left["mean"] + mean_shift,
            left["m2"] + right["m2"] + delta * mean_shift * left["n"],
        )
        return when(left.isNull(), right).when(right.isNull(), left).otherwise(merged)

    return aggregate(moments_array, lit(None).cast(MOMENTS_TYPE), merge)


def statistics_columns(moments: Column) -> list[Column]:
    """Return the columns ``n_values``, ``mean`` (null with no values) and ``stddev`` (null with fewer than two)."""
    n = moments["n"]
    return [
        coalesce(n, lit(0)).alias("n_values"),
        moments["mean"].alias("mean"),
        when(n > 1, sqrt(moments["m2"] / (n - 1))).alias("stddev"),
    ]


def group_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key with the :func:`statistics_columns` of ``value_col``."""
    moments_df = df.groupBy(*keys).agg(aggregate_moments(value_col).alias("_summary"))
    return moments_df.select(*keys, *statistics_columns(col("_summary")))


def rolling_statistics(
    df: DataFrame, keys: Sequence[str], day_col: str, value_col: str, days: int
) -> DataFrame:
    """Return one row per key and day with the :func:`statistics_columns` of the trailing ``days`` calendar days.

    The window includes the current day. Each window partition holds one row per day for a single key,
    so its size is bounded by the number of calendar days.
    """
    window = Window.partitionBy(*keys).orderBy(day_col)
    daily_df = df.groupBy(*keys, day_col).agg(
        aggregate_moments(value_col).alias("_summary")
    )

    # The frame spans at most the last `days` rows. Add one lag column per row, null if it is outside the date range.
    lagged_moments = {"_back0": col("_summary")}
    for offset in range(1, days):
        is_in_frame = datediff(day_col, lag(day_col, offset).over(window)) < days
        lagged_moments[f"_back{offset}"] = when(
            is_in_frame, lag("_summary", offset).over(window)
        )
    return _with_window_statistics(daily_df, [*keys, day_col], lagged_moments)


def with_rolling_statistics(
    df: DataFrame, keys: Sequence[str], day_col: str, value_col: str, days: int
) -> DataFrame:
    """Add :func:`rolling_statistics` to every row, using the same arithmetic. Each key's rows must fit in one task."""
    window = Window.partitionBy(*keys).orderBy(unix_date(day_col))
    lagged_moments = {
        f"_back{offset}": aggregate_moments(
            value_col, window.rangeBetween(-offset, -offset)
        )
        for offset in range(days)
    }
    return _with_window_statistics(df, df.columns, lagged_moments)


def _with_window_statistics(
    df: DataFrame, columns: Sequence[str], lagged_moments: Mapping[str, Column]
) -> DataFrame:
    """Select ``columns`` and the pooled :func:`statistics_columns` of ``lagged_moments``, ordered newest first."""

    def sum_over_lags(sql_template: str) -> Column:
        return expr(
            " + ".join(
                f"coalesce({sql_template.format(lag_col)}, 0)"
                for lag_col in lagged_moments
            )
        )

    n, shift = col("_n"), col("_shift")
    pooled_moments = _summary(
        n,
        col("_anchor") + shift / n,
        greatest(col("_squares") - shift * shift / n, lit(0.0)),
    )
    return (
        df.withColumns(lagged_moments)
        .withColumn(
            "_anchor", coalesce(*[f"{lag_col}.mean" for lag_col in lagged_moments])
        )
        .select(
            *columns,
            "_anchor",
            sum_over_lags("{0}.n").alias("_n"),
            sum_over_lags("{0}.n * ({0}.mean - _anchor)").alias("_shift"),
            sum_over_lags(
                "{0}.m2 + {0}.n * ({0}.mean - _anchor) * ({0}.mean - _anchor)"
            ).alias("_squares"),
        )
        .withColumn("_summary", when(n > 0, pooled_moments))
        .select(*columns, *statistics_columns(col("_summary")))
    )


def _summary(n: Column, mean: Column, m2: Column) -> Column:
    return struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))
