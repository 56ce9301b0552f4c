"""Constituent weight trends: OHLC bars, moving averages, drawdowns, linear trends and top movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    desc,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    regr_slope,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from foliolake.analytics.panel import (
    DECIMALS,
    holding_range_window,
    holding_window,
    holdings,
    read_weights,
)
from foliolake.operators.top_k import top_k
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, LOOKBACK_DAYS
from foliolake.sources.tables import read_raw, read_table

# Moving averages within this tolerance of each other are treated as equal.
LEVEL_TOLERANCE = 1e-9


def session_metrics(
    weights: DataFrame, calendar: DataFrame, sessions: int = 7
) -> DataFrame:
    """Compute each holding's rolling mean and sample standard deviation over observed trading sessions.

    The window is row-based, so it covers the last ``sessions`` observations regardless of their age.
    """
    trading_days = calendar.filter("is_session").select(
        col("cal_date").alias(DAY_COLUMN)
    )
    rolling_window = holding_window().rowsBetween(1 - sessions, 0)
    return weights.join(trading_days, DAY_COLUMN, "left_semi").select(
        *HOLDING_KEY,
        DAY_COLUMN,
        "weight",
        count("*").over(rolling_window).cast("int").alias("n_values"),
        F.min(DAY_COLUMN).over(rolling_window).alias("first_day"),
        avg("weight").over(rolling_window).alias("moving_average"),
        stddev_samp("weight").over(rolling_window).alias("volatility"),
    )


def monthly_bars(weights: DataFrame) -> DataFrame:
    """Aggregate each holding's weights into monthly OHLC bars, with the mean and the previous calendar month's close."""
    bars = weights.groupBy(
        *HOLDING_KEY, trunc(DAY_COLUMN, "month").alias("month_start")
    ).agg(
        min_by("weight", DAY_COLUMN).alias("open_weight"),
        F.max("weight").alias("high_weight"),
        F.min("weight").alias("low_weight"),
        max_by("weight", DAY_COLUMN).alias("close_weight"),
        # Clamp to [min, max]: floating-point error can push the mean of equal values outside that range.
        least(greatest(avg("weight"), F.min("weight")), F.max("weight")).alias(
            "mean_weight"
        ),
        count("*").alias("n_days"),
    )
    month_window = Window.partitionBy(*HOLDING_KEY).orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(month_window), 1) == col(
        "month_start"
    )
    return bars.withColumn(
        "previous_close", when(is_consecutive, lag("close_weight").over(month_window))
    )


def crossovers(
    weights: DataFrame, short_days: int = 7, long_days: int = 28
) -> DataFrame:
    """Return the days on which a holding's short moving average crosses its long moving average."""
    spread = col("short_average") - col("long_average")
    direction = when(spread > LEVEL_TOLERANCE, "up").when(
        -spread > LEVEL_TOLERANCE, "down"
    )
    previous_direction = lag("direction").over(
        Window.partitionBy(*HOLDING_KEY).orderBy(unix_date(DAY_COLUMN))
    )
    return (
        weights.withColumns(
            {
                "short_average": avg("weight").over(
                    holding_range_window(1 - short_days, 0)
                ),
                "long_average": avg("weight").over(
                    holding_range_window(1 - long_days, 0)
                ),
            }
        )
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .withColumn("turns", previous_direction != col("direction"))
        .filter("turns")
        .select(*HOLDING_KEY, DAY_COLUMN, "direction", "short_average", "long_average")
    )


def drawdowns(weights: DataFrame) -> DataFrame:
    """Compute each holding's maximum drawdown, with its peak, trough and recovery days."""
    weight = col("weight")
    earliest_first = (-unix_date(DAY_COLUMN)).alias("earliness")
    running_peak = F.max(struct(weight, earliest_first, DAY_COLUMN)).over(
        holding_window()
    )
    drawdown = struct(
        F.round(col("peak.weight") - weight, DECIMALS).alias("max_drawdown"),
        earliest_first,
        col(DAY_COLUMN).alias("trough_day"),
        col("peak.weight").alias("peak_weight"),
        col(f"peak.{DAY_COLUMN}").alias("peak_day"),
    )
    is_recovered = (col(DAY_COLUMN) > col("trough_day")) & (
        weight >= col("peak_weight")
    )
    detail_columns = ["peak_day", "peak_weight", "trough_day"]
    max_drawdowns = (
        weights.withColumn("peak", running_peak)
        .withColumn("deepest", F.max(drawdown).over(Window.partitionBy(*HOLDING_KEY)))
        .select(*HOLDING_KEY, DAY_COLUMN, weight, "deepest.*")
        .groupBy(*HOLDING_KEY, "max_drawdown", *detail_columns)
        .agg(F.min(when(is_recovered, col(DAY_COLUMN))).alias("recovery_day"))
    )
    has_drawdown = col("max_drawdown") > 0
    return max_drawdowns.withColumns(
        {
            column: when(has_drawdown, col(column))
            for column in [*detail_columns, "recovery_day"]
        }
    )


def trend_lines(weights: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit a least-squares regression of each holding's weight on calendar days since its first observation."""
    day = unix_date(DAY_COLUMN)
    weight = col("weight")
    is_flat = F.min(weight) == F.max(weight)
    slope = regr_slope(weight, day)
    intercept = avg(weight) - slope * (avg(day) - F.min(day))
    return (
        weights.groupBy(*HOLDING_KEY)
        .agg(
            F.min(DAY_COLUMN).alias("first_day"),
            count("*").alias("n_days"),
            when(is_flat, 0.0).otherwise(slope).alias("slope"),
            when(is_flat, F.min(weight)).otherwise(intercept).alias("intercept"),
            when(
                ~is_flat, try_divide(slope * covar_pop(weight, day), var_pop(weight))
            ).alias("r_squared"),
        )
        .filter(col("n_days") >= min_days)
    )


def interpolate_invalid_weights(panel: DataFrame) -> DataFrame:
    """Estimate each weight that is unparseable or outside [0, 100] from the holding's valid weights.

    Interpolates linearly between the previous and next valid weights, with no limit on the gap, and returns
    their days too. If only one of them exists, its weight is used; if neither does, the estimate is null.
    """
    is_valid = coalesce(col("weight").between(0, 100), lit(False))
    valid_point = when(is_valid, struct(DAY_COLUMN, "weight"))
    before, after = col("before"), col("after")
    fraction = datediff(DAY_COLUMN, before[DAY_COLUMN]) / datediff(
        after[DAY_COLUMN], before[DAY_COLUMN]
    )
    interpolated = before["weight"] + (after["weight"] - before["weight"]) * fraction
    return (
        panel.withColumn("before", F.max(valid_point).over(holding_window()))
        .withColumn(
            "after",
            F.min(valid_point).over(
                Window.partitionBy(*HOLDING_KEY).orderBy(desc(DAY_COLUMN))
            ),
        )
        .filter(~is_valid)
        .select(
            *HOLDING_KEY,
            DAY_COLUMN,
            "weight",
            coalesce(interpolated, before["weight"], after["weight"]).alias("estimate"),
            before[DAY_COLUMN].alias("day_before"),
            after[DAY_COLUMN].alias("day_after"),
        )
    )


def weight_changes(weights: DataFrame) -> DataFrame:
    """Return the weights that differ from the holding's ``previous_weight``, if that is less than a week old."""
    window = holding_window()
    is_recent = datediff(DAY_COLUMN, lag(DAY_COLUMN).over(window)) < LOOKBACK_DAYS
    return (
        weights.withColumn(
            "previous_weight", when(is_recent, lag("weight").over(window))
        )
        .withColumn(
            "weight_change", F.round(col("weight") - col("previous_weight"), DECIMALS)
        )
        .filter(col("weight_change") != 0)
    )


def daily_movers(changes: DataFrame, k: int = 20) -> DataFrame:
    """Return each day's top ``k`` gains and top ``k`` losses across all indexes."""
    change = col("weight_change")
    with_direction = changes.withColumn(
        "direction", when(change > 0, "gain").otherwise("loss")
    )
    ranked = top_k(
        with_direction,
        [DAY_COLUMN, "direction"],
        [F.abs(change).desc(), *HOLDING_KEY],
        k,
        "mover_rank",
    )
    return ranked.select(
        DAY_COLUMN,
        "direction",
        "mover_rank",
        *HOLDING_KEY,
        "previous_weight",
        "weight",
        change,
    )


@query
def rolling_metrics_seven_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and volatility over seven observed trading sessions instead of calendar days."""
    return session_metrics(
        read_weights(spark, data_dir), read_table(spark, data_dir, "market_calendar")
    )


@query
def monthly_weight_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each constituent's daily weights into monthly open, high, low, close and mean."""
    return monthly_bars(read_weights(spark, data_dir))


@query
def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a constituent's 7-day average weight crosses its 28-day average."""
    return crossovers(read_weights(spark, data_dir))


@query
def weight_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each constituent's maximum weight drawdown and whether it recovered."""
    return drawdowns(read_weights(spark, data_dir))


@query
def weight_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each constituent's weight to show whether it is rising or falling."""
    return trend_lines(read_weights(spark, data_dir))


@query
def weight_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unparseable or out-of-range weights by interpolating between the nearest valid ones."""
    return interpolate_invalid_weights(holdings(read_raw(spark, data_dir)))


@query
def top_weight_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 largest weight gains and 20 largest losses across all indexes."""
    return daily_movers(weight_changes(read_weights(spark, data_dir)))
