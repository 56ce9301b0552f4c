"""Portfolio changes between consecutive snapshots: entries, exits, turnover and revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lit,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from foliolake.analytics.panel import (
    daily_quantities,
    holding_window,
    holdings,
    with_adjacent_snapshots,
    with_previous_quantity,
    read_weights,
    snapshot_days,
)
from foliolake.operators.joins import skew_join
from foliolake.registry import query
from foliolake.schemas import DAY_COLUMN, HOLDING_KEY, SNAPSHOT_KEY
from foliolake.sources.tables import read_raw, read_table


def entries_and_exits(panel: DataFrame) -> DataFrame:
    """Return tickers present in exactly one of two consecutive snapshots, dated by the later snapshot."""

    def build_event(
        change_type: str, condition: Column, day_col: str, previous_day_col: str
    ) -> Column:
        fields = (
            col(day_col).alias(DAY_COLUMN),
            col(previous_day_col).alias("previous_day"),
            lit(change_type).alias("change_type"),
        )
        return when(condition, struct(*fields))

    entry_event = build_event(
        "entry",
        col("previous_day").isNotNull() & ~col("held_before"),
        DAY_COLUMN,
        "previous_day",
    )
    exit_event = build_event(
        "exit", col("next_day").isNotNull() & ~col("held_after"), "next_day", DAY_COLUMN
    )
    return (
        with_adjacent_snapshots(panel)
        .filter(~(col("held_before") & col("held_after")))
        .select(
            *HOLDING_KEY,
            "weight",
            inline(array_compact(array(entry_event, exit_event))),
        )
        .select("bucket", DAY_COLUMN, "ticker", "previous_day", "change_type", "weight")
    )


def compute_membership_spells(panel: DataFrame) -> DataFrame:
    """Group each holding into spells (maximal runs of consecutive snapshots in its bucket), numbered from 1.

    ``is_open`` marks spells that include the bucket's latest snapshot; ``is_initial`` marks those that include its first.
    """
    spell_number = count_if(~col("held_before")).over(holding_window()).cast("int")
    return (
        with_adjacent_snapshots(panel)
        .withColumn("spell_number", spell_number)
        .groupBy(*HOLDING_KEY, "spell_number")
        .agg(
            F.min(DAY_COLUMN).alias("first_day"),
            F.max(DAY_COLUMN).alias("last_day"),
            count("*").alias("n_snapshots"),
            bool_or(col("next_day").isNull()).alias("is_open"),
            bool_or(col("previous_day").isNull()).alias("is_initial"),
        )
    )


def survival_curves(spells: DataFrame) -> DataFrame:
    """Compute each bucket's Kaplan-Meier survival curve for new entrants, with duration measured in snapshots.

    An open spell of n snapshots is right-censored: it is at risk through n - 1 and does not count as an exit.
    Initial spells are excluded because their start date is unknown.
    """
    observed_duration = (col("n_snapshots") - col("is_open").cast("int")).alias(
        "n_snapshots"
    )
    duration_counts = (
        spells.filter(~col("is_initial"))
        .select("bucket", observed_duration, "is_open")
        .filter(col("n_snapshots") > 0)
        .groupBy("bucket", "n_snapshots")
        .agg(count("*").alias("n_spells"), count_if(~col("is_open")).alias("n_exits"))
    )
    bucket_window = Window.partitionBy("bucket")
    survival = product(1 - col("n_exits") / col("n_at_risk")).over(
        bucket_window.orderBy("n_snapshots")
    )
    return duration_counts.withColumn(
        "n_at_risk", F.sum("n_spells").over(bucket_window.orderBy(desc("n_snapshots")))
    ).select(
        "bucket", "n_snapshots", "n_at_risk", "n_exits", survival.alias("survival")
    )


def portfolios_as_of_sessions(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """As-of join each trading session in a bucket's date range to the latest full snapshot on or before it."""
    effective_dates = sequence(
        col(DAY_COLUMN), coalesce(date_sub("next_day", 1), col(DAY_COLUMN))
    )
    sessions = (
        snapshot_days(panel)
        .select(*SNAPSHOT_KEY, explode(effective_dates).alias("session_date"))
        .join(
            calendar.filter("is_session").select(col("cal_date").alias("session_date")),
            "session_date",
            "left_semi",
        )
    )
    return skew_join(panel, sessions, SNAPSHOT_KEY).select(
        "bucket",
        "session_date",
        "ticker",
        col(DAY_COLUMN).alias("snapshot_day"),
        "weight",
        datediff("session_date", DAY_COLUMN).alias("age_days"),
    )


def turnover(weights: DataFrame) -> DataFrame:
    """Compute turnover (half the total absolute weight change) and entered and exited weight between consecutive snapshots."""
    weight = col("weight")
    snapshot_changes = (
        with_adjacent_snapshots(weights)
        .groupBy(*SNAPSHOT_KEY, "previous_day")
        .agg(
            F.sum(F.abs(weight - coalesce("previous_weight", lit(0.0)))).alias("moved"),
            F.sum(when(col("held_before"), 0.0).otherwise(weight)).alias(
                "entered_weight"
            ),
            F.sum(when(col("held_after"), 0.0).otherwise(weight)).alias("leaving"),
            F.sum(when(col("held_after"), 0.0).otherwise(F.abs(weight))).alias(
                "leaving_size"
            ),
        )
    )
    bucket_window = Window.partitionBy("bucket").orderBy(DAY_COLUMN)
    return snapshot_changes.select(
        *SNAPSHOT_KEY,
        "previous_day",
        ((col("moved") + lag("leaving_size").over(bucket_window)) / 2).alias(
            "turnover"
        ),
        "entered_weight",
        lag("leaving").over(bucket_window).alias("exited_weight"),
    ).filter(col("previous_day").isNotNull())


def find_quantity_revisions(quantities: DataFrame) -> DataFrame:
    """Find the days on which a holding's theoretical quantity changed. Many changes on one day indicate a rebalance."""
    revisions = (
        with_previous_quantity(quantities)
        .filter(col("old_quantity") != col("new_quantity"))
        .withColumn("ratio", try_divide("new_quantity", "old_quantity"))
    )
    return skew_join(
        revisions,
        revisions.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("n_revised_in_index")),
        SNAPSHOT_KEY,
    )


@query
def index_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that entered or exited each index between consecutive snapshots."""
    return entries_and_exits(holdings(read_raw(spark, data_dir)))


@query
def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's continuous membership periods in each index."""
    return compute_membership_spells(holdings(read_raw(spark, data_dir))).drop(
        "is_initial"
    )


@query
def membership_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's survival curve for new entrants, treating current members as right-censored."""
    return survival_curves(
        compute_membership_spells(holdings(read_raw(spark, data_dir)))
    )


@query
def portfolio_as_of_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio in effect on every trading session, forward-filling days with no snapshot."""
    return portfolios_as_of_sessions(
        holdings(read_raw(spark, data_dir)),
        read_table(spark, data_dir, "market_calendar"),
    )


@query
def index_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's weight turnover between consecutive snapshots."""
    return turnover(read_weights(spark, data_dir))


@query
def quantity_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a constituent's theoretical quantity changed, such as rebalances and splits."""
    return find_quantity_revisions(daily_quantities(read_raw(spark, data_dir)))
