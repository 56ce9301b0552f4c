"""Audits of refinement runs: volume, freshness, latency, concurrency, failures and retries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    percentile,
    sequence,
    struct,
    substring_index,
    unix_date,
    when,
)

from foliolake.functions.dates import (
    parse_day,
    seconds_between,
    time_bucket,
    week_start,
)
from foliolake.operators.cleaning import filter_valid_dates
from foliolake.operators.graphs import find_roots
from foliolake.operators.joins import skew_join
from foliolake.operators.running_totals import with_running_totals
from foliolake.registry import query
from foliolake.schemas import (
    DAY_COLUMN,
    LOOKBACK_DAYS,
    RUNNING,
    SNAPSHOT_KEY,
    SUCCEEDED,
)
from foliolake.sources.scratch import Scratch
from foliolake.sources.tables import read_table

_SWEEP_BUCKET_DURATION = timedelta(minutes=1)


def run_volumes(raw: DataFrame) -> DataFrame:
    """Count, per bucket and day, the rows its refinement writes and the lookback rows and days it reads."""
    lookback_window = _bucket_lookback_window()
    return _daily_landing_stats(raw).select(
        "bucket",
        col(DAY_COLUMN).alias("process_date"),
        col("n_rows").alias("output_rows"),
        F.sum("n_rows").over(lookback_window).alias("lookback_rows"),
        count("*").over(lookback_window).cast("int").alias("lookback_days"),
    )


def stale_days(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return days that were never refined, or whose lookback received a file after the last successful run started."""
    inputs = _daily_landing_stats(raw).select(
        *SNAPSHOT_KEY,
        F.max("last_landed_at")
        .over(_bucket_lookback_window())
        .alias("newest_input_at"),
    )
    successes = (
        _successful_runs(runs)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("started_at").alias("last_success_at"))
    )
    last_success = col("last_success_at")
    reason = when(last_success.isNull(), "never_refined").when(
        last_success < col("newest_input_at"), "late_input"
    )
    return (
        inputs.join(successes, SNAPSHOT_KEY, "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )


def serving_latency(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize, per bucket, the seconds from a day's first file landing until a subsequent run first succeeds.

    Percentiles are exact. A bucket has only one latency per day, so they need little memory.
    """
    landings = _daily_landing_stats(raw).select(*SNAPSHOT_KEY, "first_landed_at")
    served_days = (
        skew_join(_successful_runs(runs), landings, SNAPSHOT_KEY)
        .filter(col("started_at") >= col("first_landed_at"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min("ended_at").alias("served_at"))
    )
    latency = seconds_between(col("first_landed_at"), col("served_at"))
    daily_latencies = landings.join(served_days, SNAPSHOT_KEY, "left").withColumn(
        "latency", latency
    )
    percentiles = percentile("latency", [0.5, 0.95])
    return daily_latencies.groupBy("bucket").agg(
        count("*").alias("n_days"),
        count("latency").alias("n_served"),
        percentiles[0].alias("median_seconds"),
        percentiles[1].alias("p95_seconds"),
        F.max("latency").alias("max_seconds"),
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return finished runs that overlap others in their bucket, with total and same-date overlap counts.

    Uses a sweep line to avoid a self-join. A run's overlap count is the number of runs started before it ends,
    minus those ended by the time it starts, minus one for itself. Both terms are running totals per bucket.
    """
    finished_runs = runs.filter(col("ended_at") > col("started_at"))
    # Each run is counted in two scopes: its whole bucket (null scope) and its job date.
    endpoints = array(
        struct(col("started_at").alias("at"), lit(True).alias("is_start")),
        struct(col("ended_at").alias("at"), lit(False).alias("is_start")),
    )
    events = finished_runs.withColumn(
        "scope", explode(array(lit(None), "job_date"))
    ).select("run_id", "bucket", "job_date", "scope", inline(endpoints))
    partition_columns = ["bucket", "scope"]
    is_start = col("is_start")
    event_counts = events.groupBy(*partition_columns, "at").agg(
        count_if(is_start).alias("starts"), count_if(~is_start).alias("ends")
    )
    cumulative_counts = with_running_totals(
        event_counts,
        partition_columns,
        "at",
        time_bucket(col("at"), _SWEEP_BUCKET_DURATION),
        {"started": col("starts"), "ended": col("ends")},
    )
    overlap_term = when(is_start, -col("ended")).otherwise(
        col("started") - col("starts") - 1
    )
    return (
        skew_join(events, cumulative_counts, [*partition_columns, "at"])
        .groupBy("run_id", "bucket", "job_date")
        .agg(
            F.sum(when(col("scope").isNull(), overlap_term)).alias("n_overlapping"),
            F.sum(when(col("scope").isNotNull(), overlap_term)).alias("n_same_date"),
        )
        .filter(col("n_overlapping") > 0)
    )


def daily_peak_concurrency(runs: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute each day's active run count, peak concurrency and first peak time across all buckets.

    A run with no end time is active up to and including ``as_of``, which defaults to the latest timestamp in
    the log. Runs are split at midnight so that each day can be processed independently.
    """
    if as_of is None:
        as_of = runs.agg(F.max(greatest("started_at", "ended_at"))).first()[0]
    default_end = lit(as_of and str(as_of)).cast("timestamp_ntz") + timedelta(
        microseconds=1
    )
    runs = runs.withColumn("ended_at", coalesce("ended_at", default_end))
    start = col("started_at")
    end = col("ended_at")
    day = col("run_day")
    clipped_start = greatest(start, day.cast("timestamp_ntz"))
    endpoints = array(
        struct(clipped_start.alias("at"), lit(1).alias("step")),
        struct(end.alias("at"), lit(-1).alias("step")),
    )
    concurrency_deltas = (
        runs.filter(end > start)
        .withColumn("run_day", explode(sequence(start.cast("date"), end.cast("date"))))
        .filter(clipped_start < end)
        .select(day, inline(endpoints))
        .filter(col("at").cast("date") == day)
        .groupBy(day, "at")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("starts"))
    )
    sweep_bucket = time_bucket(col("at"), _SWEEP_BUCKET_DURATION)
    return (
        with_running_totals(
            concurrency_deltas,
            ["run_day"],
            "at",
            sweep_bucket,
            {"in_progress": col("step")},
        )
        .groupBy(day)
        .agg(
            F.sum("starts").alias("n_runs"),
            F.max("in_progress").alias("peak_runs"),
            F.min(struct(-col("in_progress"), "at"))["at"].alias("peak_at"),
        )
    )


def failure_causes(runs: DataFrame) -> DataFrame:
    """Summarize failed runs, time lost and recoveries by week, state and first line of the error.

    A failure counts as recovered (``n_made_good``) if a run for the same bucket and date started later and succeeded.
    """
    request_key = ["bucket", "job_date"]
    start = col("started_at")
    successes = (
        runs.filter(col("state") == SUCCEEDED)
        .groupBy(*request_key)
        .agg(F.max(start).alias("last_success_at"))
    )
    failures = runs.filter(~col("state").isin(SUCCEEDED, RUNNING)).select(
        *request_key,
        start,
        "state",
        substring_index("error_text", "\n", 1).alias("cause"),
        greatest(seconds_between(start, col("ended_at")), lit(0.0)).alias("seconds"),
    )
    return (
        skew_join(failures, successes, request_key, "left")
        .groupBy(week_start(start.cast("date")).alias("week_start"), "state", "cause")
        .agg(
            count("*").alias("n_runs"),
            count_distinct("bucket").alias("n_indexes"),
            F.sum("seconds").alias("lost_seconds"),
            count_if(col("last_success_at") > start).alias("n_made_good"),
        )
    )


def retry_chains(runs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each run's first attempt, attempt number, retry chain size and whether the chain ever succeeded.

    A retry counts only if its parent run exists and started earlier, which also rules out cycles.
    """
    parents = runs.select(
        col("run_id").alias("retry_of"), col("started_at").alias("parent_started_at")
    )
    edges = (
        skew_join(runs.filter(col("retry_of").isNotNull()), parents, ["retry_of"])
        .filter(col("parent_started_at") < col("started_at"))
        .select(col("run_id").alias("node"), col("retry_of").alias("parent"))
    )
    attempts = runs.join(
        find_roots(edges, scratch).withColumnRenamed("node", "run_id"), "run_id", "left"
    ).select(
        "run_id",
        coalesce("root", "run_id").alias("first_run_id"),
        coalesce(col("depth") + 1, lit(1)).alias("attempt"),
        "state",
    )
    chains = attempts.groupBy("first_run_id").agg(
        count("*").alias("chain_runs"),
        bool_or(col("state") == SUCCEEDED).alias("chain_succeeded"),
    )
    return skew_join(attempts.drop("state"), chains, ["first_run_id"])


def _daily_landing_stats(raw: DataFrame) -> DataFrame:
    """Return the row count and the first and last landing times per bucket and valid day."""
    return filter_valid_dates(
        raw.groupBy("bucket", "dt").agg(
            count("*").alias("n_rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def _successful_runs(runs: DataFrame) -> DataFrame:
    succeeded = runs.filter(col("state") == SUCCEEDED)
    return succeeded.select(
        "bucket", parse_day(col("job_date")).alias(DAY_COLUMN), "started_at", "ended_at"
    )


def _bucket_lookback_window() -> WindowSpec:
    return (
        Window.partitionBy("bucket")
        .orderBy(unix_date(DAY_COLUMN))
        .rangeBetween(1 - LOOKBACK_DAYS, 0)
    )


@query
def refine_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the output and lookback row counts of each day's refinement."""
    return run_volumes(read_table(spark, data_dir, "raw_snapshots"))


@query
def stale_refined_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose refined rows are missing or older than a file in their lookback window."""
    return stale_days(
        read_table(spark, data_dir, "raw_snapshots"),
        read_table(spark, data_dir, "refine_runs"),
    )


@query
def refine_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per index, how long a landed snapshot takes to become queryable."""
    return serving_latency(
        read_table(spark, data_dir, "raw_snapshots"),
        read_table(spark, data_dir, "refine_runs"),
    )


@query
def overlapping_refine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that wrote to the same index's table concurrently and may have overwritten each other."""
    return overlapping_runs(read_table(spark, data_dir, "refine_runs"))


@query
def peak_run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak number of concurrent runs, for sizing the job service's concurrency limit."""
    return daily_peak_concurrency(read_table(spark, data_dir, "refine_runs"))


@query
def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly failure causes, time lost, and how many failures were followed by a successful rerun."""
    return failure_causes(read_table(spark, data_dir, "refine_runs"))


@query
def run_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run back to its first attempt and report whether its retry chain ever succeeded."""
    return retry_chains(read_table(spark, data_dir, "refine_runs"), Scratch(spark))
