"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, xxhash64

from foliolake.operators.joins import skew_join
from foliolake.operators.refining import refine_range
from foliolake.registry import get_all_queries
from foliolake.session import scoped_settings
from foliolake.sources.tables import read_table
from tests.builders import june, load, raw

REPORT_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__.split(".")[1] in ("analytics", "audits")
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that plans match those for large tables."""
    with scoped_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        },
    ):
        yield


def test_single_day_refinement_prunes_partitions_and_columns(lake, without_broadcasts):
    plan = get_executed_plan(
        refine_range(
            load(lake, [raw(12, "A")]).raw.read([june(12)]), june(12), june(12)
        )
    )
    scans = re.findall(r"PartitionFilters: \[.*", plan)
    assert len(scans) == 3
    assert all(
        re.search(r">= 2024-06-06.*<= 2024-06-12", scan) and "file_name" not in scan
        for scan in scans
    )


def test_rows_are_aggregated_before_window(lake, without_broadcasts):
    plan = get_executed_plan(refine_range(load(lake, [raw(12, "A")]).raw.read()))
    assert plan.count("Window [") == 1
    assert "partial_count" in plan.split("Window [")[1].split("FileScan")[0]


def test_refine_range_is_lazy(spark, odd_data):
    raw_df = read_table(spark, odd_data, "raw_snapshots")
    job_ids_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    refine_range(raw_df)
    assert max(
        spark.sparkContext.statusTracker().getJobIdsForGroup(), default=0
    ) == max(job_ids_before, default=0)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, without_broadcasts
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000).alias("key")
    skewed_df = spark.range(0, 300_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    joined_df = skew_join(
        skewed_df, skewed_df.groupBy("key").agg(F.max("value").alias("top")), ["key"]
    )
    counts_df = joined_df.groupBy("key").agg(
        count_if(col("value") < col("top")).alias("n_below")
    )
    # Scale the AQE skew thresholds down to the test data size, without forcing the skew join optimization.
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with scoped_settings(spark, settings):
        assert sum(row.n_below for row in counts_df.collect()) == 300_000 - 1_000
    assert "skew=true" in get_executed_plan(counts_df)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_plans_avoid_unscalable_operators(
    spark, odd_data, without_broadcasts, name
):
    plan = get_executed_plan(REPORT_QUERIES[name](spark, odd_data))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange|SinglePartition|BatchEvalPython",
        plan,
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_constituents",
        "most_volatile_tickers",
        "top_weight_movers",
        "index_concentration",
        "capped_index_weights",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, odd_data, without_broadcasts, name
):
    plan = get_executed_plan(REPORT_QUERIES[name](spark, odd_data))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == len(re.findall(r"Window \[row_number", plan))
        > 0
    )


@pytest.mark.parametrize(
    "name", ["notification_routing_audit", "unnotified_raw_files", "page_field_drift"]
)
def test_json_is_parsed_once(spark, odd_data, name):
    assert (
        get_executed_plan(REPORT_QUERIES[name](spark, odd_data)).count("from_json") == 1
    )
