"""Tests that shuffles are minimized for each index's size and that task sizes are bounded."""

import re

import pytest
from pyspark.sql.functions import col, when

from foliolake.analytics.risk import ewma_weight_volatility
from foliolake.audits.restatements import count_unmatched_rows
from foliolake.operators import index_sizes
from foliolake.operators.index_sizes import IndexSizes
from foliolake.operators.refining import (
    get_lookback_snapshots,
    refine_range,
    refine_snapshots,
)
from foliolake.plans.raw_upkeep import compact
from foliolake.plans.refine import backfill, publish_snapshots
from foliolake.plans.versions import build_metric_versions, metric_versions
from foliolake.registry import get_all_queries
from foliolake.session import scoped_settings, get_write_settings
from foliolake.sources import file_cuts
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.tables import SnapshotExport, read_table
from foliolake.steps.refining import refine_dates
from foliolake.streaming.layers import refine_on_arrival
from tests.builders import (
    at,
    list_data_files,
    frame,
    june,
    load,
    raw,
    collect_sorted,
    write_table,
)
from tests.comparing import assert_same_table, run_reference_query

SNAPSHOTS_SCHEMA = "bucket STRING, data_pregao DATE"


def get_shuffle_keys(df, column) -> list[str]:
    """Return the hash partitioning keys of each shuffle downstream of a scan of ``column``."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    keys = []
    depths = [re.search(r"\w", line).start() for line in lines]
    for i, line in enumerate(lines):
        if shuffle := re.search(r"Exchange hashpartitioning\((.*), \d+\)", line):
            end = next(
                (j for j in range(i + 1, len(lines)) if depths[j] <= depths[i]), None
            )
            if any("Scan" in node and column in node for node in lines[i:end]):
                keys.append(re.sub(r"#\d+", "", shuffle[1]))
    return keys


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    dfs_by_table = {}
    original_write = ParquetTable._write

    def spy_write(table, df, *args):
        dfs_by_table[table.folder.name] = df
        return original_write(table, df, *args)

    monkeypatch.setattr(ParquetTable, "_write", spy_write)
    return dfs_by_table


@pytest.fixture
def alpha_is_large(spark, odd_data, monkeypatch):
    raw_df = read_table(spark, odd_data, "raw_snapshots")
    monkeypatch.setattr(
        index_sizes, "ROWS_PER_TASK", raw_df.filter("bucket = 'alpha'").count() * 3 // 4
    )
    assert "alpha" in IndexSizes.of(raw_df).large
    assert len(IndexSizes.of(raw_df).large) < raw_df.select("bucket").distinct().count()


def test_publish_snapshots_shuffles_once_for_small_indexes(spark, lake, written):
    load(lake, [raw(11, "A", "1"), raw(12, "A", "2"), raw(12, "A", bucket="beta")])
    publish_snapshots(
        lake.raw, lake, frame(spark, SNAPSHOTS_SCHEMA, [("alpha", june(12))])
    )
    assert get_shuffle_keys(written["refined"], "codigo") == ["bucket"]
    assert collect_sorted(lake.refined.read(), "bucket", "media_movel_part_7d") == [
        ("alpha", 1.5)
    ]


def test_refined_metrics_are_independent_of_index_sizes(spark, odd_data):
    raw_df = read_table(spark, odd_data, "raw_snapshots")
    sizes = IndexSizes(("beta",), 3)
    assert_same_table(refine_range(raw_df, sizes=sizes), refine_range(raw_df))
    lookback_df = get_lookback_snapshots(
        frame(
            spark,
            SNAPSHOTS_SCHEMA,
            [("alpha", june(12)), ("beta", june(12)), (None, june(12))],
        )
    )
    assert_same_table(
        refine_snapshots(raw_df, lookback_df, sizes=sizes),
        refine_snapshots(raw_df, lookback_df),
    )


def test_metric_versions_shuffle_once_and_ignore_weights_swapped_within_window(
    spark, lake, written
):
    landed_at = "2024-06-12T18:00"
    redelivered_at = "2024-07-01T18:00"
    rows = [
        raw(day, "A", weight, landed=landed_at)
        for day, weight in {10: "1", 11: "2", 12: "6"}.items()
    ]
    swapped_rows = [
        raw(10, "A", "2", landed=redelivered_at),
        raw(11, "A", "1", landed=redelivered_at),
    ]
    build_metric_versions(
        frame(spark, "raw_snapshots", rows),
        frame(spark, "raw_snapshots", swapped_rows),
        lake,
    )
    assert get_shuffle_keys(written["metric_versions"], "percentual_part") == ["bucket"]
    assert collect_sorted(
        metric_versions(lake).read(), "data_pregao", "known_from", "media_movel_part_7d"
    ) == [
        (june(10), at(landed_at), 1.0),
        (june(10), at(redelivered_at), 2.0),
        (june(11), at(landed_at), 1.5),
        (june(12), at(landed_at), 3.0),
    ]


def test_reconciliation_shares_one_shuffle_across_both_inputs(
    spark, scratch, monkeypatch
):
    expected_df = scratch.table(
        refine_range(
            frame(spark, "raw_snapshots", [raw(12, "A"), raw(12, "A"), raw(12, "B")])
        )
    )
    perturbed_avg = col("media_movel_part_7d") + when(
        col("ticker") == "A", 1e-7
    ).otherwise(1e-5)
    published_df = expected_df.withColumn("media_movel_part_7d", perturbed_avg)
    unmatched_counts_df = count_unmatched_rows(published_df, expected_df)
    assert get_shuffle_keys(unmatched_counts_df, "ticker") == ["bucket"]
    assert collect_sorted(unmatched_counts_df) == [("alpha", june(12), 3, 3, 1, 1)]
    monkeypatch.setattr(index_sizes, "ROWS_PER_TASK", 1)
    assert collect_sorted(
        count_unmatched_rows(published_df, expected_df)
    ) == collect_sorted(unmatched_counts_df)


def test_correction_sizes_retained_rows_by_snapshot(lake, monkeypatch):
    load(
        lake,
        [
            raw(12, ticker, bucket=bucket)
            for ticker in "ABC"
            for bucket in ("alpha", "beta")
        ],
    )
    counts, original_method = [], lake.raw._dealt
    monkeypatch.setattr(
        lake.raw,
        "_dealt",
        lambda df, parts: counts.append(parts[1].count()) or original_method(df, parts),
    )
    assert load(lake, [raw(12, "NEW")]).raw.read().count() == 4
    assert counts == [1]


def test_streaming_refine_shuffles_once_for_small_indexes(
    spark, lake, tmp_path, monkeypatch
):
    shuffle_keys = []
    original_write = ParquetTable._write

    def spy_write(table, df, *args):
        shuffle_keys.append(get_shuffle_keys(df, "codigo"))
        return original_write(table, df, *args)

    monkeypatch.setattr(ParquetTable, "_write", spy_write)
    write_table(tmp_path, "raw_snapshots", [raw(11, "A"), raw(12, "A")])
    refine_on_arrival(SnapshotExport(spark, str(tmp_path)), lake).awaitTermination()
    assert shuffle_keys == [["bucket"]]


def test_write_caps_max_partition_bytes_and_preserves_lower_setting(
    spark, lake, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    observed_values = []
    original_parquet = type(spark.range(0).write).parquet

    def spy_write(writer, *args):
        observed_values.append(spark.conf.get(conf_key))
        return original_parquet(writer, *args)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", spy_write)
    lake.table("rows", "id BIGINT").append(lake.scratch.table(spark.range(3)))
    assert observed_values == [str(8 << 20)] * 2
    with scoped_settings(spark, {conf_key: "20KB"}):
        assert get_write_settings(spark)[conf_key] == str(20 << 10)


def test_compaction_shuffles_once_for_small_indexes(spark, lake, tmp_path, written):
    rows = [
        raw(12, "OLD", landed="2024-06-12T10:00"),
        raw(12, "A", file="c.parquet"),
        raw(12, "A", file="b.parquet"),
    ]
    write_table(tmp_path, "raw_snapshots", rows)
    compact(read_table(spark, str(tmp_path), "raw_snapshots"), lake)
    assert get_shuffle_keys(written["raw"], "codigo") == ["bucket"]
    assert collect_sorted(lake.raw.read(), "codigo", "file_name") == [
        ("A", "b.parquet")
    ]


def test_refine_dates_shuffles_once_for_small_indexes(spark, odd_data):
    assert get_shuffle_keys(refine_dates(spark, odd_data), "codigo") == ["bucket"]


def test_backfill_shuffles_once_for_small_indexes(lake, written):
    backfill(
        load(lake, [raw(11, "A", "1"), raw(12, "A", "2")]).raw, lake, first=june(12)
    )
    assert get_shuffle_keys(written["refined"], "codigo") == ["bucket"]
    assert collect_sorted(lake.refined.read(), "media_movel_part_7d") == [(1.5,)]


def test_files_per_task_are_limited_by_task_bytes(spark, lake, monkeypatch):
    n_days = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(file_cuts, "TASK_BYTES", 1)
    load(
        lake,
        [raw(june(1).replace(year=1900 + offset), "A") for offset in range(n_days)],
    )
    # The number after "part-" in a file name identifies the task that wrote it.
    assert (
        len(
            {
                re.search(r"part-(\d+)", file)[1]
                for file in list_data_files(lake.raw.path)
            }
        )
        == n_days
    )


def test_ewma_shuffles_once_for_small_indexes(spark, odd_data):
    assert get_shuffle_keys(ewma_weight_volatility(spark, odd_data), "codigo") == [
        "bucket"
    ]


@pytest.mark.parametrize(
    "name", ["point_in_time_metrics", "compact_raw_layer", "ewma_weight_volatility"]
)
def test_query_matches_reference_with_skewed_index_sizes(
    spark, odd_data, alpha_is_large, name
):
    assert_same_table(
        get_all_queries()[name](spark, odd_data), run_reference_query(name, odd_data)
    )
