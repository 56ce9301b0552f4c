"""Tests for atomic commits, size-based file splitting and rewriting only the files a correction affects."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, regexp_extract, when

from foliolake.plans.refine import backfill, publish_latest_only
from foliolake.sources import commits
from foliolake.sources.folders import Folder
from foliolake.sources.lake import Lake
from tests.builders import (
    TINY_FILE_BYTES,
    buckets_by_file,
    list_data_files,
    frame,
    june,
    load,
    local_path,
    raw,
    collect_sorted,
)


def make_snapshot_rows(n_buckets, name_length=16):
    """Build ten holding rows for each of `n_buckets` indexes."""
    return [
        raw(12, f"T{n % 10}", bucket=f"index-{n // 10:03}", name="N" * name_length)
        for n in range(10 * n_buckets)
    ]


def test_file_count_scales_with_data_size(new_lake):
    def count_written_files(rows):
        return len(list_data_files(load(new_lake(file_bytes=40_000), rows).raw.path))

    # Each row is 128 bytes, or 1,712 bytes with the long name.
    assert count_written_files(make_snapshot_rows(10)) == 1
    assert count_written_files(make_snapshot_rows(300)) == 10
    assert count_written_files(make_snapshot_rows(10, name_length=1600)) == 5


def test_manifest_matches_current_data_files(new_lake):
    lake = load(new_lake(file_bytes=3200), make_snapshot_rows(60))
    bucket_ranges = sorted(
        (buckets[0], buckets[-1]) for buckets in buckets_by_file(lake.raw.path).values()
    )
    assert len(bucket_ranges) >= 6 and all(
        left[1] <= right[0] for left, right in zip(bucket_ranges, bucket_ranges[1:])
    )

    load(lake, [raw(12, "NEW", bucket="index-007"), raw(13, "NEW", bucket="index-007")])
    assert collect_sorted(lake.raw.manifest().drop("partition")) == sorted(
        (
            file,
            buckets[0],
            buckets[-1],
            len(buckets),
            (local_path(lake.raw.path) / file).stat().st_size,
        )
        for file, buckets in buckets_by_file(lake.raw.path).items()
    )


def test_corrections_rewrite_only_affected_files(new_lake):
    skewed_rows = [raw(12, f"T{n}", bucket="index-030") for n in range(300)]
    lake = load(new_lake(file_bytes=3200), make_snapshot_rows(60) + skewed_rows)
    # The first correction writes a file whose min/max range covers the other indexes but contains none of their rows.
    for corrected_buckets in ({"index-001", "index-058"}, {"index-020"}, {"index-030"}):
        before = buckets_by_file(lake.raw.path)
        load(
            Lake(lake.spark, lake.root),
            [raw(12, "NEW", bucket=bucket) for bucket in corrected_buckets],
        )
        affected_files = {
            file for file, buckets in before.items() if corrected_buckets & set(buckets)
        }
        assert before.keys() - list_data_files(lake.raw.path) == affected_files
    assert len(affected_files) >= 3
    assert pq.read_table(local_path(lake.raw.path)).num_rows == 56 * 10 + 4


def test_incremental_loads_do_not_accumulate_small_files(lake):
    for i in range(6):
        load(lake, [raw(12, "A", bucket=f"index-{i}")])
        assert len(list_data_files(lake.raw.path)) <= 4
    assert lake.raw.read().count() == 6


def test_duplicate_rows_are_distributed_across_tasks_and_files(spark, new_lake):
    lake = new_lake(file_bytes=5_000_000)
    [row] = frame(spark, "raw_snapshots", [raw(12, "HOT")]).drop("landed_at").collect()
    duplicates_df = spark.range(0, 400_000, numPartitions=8).select(
        *[lit(row[name]).alias(name) for name in row.asDict()]
    )
    assert (
        lake.raw.append(
            duplicates_df.withColumn("landed_at", lit(None).cast("timestamp_ntz"))
        )
        == 400_000
    )
    # File names start with "part-", followed by the number of the task that wrote the file.
    rows_per_task_df = (
        lake.raw.manifest()
        .groupBy(regexp_extract("file", r"part-(\d+)", 1))
        .sum("n_rows")
    )
    assert max(n_rows for _, n_rows in rows_per_task_df.collect()) < 200_000


@pytest.mark.parametrize("by_ticker", [False, True])
def test_failed_write_task_leaves_table_unchanged(
    spark, new_lake, monkeypatch, by_ticker
):
    lake = load(
        new_lake(by_ticker=by_ticker),
        [raw(day, ticker) for day in (11, 12) for ticker in "AB"],
    )
    backfill(lake.history, lake)
    rows = collect_sorted(lake.refined.read())
    files = list_data_files(lake.refined.path)
    failing_col = when(col("ticker") == "B", raise_error(lit("disk full"))).otherwise(
        col("nome_empresa")
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            lake.refined,
            "_ordered",
            lambda shuffled_df: shuffled_df.withColumn("nome_empresa", failing_col),
        )
        publish_latest_only(lake.history, lake)
    assert (
        collect_sorted(spark.table(lake.refined.name)) == rows
        and list_data_files(lake.refined.path) == files
    )
    assert lake.refined.log.folder.find("staged-*") == []

    publish_latest_only(lake.history, lake)
    assert collect_sorted(spark.table(lake.refined.name)) == rows[2:]
    assert (
        list_data_files((lake.refined.log.entry(2) / commits.REPLACED_FILES_DIR).uri)
        == files
    )


@pytest.mark.parametrize("n_renames", range(4))
def test_writer_crash_between_renames_causes_no_data_loss(
    spark, new_lake, monkeypatch, n_renames
):
    lake = new_lake(by_ticker=True)
    backfill(load(lake, [raw(11, "A"), raw(12, "B")]).history, lake)
    original_rename = Folder.rename
    allowed_renames = iter(range(n_renames))

    def rename_or_fail(folder, target):
        if next(allowed_renames, None) is None:
            raise OSError("the writer died")
        original_rename(folder, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the writer died"
    ):
        patch.setattr(Folder, "rename", rename_or_fail)
        lake.refined.overwrite(lake.refined.read([june(12)]))
    is_commit_logged = n_renames > 0
    if is_commit_logged:
        monkeypatch.setattr(commits, "_READER_PATIENCE_SECONDS", 0)
        with pytest.raises(commits.IncompleteCommitError):
            lake.refined.read()
    assert lake.recover() == ["refined"] * is_commit_logged
    expected = [("B",)] if is_commit_logged else [("A",), ("B",)]
    assert (
        collect_sorted(spark.table(lake.refined.name), "ticker")
        == collect_sorted(lake.refined.read(), "ticker")
        == expected
    )


def test_next_write_recovers_incomplete_commit_first(new_lake, monkeypatch):
    lake = load(
        new_lake(file_bytes=TINY_FILE_BYTES),
        [raw(12, "OLD"), raw(12, "KEPT", bucket="beta")],
    )
    original_rename = Folder.rename

    def fail_on_rename_into_table(folder, target):
        if target.uri.startswith(lake.raw.path):
            raise OSError("the writer died")
        original_rename(folder, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the writer died"
    ):
        patch.setattr(Folder, "rename", fail_on_rename_into_table)
        load(lake, [raw(12, "NEW")])
    assert collect_sorted(load(lake, [raw(13, "NEXT")]).raw.read(), "codigo") == [
        ("KEPT",),
        ("NEW",),
        ("NEXT",),
    ]
    assert collect_sorted(lake.raw.change_log(after=1)) == [
        (2, "alpha", "2024-06-12"),
        (3, "alpha", "2024-06-13"),
    ]


def test_rejects_table_with_different_partition_layout(spark, lake):
    frame(spark, "raw_snapshots", [raw(12, "A")]).write.partitionBy(
        "dt", "tipo"
    ).parquet(lake.raw.path)
    with pytest.raises(ValueError, match="folders by dt, tipo"):
        load(lake, [raw(12, "B", bucket="beta")])
