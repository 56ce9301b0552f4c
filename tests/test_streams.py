"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest

from foliolake.functions.numbers import NumberFormat
from foliolake.operators.refining import RefineConfig
from foliolake.sources.snapshots import FilteredSnapshotSource
from foliolake.sources.tables import read_table, stream_table
from foliolake.streaming import arrivals, layers, metrics, notices
from tests.builders import (
    list_data_files,
    frame,
    june,
    load,
    local_path,
    make_notification,
    raw,
    get_rewritten_partitions,
    collect_sorted,
    write_table,
)

# Query name -> (source tables, function that starts the stream, function that reads its output).
STREAM_CASES = {
    "stream_file_arrivals": (
        ["raw_snapshots"],
        arrivals.register_arrivals,
        lambda lake: arrivals.file_register(lake).read(),
    ),
    "stream_arrival_run_match": (
        ["lake_objects", "refine_runs"],
        arrivals.match_arrivals_to_runs,
        lambda lake: arrivals.run_matches(lake).read(),
    ),
    "stream_run_requests": (
        ["object_notifications"],
        notices.deduplicate_requests,
        lambda lake: notices.file_requests(lake).read(),
    ),
    "stream_request_bursts": (
        ["object_notifications"],
        notices.fold_bursts,
        lambda lake: notices.request_bursts(lake).read(),
    ),
    "stream_arrival_windows": (
        ["object_notifications"],
        notices.monitor_traffic,
        lambda lake: notices.traffic_windows(lake).read(),
    ),
    "stream_latest_ticker_metrics": (
        ["raw_snapshots"],
        metrics.track_latest_metrics,
        lambda lake: metrics.latest_metrics(lake).read(),
    ),
    "stream_ingest_pages": (
        ["portfolio_pages"],
        layers.ingest_as_pages_land,
        layers.stored_snapshots,
    ),
    "stream_late_snapshots": (
        ["snapshot_redeliveries"],
        layers.apply_late_snapshots,
        lambda lake: lake.refined.read(),
    ),
    "stream_refine_on_arrival": (
        ["raw_snapshots"],
        None,
        lambda lake: lake.refined.read(),
    ),
}


def await_and_count_batches(query):
    """Wait for the query to terminate and return the number of non-empty micro-batches."""
    query.awaitTermination()
    return sum(progress.numInputRows > 0 for progress in query.recentProgress)


def delete_last_checkpoint_commit(lake):
    """Delete the latest checkpoint commit to simulate a failure just after the last batch wrote its output."""
    [commits_dir] = local_path(lake.stream_checkpoint("")).glob("*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def test_late_snapshots_quarantine_latest_delivery_with_invalid_date(
    spark, lake, tmp_path
):
    def ingest(*rows):
        write_table(tmp_path, "snapshot_redeliveries", rows)
        await_and_count_batches(
            layers.apply_late_snapshots(
                stream_table(spark, str(tmp_path), "snapshot_redeliveries"), lake
            )
        )
        return collect_sorted(lake.raw.undated.read(), "dt", "codigo")

    assert ingest(raw(12, "GOOD"), raw("oops", "A", landed="2024-07-02")) == [
        ("oops", "A")
    ]
    remaining_and_stale_rows = raw("oops", "B", landed="2024-07-02"), raw(
        "oops", "OLD", landed="2024-07-01"
    )
    assert ingest(*remaining_and_stale_rows) == [("oops", "A"), ("oops", "B")]
    assert collect_sorted(lake.refined.read(), "ticker") == [("GOOD",)]


def test_refine_on_arrival_processes_raw_layer_changes_incrementally(spark, lake):
    load(lake, [raw(day, "A", "1") for day in (3, 4, 10, 11)])
    await_and_count_batches(layers.refine_on_arrival(lake.raw, lake))
    files_before = list_data_files(lake.refined.path)
    await_and_count_batches(
        layers.refine_on_arrival(load(lake, [raw(4, "A", "3")]).raw, lake)
    )
    assert get_rewritten_partitions(
        files_before, list_data_files(lake.refined.path)
    ) == ["2024-06-04", "2024-06-10"]
    assert collect_sorted(
        spark.table(lake.refined.name), "data_pregao", "media_movel_part_7d"
    ) == [(june(day), mean) for day, mean in {3: 1, 4: 2, 10: 2, 11: 1}.items()]


def test_raw_layer_streams_do_not_double_count_rewritten_rows(lake):
    def load_and_run_streams(*rows):
        load(lake, rows)
        await_and_count_batches(arrivals.watch_arrivals(lake.raw, lake))
        await_and_count_batches(metrics.watch_latest_metrics(lake.raw, lake))
        files = collect_sorted(
            arrivals.file_register(lake).read(),
            "bucket",
            "data_pregao",
            "file_name",
            "n_rows",
        )
        columns = ["bucket", "ticker", "data_pregao", "n_values", "media_movel_part_7d"]
        return files, collect_sorted(metrics.latest_metrics(lake).read(), *columns)

    load_and_run_streams(
        raw(2, "B", "7"),
        raw(11, "A", "1"),
        raw(12, "A", "2"),
        raw(12, "B"),
        raw(12, "C"),
    )
    files, latest_metrics = load_and_run_streams(
        raw(12, "A", "9", bucket="beta"), raw(12, "A", "5", file="b.parquet")
    )
    assert files == [
        ("alpha", june(2), "a.parquet", 1),
        ("alpha", june(11), "a.parquet", 1),
        ("alpha", june(12), "b.parquet", 1),
        ("beta", june(12), "a.parquet", 1),
    ]
    assert latest_metrics == [
        ("alpha", "A", june(12), 2, 3.0),
        ("alpha", "B", june(2), 1, 7.0),
        ("beta", "A", june(12), 1, 9.0),
    ]
    files, latest_metrics = load_and_run_streams(raw(12, "A", "8", bucket="beta"))
    assert {n_rows for *_, n_rows in files} == {1} and [
        mean for *_, mean in latest_metrics
    ] == [3.0, 7.0, 8.0]


def test_micro_batch_uses_lake_config_and_rewrites_only_affected_file(
    spark, new_lake, tmp_path
):
    lake = new_lake(
        rules=RefineConfig(NumberFormat.PLAIN, lookback_days=2), file_bytes=150
    )

    def ingest(rows):
        write_table(tmp_path, "raw_snapshots", rows)
        await_and_count_batches(
            metrics.track_latest_metrics(
                stream_table(spark, str(tmp_path), "raw_snapshots"), lake
            )
        )
        return list_data_files(metrics.latest_metrics(lake).path)

    files_before = ingest(
        [
            raw(day, "A", "2.5", bucket=f"index-{n}")
            for n in range(12)
            for day in (10, 11)
        ]
    )
    assert (
        len(files_before) > 4
        and len(files_before - ingest([raw(12, "A", "3.5", bucket="index-3")])) == 1
    )
    latest_df = metrics.latest_metrics(lake).read().filter("bucket = 'index-3'")
    assert collect_sorted(latest_df, "n_values", "media_movel_part_7d") == [(2, 3.0)]


def test_streams_for_different_indexes_use_separate_checkpoints(spark, lake):
    load(lake, [raw(12, "A"), raw(12, "B", bucket="beta")])
    for bucket in ("alpha", "beta"):
        assert (
            await_and_count_batches(
                layers.refine_on_arrival(
                    FilteredSnapshotSource(lake.raw, [bucket]), lake
                )
            )
            == 1
        )
    assert collect_sorted(lake.refined.read(), "bucket", "ticker") == [
        ("alpha", "A"),
        ("beta", "B"),
    ]


def test_malformed_payload_is_routed_to_dead_letter_table(spark, lake, tmp_path):
    write_table(
        tmp_path, "object_notifications", [make_notification(1, '{"Records": [')]
    )
    write_table(
        tmp_path,
        "object_notifications",
        [make_notification(2, ["raw/dt=2024-06-12/a.parquet"])],
    )
    notifications_df = stream_table(
        spark, str(tmp_path), "object_notifications", files_per_batch=1
    )
    assert (
        await_and_count_batches(notices.deduplicate_requests(notifications_df, lake))
        == 2
    )
    assert collect_sorted(
        notices.dead_letter_table(lake).read(), "delivery_id", "verdict"
    ) == [(1, "no_records")]
    assert collect_sorted(
        notices.file_requests(lake).read(), "job_date", "n_notices"
    ) == [("2024-06-12", 1)]


def test_stream_with_trigger_interval_keeps_running(spark, lake, tmp_path):
    write_table(tmp_path, "raw_snapshots", [raw(12, "A")])
    query = arrivals.register_arrivals(
        stream_table(spark, str(tmp_path), "raw_snapshots"), lake, "200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_table(tmp_path, "raw_snapshots", [raw(12, "B")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(
        arrivals.file_register(lake).read(), "n_rows", "days_late"
    ) == [(2, 18)]


def test_inbox_keeps_latest_delivery_per_snapshot_and_is_idempotent(spark, lake):
    inbox = layers.redelivery_inbox(lake)

    def add_batch(batch_id, *rows):
        return [
            ticker
            for ticker, in collect_sorted(
                inbox.add(frame(spark, "raw_snapshots", rows), batch_id), "codigo"
            )
        ]

    def make_delivery(day_of_july, *tickers):
        return [raw(12, ticker, landed=f"2024-07-0{day_of_july}") for ticker in tickers]

    assert add_batch(0, raw(11, "OTHER"), *make_delivery(1, "A", "A")) == [
        "A",
        "A",
        "OTHER",
    ]
    for number in (2, 3):
        assert add_batch(number, *make_delivery(number, "B", "B")) == ["B", "B"]
        assert (
            inbox.table.read().count() == 3
            and len(list_data_files(inbox.table.path)) == 2
        )
    for _ in range(2):
        assert add_batch(4, *make_delivery(3, "REST")) == ["B", "B", "REST"]
    files_before = list_data_files(inbox.table.path)
    assert add_batch(5, *make_delivery(2, "OUTDATED")) == add_batch(6) == []
    assert list_data_files(inbox.table.path) == files_before
