"""Tests for audits on small datasets with hand-computed expected results."""

from foliolake.audits import runs, snapshots, storage
from tests.builders import at, frame, june, raw, collect_sorted, run

MEGABYTE = 1024 * 1024


def stored(key, size=10, bucket="alpha"):
    return bucket, key, size, at("2024-06-12T18:00")


def make_timed_run(run_id, day, state, start, end=None, **options):
    """Build a run record for the given day of June, with start and end times on 20 June."""
    return run(
        run_id,
        str(june(day)),
        state,
        f"2024-06-20T{start}",
        end and f"2024-06-20T{end}",
        **options,
    )


def test_run_volumes_use_six_day_lookback(spark):
    raw_df = frame(
        spark,
        "raw_snapshots",
        [raw(5, "A"), raw(6, "A"), raw(6, "A"), raw(12, None), raw("oops", "A")],
    )
    assert collect_sorted(runs.run_volumes(raw_df).drop("bucket")) == [
        (june(5), 1, 1, 1),
        (june(6), 2, 3, 2),
        (june(12), 1, 3, 2),
    ]


def test_late_file_in_lookback_window_marks_day_stale(spark):
    arrival_times = {5: "12:00", 11: "09:00", 12: "10:00", 13: "09:00"}
    rows = [
        raw(day, "A", landed=f"2024-06-20T{time}")
        for day, time in arrival_times.items()
    ]
    run_log = [
        make_timed_run(
            day, day, "FAILED" if day == 13 else "SUCCEEDED", "10:00", "10:05"
        )
        for day in arrival_times
    ]
    stale_df = runs.stale_days(
        frame(spark, "raw_snapshots", rows), frame(spark, "refine_runs", run_log)
    )
    assert collect_sorted(stale_df, "data_pregao", "reason") == [
        (june(5), "late_input"),
        (june(11), "late_input"),
        (june(13), "never_refined"),
    ]


def test_serving_latency_ignores_runs_started_before_file_arrival(spark):
    rows = [raw(day, "A", landed="2024-06-20T10:00") for day in (11, 12, 13)]
    run_log = [
        make_timed_run(1, 11, "SUCCEEDED", "10:00", "10:01"),
        make_timed_run(2, 12, "SUCCEEDED", "09:59", "10:02"),
        make_timed_run(3, 12, "SUCCEEDED", "10:10", "10:11"),
        make_timed_run(4, 13, "FAILED", "10:00", "10:01"),
    ]
    latency_df = runs.serving_latency(
        frame(spark, "raw_snapshots", rows), frame(spark, "refine_runs", run_log)
    )
    # Latencies of 60 and 660 seconds.
    assert [
        round(metric, 6) for metric in collect_sorted(latency_df.drop("bucket"))[0]
    ] == [3, 2, 360, 630, 660]


def test_adjacent_runs_do_not_overlap(spark):
    run_log = [
        make_timed_run(1, 11, "SUCCEEDED", "10:00", "10:10"),
        make_timed_run(2, 11, "FAILED", "10:05", "10:20"),
        make_timed_run(3, 12, "SUCCEEDED", "10:10", "10:15"),
        make_timed_run(4, 11, "SUCCEEDED", "10:20", "10:30"),
        make_timed_run(5, 11, "RUNNING", "10:00"),
        make_timed_run(6, 11, "SUCCEEDED", "10:00", "10:30", bucket="beta"),
    ]
    overlaps_df = runs.overlapping_runs(frame(spark, "refine_runs", run_log))
    assert collect_sorted(overlaps_df, "run_id", "n_overlapping", "n_same_date") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 1, 0),
    ]


def test_failure_is_recovered_only_by_later_success(spark):
    run_log = [
        make_timed_run(1, 11, "FAILED", "10:00", "10:02", error="Disk full\nin task 1"),
        make_timed_run(2, 11, "SUCCEEDED", "11:00", "11:05"),
        make_timed_run(3, 11, "FAILED", "12:00", "12:01", error="Disk full\nin task 7"),
        make_timed_run(4, 11, "TIMEOUT", "09:00", "09:30", bucket="beta"),
    ]
    assert collect_sorted(
        runs.failure_causes(frame(spark, "refine_runs", run_log))
    ) == [
        (june(17), "FAILED", "Disk full", 2, 1, 180, 1),
        (june(17), "TIMEOUT", None, 1, 1, 1800, 0),
    ]


def test_retry_chain_starts_at_run_with_missing_or_later_parent(spark, scratch):
    run_log = [
        make_timed_run(1, 11, "FAILED", "10:00", retry_of=3),
        make_timed_run(2, 11, "FAILED", "11:00", retry_of=1),
        make_timed_run(3, 11, "SUCCEEDED", "12:00", retry_of=2),
        make_timed_run(4, 12, "FAILED", "10:00", retry_of=99),
    ]
    assert collect_sorted(
        runs.retry_chains(frame(spark, "refine_runs", run_log), scratch)
    ) == [
        (1, 1, 1, 3, True),
        (2, 1, 2, 3, True),
        (3, 1, 3, 3, True),
        (4, 4, 1, 1, False),
    ]


def test_number_is_ambiguous_when_formats_parse_it_differently(spark):
    values = [
        ("2,875", "4.380.195.841"),
        ("2.875", "12"),
        ("3", "1,5"),
        ("n/a", None),
        (None, None),
    ]
    raw_df = frame(spark, "raw_snapshots", [raw(12, "A", *pair) for pair in values])
    assert collect_sorted(snapshots.profile_number_formats(raw_df).drop("bucket")) == [
        ("participacao", 5, 1, 2, 3, 1, 1, 0),
        ("qtd_teorica", 5, 2, 1, 2, 1, 0, 1),
    ]


def test_duplicate_ticker_conflicts_only_when_weights_differ(spark):
    weights = [
        ("A", "20"),
        ("A", "20,0"),
        ("B", "25"),
        ("B", "30"),
        (None, "4,5"),
        (None, "n/a"),
    ]
    raw_df = frame(
        spark,
        "raw_snapshots",
        [*(raw(12, *pair) for pair in weights), raw(13, "A", "", "1,5")],
    )
    assert collect_sorted(snapshots.snapshot_quality(raw_df).drop("bucket")) == [
        (june(12), 6, 2, 2, 2, 1, 1, 0, 99.5, True),
        (june(13), 1, 1, 0, 0, 0, 1, 1, None, False),
    ]


def test_weekend_snapshot_does_not_end_session_gap(spark):
    calendar_df = frame(
        spark,
        "market_calendar",
        [(june(day), june(day).weekday() < 5) for day in range(1, 31)],
    )
    indexes_df = frame(
        spark,
        "index_buckets",
        [("alpha", "A", june(6), None), ("beta", "B", june(3), june(4))],
    )
    raw_df = frame(spark, "raw_snapshots", [raw(day, "A") for day in (6, 8, 11)])
    assert collect_sorted(
        snapshots.session_gaps(indexes_df, calendar_df, raw_df, june(12)).drop(
            "index_code"
        )
    ) == [
        ("alpha", june(7), june(10), 2),
        ("alpha", june(12), june(12), 1),
        ("beta", june(3), june(4), 2),
    ]


def test_snapshot_is_unchanged_only_when_it_matches_previous_snapshot(spark):
    tickers_by_day = {3: "AB", 4: "ABB", 6: "AB", 7: "AC", 10: "AB", 11: "A"}
    raw_df = frame(
        spark,
        "raw_snapshots",
        [
            raw(day, ticker)
            for day, tickers in tickers_by_day.items()
            for ticker in tickers
        ],
    )
    unchanged_df = snapshots.unchanged_snapshots(
        raw_df, frame(spark, "market_calendar", [(june(4), True)])
    )
    assert collect_sorted(unchanged_df.drop("bucket")) == [
        (june(4), june(3), june(3), 2, True),
        (june(6), june(4), june(3), 2, None),
    ]


def test_pending_changes_compare_only_latest_redelivery_by_parsed_value(spark, scratch):
    existing_df = frame(
        spark,
        "raw_snapshots",
        [raw(12, "SAME"), raw(12, "UP"), raw(12, "OUT"), raw(11, "OTHER")],
    )
    latest_rows = [
        raw(12, *pair, landed="2024-07-02T10:00")
        for pair in [("SAME", "1,00"), ("UP", "2"), ("IN", "3")]
    ]
    redeliveries_df = frame(
        spark,
        "snapshot_redeliveries",
        [*latest_rows, raw(12, "OUT", landed="2024-07-01T10:00")],
    )
    changes_df = snapshots.pending_changes(redeliveries_df, existing_df, scratch)
    assert collect_sorted(
        changes_df, "ticker", "change_type", "old_weight", "new_weight"
    ) == [
        ("IN", "added", None, 3),
        ("OUT", "removed", 1, None),
        ("UP", "changed", 1, 2),
    ]


def test_inventory_lists_malformed_partition_folders_with_null_date(spark):
    rows = [
        raw(12, "A"),
        raw(12, "B"),
        raw(12, "A", file="b.parquet"),
        raw("2024-6-12", "A"),
    ]
    inventory_df = storage.folder_inventory(frame(spark, "raw_snapshots", rows))
    assert collect_sorted(
        inventory_df, "dt", "data_pregao", "n_files", "n_rows", "largest_file_rows"
    ) == [
        ("2024-06-12", june(12), 2, 3, 2),
        ("2024-6-12", None, 1, 1, 1),
    ]


def test_redelivery_replaces_all_objects_in_exact_partition_only(spark):
    partition_objects = [
        stored("raw/dt=2024-06-12/_SUCCESS", 0),
        stored("raw/dt=2024-06-12/a.parquet", 7),
    ]
    other_objects = [
        stored("raw/dt=2024-06-120/a"),
        stored("old/raw/dt=2024-06-12/a"),
        stored(partition_objects[1][1], bucket="beta"),
    ]
    to_replace_df = storage.objects_to_replace(
        frame(spark, "snapshot_redeliveries", [raw(12, "A")] * 2),
        frame(spark, "lake_objects", partition_objects + other_objects),
    )
    assert collect_sorted(
        to_replace_df, "object_key", "folder_objects", "folder_bytes"
    ) == [(partition_objects[0][1], 2, 7), (partition_objects[1][1], 2, 7)]


def test_listing_mismatches_ignore_success_marker(spark):
    raw_df = frame(
        spark, "raw_snapshots", [raw(12, "A"), raw(12, "A", file="unlisted.parquet")]
    )
    objects = [
        stored(f"raw/dt=2024-06-12/{name}")
        for name in ("a.parquet", "empty.parquet", "_SUCCESS")
    ]
    assert collect_sorted(
        storage.listing_mismatches(raw_df, frame(spark, "lake_objects", objects)).drop(
            "bucket"
        )
    ) == [
        ("raw/dt=2024-06-12/empty.parquet", "no_rows", None, 10),
        ("raw/dt=2024-06-12/unlisted.parquet", "not_listed", 1, None),
    ]


def test_storage_rollup_totals_by_bucket_by_layer_and_overall(spark):
    objects = [
        stored("raw/a.parquet", MEGABYTE),
        stored("raw/b.parquet", 5, "beta"),
        stored("notes.txt", 0),
    ]
    rollup_df = storage.storage_rollup(frame(spark, "lake_objects", objects))
    assert collect_sorted(rollup_df.drop("last_modified")) == [
        ("alpha", "", 1, 0, 1, 0),
        ("alpha", "raw", 1, MEGABYTE, 0, 0),
        ("alpha", None, 2, MEGABYTE, 1, 0),
        ("beta", "raw", 1, 5, 0, 1),
        ("beta", None, 1, 5, 0, 1),
        (None, "", 1, 0, 1, 0),
        (None, "raw", 2, MEGABYTE + 5, 0, 1),
        (None, None, 3, MEGABYTE + 5, 1, 1),
    ]
