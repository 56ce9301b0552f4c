"""Tests for batch job outputs, reports and idempotency."""

import random
from datetime import date

import pytest
from pyspark.errors import ParseException

from foliolake.operators.refining import refine_range
from foliolake.plans.constituents import (
    get_attribute_history,
    get_current_constituents,
    upsert_holding_states,
    merge_attribute_versions,
)
from foliolake.plans.raw_upkeep import clean_rows, compact, quarantine, validate
from foliolake.plans.refine import (
    BackfillSummary,
    backfill,
    publish_day,
    publish_latest_only,
    publish_snapshots,
)
from foliolake.plans.repair import (
    apply_redeliveries,
    reconcile,
    resume_unfinished,
    verify,
)
from foliolake.plans.requests import (
    RequestReport,
    refine_requested,
    rejected_records,
    run_requests,
    store_requests,
    unserved_requests,
)
from foliolake.plans.serve import run_sql
from foliolake.sources.snapshots import FilteredSnapshotSource
from foliolake.sources.tables import SnapshotExport
from tests.builders import (
    TINY_FILE_BYTES,
    list_data_files,
    make_s3_event,
    frame,
    june,
    load,
    make_notification,
    raw,
    get_rewritten_partitions,
    collect_sorted,
    run,
    write_table,
)
from tests.comparing import assert_same_table, run_reference_query
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(
    params=[{}, {"file_bytes": TINY_FILE_BYTES}, {"by_ticker": True}],
    ids=["by day", "tiny files", "by ticker"],
)
def any_lake(request, new_lake):
    return new_lake(**request.param)


def published(lake, *extra_columns):
    """Return sorted rows from the refined catalog table, with each date reduced to its day of the month."""
    rows = collect_sorted(
        lake.spark.table(lake.refined.name),
        "bucket",
        "data_pregao",
        "ticker",
        *extra_columns,
    )
    return [(bucket, day.day, *rest) for bucket, day, *rest in rows]


def test_rerun_overwrites_only_target_date(any_lake):
    lake = load(
        any_lake,
        [
            raw(5, "A"),
            raw(11, "A"),
            raw(12, "A"),
            raw(12, "B"),
            raw(12, "B", bucket="beta"),
        ],
    )
    publish_day(lake.raw, lake, june(11), "evening")
    summary = publish_day(lake.raw, lake, june(12), "evening")
    assert (
        summary.job_name,
        summary.status,
        summary.output_rows,
        summary.lookback_rows,
    ) == ("evening", "SUCCEEDED", 3, 4)
    assert (summary.table, summary.path) == (lake.refined.name, lake.refined.path)
    assert summary.elapsed_seconds > 0

    files_before = list_data_files(lake.refined.path)
    publish_day(
        load(lake, [raw(12, "A"), raw(12, "C", bucket="beta")]).raw,
        lake,
        june(12),
        "evening",
    )
    assert published(lake) == [
        ("alpha", 11, "A"),
        ("alpha", 12, "A"),
        ("beta", 12, "C"),
    ]
    assert get_rewritten_partitions(
        files_before, list_data_files(lake.refined.path)
    ) == ["2024-06-12"]


def test_filtered_source_refines_only_selected_index(any_lake):
    lake = load(any_lake, [raw(12, "OLD"), raw(12, "OLD", bucket="beta")])
    publish_day(lake.raw, lake, june(12), "test")
    load(lake, [raw(12, "NEW"), raw(12, "NEW", bucket="beta")])
    publish_day(FilteredSnapshotSource(lake.raw, ["beta"]), lake, june(12), "test")
    assert published(lake) == [("alpha", 12, "OLD"), ("beta", 12, "NEW")]


def test_jobs_preserve_indexes_excluded_from_source(spark, lake):
    load(
        lake,
        [
            raw(day, "A", bucket=bucket)
            for day in (11, 12)
            for bucket in ("alpha", "beta")
        ],
    )
    backfill(lake.raw, lake)
    beta_source = FilteredSnapshotSource(lake.raw, ["beta"])
    backfill(beta_source, lake)
    refine_requested(
        frame(
            spark,
            "object_notifications",
            [make_notification(1, ["raw/dt=2024-06-12/a.parquet"])],
        ),
        beta_source,
        lake,
    )
    assert (
        resume_unfinished(
            frame(spark, "refine_runs", [run(1, "2024-06-11", "FAILED")]),
            beta_source,
            lake,
        )
        == 0
    )
    publish_latest_only(beta_source, lake)
    assert published(lake) == [
        ("alpha", 11, "A"),
        ("alpha", 12, "A"),
        ("beta", 12, "A"),
    ]


def test_publish_latest_only_keeps_latest_snapshot_per_index(spark, any_lake):
    lake = load(
        any_lake,
        [
            raw(10, "A", "1"),
            raw(12, "A", "3"),
            raw(10, "B", bucket="beta"),
            raw(11, "B", bucket="beta"),
        ],
    )
    backfill(lake.raw, lake)
    publish_latest_only(lake.raw, lake)
    assert published(lake, "media_movel_part_7d") == [
        ("alpha", 12, "A", 2.0),
        ("beta", 11, "B", 1.0),
    ]
    assert spark.sql(f"SHOW PARTITIONS {lake.refined.files_name}").count() == 2
    assert lake.refined.days() == [june(11), june(12)]


def test_backfill_overwrites_existing_data_in_range(spark, any_lake, tmp_path):
    write_table(
        tmp_path,
        "raw_snapshots",
        [raw(10, "A", "1"), raw(11, "A", "3"), raw(13, "A"), raw("oops", "A")],
    )
    export = SnapshotExport(spark, str(tmp_path))
    lake = load(any_lake, [raw(day, "STALE") for day in (10, 11, 12)])
    backfill(lake.raw, lake)
    for _ in range(2):
        assert backfill(export, lake, june(11), june(12)) == BackfillSummary(
            1, 1, rows_with_invalid_date=1
        )
        assert published(lake, "media_movel_part_7d") == [
            ("alpha", 10, "STALE", 1.0),
            ("alpha", 11, "A", 2.0),
        ]


def test_store_requests_writes_accepted_and_rejected_records(spark, lake):
    key = "raw/dt%3D2024-06-12/b+c.parquet"
    notifications = [
        make_notification(
            1, [key, "raw/dt=2024-06-12/_SUCCESS", make_s3_event(None), key]
        ),
        make_notification(2, "{"),
    ]
    for _ in range(2):
        verdict_counts = store_requests(
            frame(spark, "object_notifications", notifications), lake
        )
        assert verdict_counts == {
            "abandoned": 1,
            "accepted": 1,
            "broken": 1,
            "no_records": 1,
            "other_object": 1,
        }
        assert collect_sorted(run_requests(lake).read()) == [
            (1, 0, "alpha", "raw/dt=2024-06-12/b c.parquet", "2024-06-12")
        ]
        assert collect_sorted(rejected_records(lake).read(), "verdict") == [
            ("abandoned",),
            ("broken",),
            ("no_records",),
        ]


def test_notifications_overwrite_only_requested_snapshots(spark, any_lake):
    snapshots = [(11, "alpha"), (12, "alpha"), (12, "beta")]
    lake = load(any_lake, [raw(day, "OLD", bucket=bucket) for day, bucket in snapshots])
    backfill(lake.raw, lake)
    load(lake, [raw(day, "NEW", bucket=bucket) for day, bucket in snapshots])
    keys = [
        f"raw/dt={day}/a.parquet"
        for day in ("2024-06-12", "2024-06-12", "2024-06-20", "oops")
    ]
    report = refine_requested(
        frame(
            spark,
            "object_notifications",
            [make_notification(1, keys), make_notification(2, keys)],
        ),
        lake.raw,
        lake,
    )
    assert published(lake) == [
        ("alpha", 11, "OLD"),
        ("alpha", 12, "NEW"),
        ("beta", 12, "OLD"),
    ]
    assert report == RequestReport(refined=1, invalid_date=1, no_raw_rows=1)
    assert collect_sorted(unserved_requests(lake).read()) == [
        ("alpha", "2024-06-20", "no_raw_rows"),
        ("alpha", "oops", "invalid_date"),
    ]


def test_redelivery_republishes_dates_with_affected_lookback_windows(spark, any_lake):
    lake = load(
        any_lake, [raw(day, "A", "1") for day in (3, 4, 10, 11)] + [raw(4, "DROPPED")]
    )
    backfill(lake.raw, lake)
    files_before = list_data_files(lake.refined.path)
    deliveries = [
        raw(4, "A", "9", landed="2024-06-01"),
        raw(4, "A", "3", landed="2024-06-02"),
    ]
    for _ in range(2):
        apply_redeliveries(frame(spark, "snapshot_redeliveries", deliveries), lake)
        assert published(lake, "media_movel_part_7d") == [
            ("alpha", day, "A", mean)
            for day, mean in {3: 1, 4: 2, 10: 2, 11: 1}.items()
        ]
    assert get_rewritten_partitions(
        files_before, list_data_files(lake.refined.path)
    ) == ["2024-06-04", "2024-06-10"]
    assert collect_sorted(lake.raw.read([june(4)]), "participacao") == [("3",)]


def test_redelivery_handles_min_and_max_dates(spark, lake):
    apply_redeliveries(
        frame(spark, "snapshot_redeliveries", [raw(date.min, "A"), raw(date.max, "Z")]),
        lake,
    )
    assert collect_sorted(spark.table(lake.refined.name), "data_pregao", "ticker") == [
        (date.min, "A"),
        (date.max, "Z"),
    ]


def test_resume_reprocesses_unfinished_dates_once(spark, new_lake):
    lake = new_lake()
    stale_lake = load(new_lake(), [raw(day, "LEFTOVER") for day in (10, 11, 12)])
    backfill(stale_lake.raw, lake)
    load(lake, [raw(10, "A"), raw(11, "A")])
    runs = [
        run(1, "2024-06-10", "FAILED"),
        run(2, "2024-06-10", "SUCCEEDED"),
        run(3, "oops", "FAILED"),
    ]
    runs += [run(4, "2024-06-11", "STOPPED"), run(5, "2024-06-12", "RUNNING")]
    assert resume_unfinished(frame(spark, "refine_runs", runs), lake.raw, lake) == 2
    assert published(lake) == [("alpha", 10, "LEFTOVER"), ("alpha", 11, "A")]

    files_before = list_data_files(lake.refined.path)
    assert resume_unfinished(frame(spark, "refine_runs", runs), lake.raw, lake) == 0
    assert list_data_files(lake.refined.path) == files_before
    runs_with_new_failure = [*runs, run(6, "2024-06-11", "FAILED", "2024-06-13T08:00")]
    assert (
        resume_unfinished(
            frame(spark, "refine_runs", runs_with_new_failure), lake.raw, lake
        )
        == 1
    )


def test_verify_reports_only_stale_snapshots(lake):
    backfill(
        load(
            lake,
            [raw(day, "A", "1") for day in (3, 4, 10, 11)]
            + [raw(4, "A", bucket="beta")],
        ).raw,
        lake,
    )
    assert verify(lake.raw, lake).isEmpty()
    load(lake, [raw(4, "A", "3"), raw(20, "B")])
    stale_df = verify(lake.raw, lake, last=june(19))
    assert collect_sorted(stale_df) == [
        ("alpha", june(4), 1, 1, 0, None, None),
        ("alpha", june(10), 0, 0, 1, 1.0, pytest.approx(2**0.5)),
    ]
    publish_snapshots(lake.raw, lake, stale_df)
    assert collect_sorted(verify(lake.raw, lake), "data_pregao", "rows_added") == [
        (june(20), 1)
    ]


def test_reconcile_republishes_only_dates_with_unmatched_rows(spark, lake):
    load(lake, [raw(1, "A"), raw(10, "A", "1"), raw(10, "B"), raw(20, "A")])
    inconsistent_rows = [
        raw(1, "A"),
        raw(10, "A", "1"),
        raw(10, "A", "1"),
        raw(10, "B", kind="PN"),
        raw(28, "GONE"),
    ]
    lake.refined.overwrite(
        refine_range(frame(spark, "raw_snapshots", inconsistent_rows))
    )
    files_before = list_data_files(lake.refined.path)
    assert [row[1:] for row in collect_sorted(reconcile(lake.raw, lake))] == [
        (june(1), 1, 1, 0, 0),
        (june(10), 2, 3, 2, 3),
        (june(20), 1, 0, 1, 0),
        (june(28), 0, 1, 0, 1),
    ]
    assert get_rewritten_partitions(
        files_before, list_data_files(lake.refined.path)
    ) == ["2024-06-10", "2024-06-20", "2024-06-28"]
    assert (
        collect_sorted(reconcile(lake.raw, lake), "n_missing", "n_surplus")
        == [(0, 0)] * 3
    )


def test_in_place_compaction_is_idempotent(lake):
    latest_rows = [
        raw(12, "A", file="b.parquet"),
        raw(12, "A", file="c.parquet"),
        raw(12, None),
        raw(12, None),
        raw(12, "A", "1,00"),
    ]
    load(lake, [raw(12, "OLD", landed="2024-06-12", file="old.parquet"), *latest_rows])
    assert collect_sorted(compact(lake.raw.read(), lake)) == [
        ("alpha", june(12), 4, 6, 1, 2, 3)
    ]
    assert collect_sorted(compact(lake.raw.read(), lake)) == [
        ("alpha", june(12), 1, 3, 0, 0, 3)
    ]
    assert collect_sorted(lake.raw.read(), "codigo", "participacao") == [
        ("A", "1,0"),
        ("A", "1,00"),
        (None, "1,0"),
    ]


def test_validation_routes_every_row_to_clean_or_quarantine(spark, lake):
    invalid_rows = [
        raw("oops", None),
        raw(12, " "),
        raw(12, "A", "n/a"),
        raw(12, "A", "100,1"),
        raw(12, "A", quantity="1,5"),
        raw(12, "A", quantity="-1"),
    ]
    reason_counts = validate(
        frame(
            spark,
            "raw_snapshots",
            [raw(12, "A", "100", "0"), *invalid_rows, invalid_rows[0]],
        ),
        lake,
    )
    assert reason_counts == {
        "bad_date": 2,
        "no_ticker": 1,
        "bad_weight": 1,
        "weight_out_of_range": 1,
        "bad_quantity": 1,
        "negative_quantity": 1,
    }
    assert set(collect_sorted(quarantine(lake).read().drop("reason"))) == set(
        invalid_rows
    )
    assert collect_sorted(
        clean_rows(lake).read(),
        "data_pregao",
        "ticker",
        "percentual_part",
        "qtd_teorica",
    ) == [(june(12), "A", 100.0, 0)]
    assert all(
        file.startswith("data_pregao=2024-06-12/")
        for file in list_data_files(clean_rows(lake).path)
    )


def test_constituent_tables_handle_out_of_order_and_replayed_batches(
    spark, new_lake, odd_data
):
    lake = new_lake(file_bytes=4000)
    rows = generate_edge_case_tables()["raw_snapshots"]
    random.Random(1).shuffle(rows)
    for batch in (rows[:1000], rows[1000:1040], rows[:1000], rows[1040:]):
        upsert_holding_states(frame(spark, "raw_snapshots", batch), lake)
        merge_attribute_versions(frame(spark, "raw_snapshots", batch), lake)
    assert_same_table(
        get_current_constituents(lake),
        run_reference_query("current_constituents_upsert", odd_data),
    )
    assert_same_table(
        get_attribute_history(lake),
        run_reference_query("constituent_attribute_history", odd_data),
    )


def test_run_sql_allows_parameterized_queries_and_rejects_writes(spark, lake):
    backfill(
        load(
            lake,
            [
                raw(12, ticker, weight)
                for ticker, weight in {"A": "1", "B": "2", "C": "3"}.items()
            ],
        ).raw,
        lake,
    )
    query = """
        WITH heavy AS (SELECT * FROM refined WHERE percentual_part > :floor)
        SELECT ticker FROM heavy ORDER BY 1 DESC -- two
        ;
    """
    assert [row.ticker for row in run_sql(lake, query, {"floor": 1.5}).collect()] == [
        "C",
        "B",
    ]
    assert run_sql(
        lake, "SELECT * FROM refined WHERE ticker = :name", {"name": "A' OR '1' = '1"}
    ).isEmpty()

    table = lake.refined.name
    for command in (
        f"DROP TABLE {table}",
        f"INSERT OVERWRITE {table} SELECT * FROM refined LIMIT 0",
        f"WITH none AS (SELECT * FROM refined LIMIT 0) INSERT OVERWRITE {table} SELECT * FROM none",
        f"SELECT 1); DROP TABLE {table}; (SELECT 1",
        "SET spark.sql.ansi.enabled = false",
    ):
        with pytest.raises(ParseException):
            run_sql(lake, command)
    assert spark.table(table).count() == 3
