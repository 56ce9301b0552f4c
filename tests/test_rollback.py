"""Tests for time travel reads, row-level diffs between versions and rollback."""

import json
import shutil
from datetime import timedelta

import pytest
from pyspark.sql.functions import col
from foliolake.plans.refine import backfill
from foliolake.plans.rollback import roll_back, get_row_changes
from foliolake.sources.commits import REPLACED_FILES_DIR, ExpiredVersionError
from tests.builders import (
    TINY_FILE_BYTES,
    frame,
    june,
    load,
    local_path,
    raw,
    collect_sorted,
)

SCHEMA = "day STRING, name STRING, n INT"


@pytest.mark.parametrize("levels", [[], ["day"], ["day", "name"]])
def test_read_version_returns_table_state_at_each_commit(spark, lake, levels):
    table = lake.table(
        "counts",
        SCHEMA,
        {partition_col: col(partition_col) for partition_col in levels},
    )

    def replace_day(rows, day):
        table.replace_keys(
            frame(spark, SCHEMA, rows), frame(spark, "day STRING", [(day,)])
        )

    writes = [
        lambda: table.append(
            frame(
                spark, SCHEMA, [("a/b %", "x", 1), ("a/b %", "x", 1), (None, "[y]", 2)]
            )
        ),
        lambda: table.append(frame(spark, SCHEMA, [("a/b %", "x", 3), ("c", None, 4)])),
        lambda: replace_day([("a/b %", "z", 5)], "a/b %"),
        lambda: replace_day([], None),
        lambda: table.overwrite(frame(spark, SCHEMA, [("c", "x", 6)])),
    ]
    expected_states = [[]]
    for write in writes:
        write()
        expected_states.append(collect_sorted(table.read()))
    assert [
        collect_sorted(table.read_version(version)) for version in range(6)
    ] == expected_states
    if levels:
        assert collect_sorted(table.read_version(2, [None, "c"])) == [
            ("c", None, 4),
            (None, "[y]", 2),
        ]
    for unknown in (-1, 6):
        with pytest.raises(ValueError, match="versions 0 to 5"):
            table.read_version(unknown)


@pytest.mark.parametrize("unknown", [-1, 1])
def test_rollback_and_row_changes_reject_unknown_version(lake, unknown):
    with pytest.raises(ValueError, match="from 0 to 0"):
        roll_back(lake, unknown)
    with pytest.raises(ValueError, match="from 0 to 0"):
        get_row_changes(lake.raw, unknown)


def test_only_reads_that_need_expired_files_fail(lake):
    for rows in ([raw(11, "A"), raw(12, "A")], [raw(12, "B")], [raw(12, "C")]):
        load(lake, rows)
    shutil.rmtree(local_path((lake.raw.log.entry(3) / REPLACED_FILES_DIR).uri))
    for read_or_restore in (
        lake.raw.read_version,
        lambda version: roll_back(lake, version),
    ):
        with pytest.raises(ExpiredVersionError, match="dt=2024-06-12"):
            read_or_restore(2)
    assert lake.raw.log.last() == 3
    assert collect_sorted(lake.raw.read_version(2, [june(11)])) == [raw(11, "A")]
    assert collect_sorted(lake.raw.read_version(1)) == [raw(11, "A"), raw(12, "A")]


def test_version_at_returns_latest_commit_as_of_timestamp(spark, lake):
    table = lake.table("counts", SCHEMA, {"day": col("day")})
    assert table.versions().isEmpty()
    table.append(frame(spark, SCHEMA, [("a", "x", 1), ("b", "x", 1)]))
    table.replace_partitions(frame(spark, SCHEMA, []), ["a"])
    assert collect_sorted(table.versions().drop("decided_at")) == [(1, 2, 0), (2, 0, 1)]
    [(first_ts,), (second_ts,)], epsilon = collect_sorted(
        table.versions(), "decided_at"
    ), timedelta(microseconds=1)
    assert [
        table.log.version_at(ts)
        for ts in (first_ts - epsilon, first_ts, second_ts - epsilon, second_ts)
    ] == [0, 1, 1, 2]

    commit_without_timestamp = json.dumps(table.log.read(1).swap._asdict())
    (local_path(table.log.entry(1).uri) / "swap.json").write_text(
        commit_without_timestamp
    )
    assert table.log.version_at(second_ts) == 2 and table.read_version(0).isEmpty()
    with pytest.raises(ValueError, match="has no time"):
        table.log.version_at(first_ts)


def test_row_changes_count_duplicates_and_omit_reverted_changes(lake):
    load(
        lake,
        [raw(12, "A"), raw(12, None), raw(12, "GONE"), raw(12, "A", bucket="beta")],
    )
    load(lake, [*[raw(12, "A")] * 3, raw(12, None), raw(12, "B", bucket="beta")])
    load(lake, [raw(12, "A", bucket="beta")])

    def collect_changes(*versions, **options):
        return collect_sorted(
            get_row_changes(lake.raw, *versions, **options),
            "bucket",
            "codigo",
            "change_type",
            "n_copies",
        )

    assert collect_changes(1) == [
        ("alpha", "A", "added", 2),
        ("alpha", "GONE", "removed", 1),
    ]
    assert collect_changes(1, 2, buckets=["beta"]) == [
        ("beta", "A", "removed", 1),
        ("beta", "B", "added", 1),
    ]
    assert collect_changes(3) == []


def test_single_index_rollback_updates_both_layers_and_is_reversible(new_lake):
    lake = new_lake(file_bytes=TINY_FILE_BYTES)
    load(
        lake,
        [
            raw(day, "A", "2", bucket=bucket)
            for day in (11, 12)
            for bucket in ("alpha", "beta", "gamma")
        ],
    )
    load(lake, [raw(11, "A", "8"), raw(13, "A", "8"), raw(11, "A", "4", bucket="beta")])
    backfill(lake.history, lake)
    raw_before = collect_sorted(lake.raw.read())
    refined_before = collect_sorted(lake.refined.read())

    roll_back(lake, 1, ["alpha"])
    averages = collect_sorted(
        lake.spark.table(lake.refined.name), "bucket", "media_movel_part_7d"
    )
    assert averages == [
        ("alpha", 2),
        ("alpha", 2),
        ("beta", 3),
        ("beta", 4),
        ("gamma", 2),
        ("gamma", 2),
    ]
    assert collect_sorted(lake.raw.change_log(after=2)) == [
        (3, "alpha", "2024-06-11"),
        (3, "alpha", "2024-06-13"),
    ]
    assert collect_sorted(lake.refined.read_version(1)) == refined_before

    roll_back(lake, 2)
    assert (collect_sorted(lake.raw.read()), collect_sorted(lake.refined.read())) == (
        raw_before,
        refined_before,
    )
    assert roll_back(lake, 4).isEmpty() and lake.raw.log.last() == 4
