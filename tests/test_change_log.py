"""Tests for the change log, which lets streams find changed snapshots without listing or reading data files."""

import json

import pytest
from foliolake.sources.change_stream import find_last_commit
from tests.builders import frame, load, raw, collect_sorted


@pytest.mark.parametrize("n_commits", [0, 1, 2, 7, 8, 1_000_000])
def test_find_last_commit_uses_bounded_number_of_probes(n_commits):
    probes = []

    def commit_exists(commit_number):
        probes.append(commit_number)
        return commit_number <= n_commits

    assert find_last_commit(commit_exists) == n_commits and len(probes) < 45
    probes.clear()
    assert (
        find_last_commit(commit_exists, known=max(n_commits - 1, 0)) == n_commits
        and len(probes) <= 3
    )


def test_change_log_records_snapshots_per_commit_and_skips_empty_loads(spark, lake):
    assert lake.raw.change_log().isEmpty()
    load(
        lake,
        [raw(11, "A"), raw(11, "B"), raw(11, "A", bucket="beta"), raw("oops", "A")],
    )
    load(lake, [])
    load(lake, [raw(11, "C", bucket="beta")])
    lake.raw.overwrite(frame(spark, "raw_snapshots", [raw(12, "A")]))
    assert [
        (commit_number, bucket, dt[-2:])
        for commit_number, bucket, dt in collect_sorted(lake.raw.change_log())
    ] == [
        (1, "alpha", "11"),
        (1, "beta", "11"),
        (2, "beta", "11"),
        (3, "alpha", "11"),
        (3, "alpha", "12"),
        (3, "beta", "11"),
    ]
