"""Tests for the scalable operators against brute-force references, with inputs sized to exercise every stage."""

import itertools
import random
import statistics as exact
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, collect_list, floor, struct

from foliolake.operators import set_similarity
from foliolake.operators.graphs import connected_components, find_roots
from foliolake.operators.moments import (
    merge_moments,
    rolling_statistics,
    statistics_columns,
    aggregate_moments,
)
from foliolake.operators.ranking import with_rank_counts
from foliolake.operators.running_totals import with_running_totals
from tests.builders import frame, june, collect_sorted


def compute_reference_statistics(values):
    values = [value for value in values if value is not None]
    return (
        len(values),
        exact.mean(values) if values else None,
        exact.stdev(values) if len(values) > 1 else None,
    )


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (key, n, rng.choice([None, -2, 5]))
        for key in ("a", None)
        for n in rng.sample(range(-50, 50), 60)
    ]
    totals_df = with_running_totals(
        frame(spark, "key STRING, n INT, value INT", rows),
        ["key"],
        "n",
        floor(col("n") / 7),
        {"total": col("value")},
    )
    expected = {
        (key, n): sum(v or 0 for k, m, v in rows if k == key and m <= n)
        for key, n, _ in rows
    }
    assert {
        (key, n): total
        for key, n, total in collect_sorted(totals_df, "key", "n", "total")
    } == expected


def test_rank_counts_are_equal_for_ties(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("ab"), rng.choice([-0.0, 0.0, 0.5, rng.uniform(-9, 9)]))
        for _ in range(200)
    ]
    ranked = collect_sorted(
        with_rank_counts(
            frame(spark, "key STRING, value DOUBLE", rows),
            ["key"],
            "value",
            floor("value"),
        )
    )
    assert len(ranked) == len(rows)
    for key, value, *counts in ranked:
        group = [other for other_key, other in rows if other_key == key]
        assert counts == [
            sum(other < value for other in group),
            sum(other > value for other in group),
            len(group),
        ]


@pytest.mark.parametrize("days", [1, 7, 10])
def test_rolling_statistics_use_calendar_day_windows(spark, days):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "b", None]),
            june(rng.randint(1, 30)),
            rng.choice([None, 1e12, *[20 + rng.random() / 1000] * 20]),
        )
        for _ in range(120)
    ]
    actual = collect_sorted(
        rolling_statistics(
            frame(spark, "key STRING, day DATE, x DOUBLE", rows),
            ["key"],
            "day",
            "x",
            days,
        )
    )
    assert len(actual) == len({row[:2] for row in rows})
    for key, day, *stats in actual:
        window_values = [
            x for k, d, x in rows if k == key and day - timedelta(days) < d <= day
        ]
        assert stats == [
            value and pytest.approx(value, rel=1e-9)
            for value in compute_reference_statistics(window_values)
        ]


def test_constant_values_have_exactly_zero_stddev(spark):
    rows = [("a", june(day), 0.1) for day in range(1, 9) for _ in range(day * 3)]
    df = frame(spark, "key STRING, day DATE, x DOUBLE", rows).repartition(5)
    assert set(
        collect_sorted(rolling_statistics(df, ["key"], "day", "x", 7), "mean", "stddev")
    ) == {(0.1, 0.0)}


def test_merged_moments_match_global_statistics(spark):
    rows = [(1, 2.0), (1, 4.5), (2, None), (3, -1.0), (4, 7.0), (4, 7.0)]
    partial_moments_df = (
        frame(spark, "part INT, x DOUBLE", rows)
        .groupBy("part")
        .agg(aggregate_moments("x").alias("summary"))
    )
    merged_df = partial_moments_df.agg(
        merge_moments(collect_list(struct("summary"))["summary"]).alias("all")
    ).select(statistics_columns(col("all")))
    assert collect_sorted(merged_df)[0] == pytest.approx(
        compute_reference_statistics(x for _, x in rows)
    )


def test_find_roots_handles_deep_and_branching_trees(spark, scratch):
    rng = random.Random(4)
    parents = {node: node - 1 for node in range(1, 300)}
    parents.update({node: rng.randrange(1000, node) for node in range(1001, 1100)})

    def find_root_and_depth(node):
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    roots_df = find_roots(
        frame(spark, "node BIGINT, parent BIGINT", parents.items()), scratch
    )
    assert collect_sorted(roots_df) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark, scratch):
    rng = random.Random(5)
    edges = [(f"p{n:03}", f"p{n + 1:03}") for n in range(200)] + [
        ("s50", f"s{n}") for n in range(100)
    ]
    edges += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(90)]
    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        expected = [group for group in expected if not group & edge] + [
            edge.union(*(g for g in expected if g & edge))
        ]

    actual = {}
    for node, component in collect_sorted(
        connected_components(frame(spark, "a STRING, b STRING", edges), scratch)
    ):
        actual.setdefault(component, []).append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(1)])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, scratch, monkeypatch, threshold
):
    monkeypatch.setattr(set_similarity, "_HOLDERS_PER_PIECE", 4)
    rng = random.Random(6)
    sets = {
        f"s{n}": {
            "everywhere",
            *(f"i{int(rng.expovariate(0.2))}" for _ in range(rng.randint(0, 12))),
        }
        for n in range(80)
    }
    members_df = frame(
        spark,
        "owner STRING, item STRING",
        [(owner, item) for owner in sets for item in sets[owner]],
    )
    expected = {
        (frozenset((a, b)), len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    }
    pairs = collect_sorted(
        set_similarity.find_similar_sets(members_df, threshold, scratch),
        "a",
        "b",
        "n_shared",
    )
    assert len(pairs) == len(expected) > 0
    assert {(frozenset((a, b)), n_shared) for a, b, n_shared in pairs} == expected
