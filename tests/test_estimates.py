"""Check that approximate distinct counts and quantiles stay within their error bounds."""

import bisect
import random
from collections import defaultdict
from datetime import timedelta

from foliolake.analytics.estimates import estimate_distinct_counts, weight_quantiles
from tests.builders import frame, june, raw, collect_sorted


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    rng = random.Random(1)
    rows_per_day = {1: 30_000, 3: 5, 7: 9_000, 8: 400, 20: 1}
    observations = [
        (june(day), rng.choice("ab"), f"T{rng.randrange(50_000)}")
        for day, size in rows_per_day.items()
        for _ in range(size)
    ]
    observations.append((june(20), "a", ""))
    rows = [raw(day, ticker, bucket=bucket) for day, bucket, ticker in observations] + [
        raw(25, None),
        raw("oops", "A"),
    ]
    estimates = collect_sorted(
        estimate_distinct_counts(frame(spark, "raw_snapshots", rows))
    )

    assert [row[0] for row in estimates] == [june(day) for day in rows_per_day]
    for day, n_rows, *estimated_counts in estimates:
        day_rows = [row for row in observations if row[0] == day]
        week_rows = [
            row for row in observations if day - timedelta(days=7) < row[0] <= day
        ]
        exact_counts = [
            len({row[2] for row in day_rows}),
            len({row[2] for row in week_rows}),
            len({row[1:] for row in week_rows}),
        ]
        assert n_rows == len(day_rows)
        assert all(
            abs(estimate - count) <= 0.03 * count
            for estimate, count in zip(estimated_counts, exact_counts)
        )

    with_duplicates_df = frame(
        spark, "raw_snapshots", rng.sample(rows, 9_000) + rows[::-1]
    ).coalesce(1)
    assert [
        row[2:] for row in collect_sorted(estimate_distinct_counts(with_duplicates_df))
    ] == [row[2:] for row in estimates]


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(2)
    weights_by_type = defaultdict(list)
    rows = [raw(12, "A", "n/a", kind="UNT")]
    for share_type, size in {"ON": 40_000, "PN": 101, "": 2, None: 1}.items():
        for _ in range(size):
            thousandths = rng.choice([0, int(rng.expovariate(1e-3))])
            weights_by_type[share_type].append(thousandths / 1000)
            rows.append(
                raw(
                    rng.randint(1, 30),
                    None,
                    f"{thousandths // 1000},{thousandths % 1000:03}",
                    kind=share_type,
                )
            )

    result = collect_sorted(
        weight_quantiles(frame(spark, "raw_snapshots", rows).repartition(7))
    )
    assert {row[1] for row in result} == set(weights_by_type)
    for month, share_type, n, min_weight, max_weight, *quantiles in result:
        weights = sorted(weights_by_type[share_type])
        assert (month, n, min_weight, max_weight) == (
            june(1),
            len(weights),
            weights[0],
            weights[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in weights
            assert bisect.bisect_right(weights, estimate) / n >= probability - 0.005
            assert bisect.bisect_left(weights, estimate) / n <= probability + 0.005
