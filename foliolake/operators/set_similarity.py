"""Exact Jaccard set similarity join that avoids generating all pairs of owners of a frequent item."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from foliolake.operators.joins import skew_join
from foliolake.operators.running_totals import with_running_totals
from foliolake.sources.scratch import Scratch

_BLOCKS_PER_FREQUENCY = 256
_HOLDERS_PER_PIECE = 1_000


def find_similar_sets(
    members_df: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Find owner pairs with a Jaccard similarity of at least ``threshold``, given distinct ``owner``, ``item`` rows.

    Returns ``a``, ``b``, ``n_a``, ``n_b`` and ``n_shared``, one row per pair with the smaller set as ``a``.

    Uses prefix, length and positional filtering (Xiao, Wang, Lin and Yu, 2008): with items ordered by ascending
    frequency, two similar sets must share an item in their prefixes. Only prefix items generate candidate pairs,
    so a frequent item generates almost none. Each candidate is then verified by counting its full overlap.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    p, q = threshold.numerator, threshold.denominator
    items_df = scratch.table(_get_shared_items(members_df))
    set_size = col("n")
    items_left = col("items_left")
    n_salts = ceil(col("holders") / _HOLDERS_PER_PIECE)

    # Salt frequent items so that no single task processes all of their owners.
    smaller_prefix_df = items_df.filter(
        items_left * (p + q) >= 2 * p * set_size
    ).select(
        "item",
        explode(sequence(lit(0), n_salts - 1)).alias("piece"),
        "owner",
        set_size,
        items_left,
    )
    larger_prefix_df = items_df.filter(items_left * q >= p * set_size).select(
        "item", pmod(xxhash64("owner"), n_salts), "owner", set_size, items_left
    )
    n_a, n_b = col("n_a"), col("n_b")
    candidates_df = (
        smaller_prefix_df.toDF("item", "piece", "a", "n_a", "left_a")
        .join(
            larger_prefix_df.toDF("item", "piece", "b", "n_b", "left_b"),
            ["item", "piece"],
        )
        .filter((n_a < n_b) | ((n_a == n_b) & (col("a") < col("b"))))
        .filter(least("left_a", "left_b") * (p + q) >= p * (n_a + n_b))
        .select("a", "b", "n_a", "n_b")
        .distinct()
    )
    owner_items_df = items_df.select("owner", "item")
    candidate_items_df = skew_join(
        candidates_df, owner_items_df.toDF("a", "item"), ["a"]
    )
    return (
        skew_join(
            candidate_items_df,
            owner_items_df.toDF("b", "item"),
            ["b", "item"],
            "left_semi",
        )
        .groupBy("a", "b", "n_a", "n_b")
        .agg(count("*").alias("n_shared"))
        .filter(col("n_shared") * (p + q) >= p * (n_a + n_b))
    )


def _get_shared_items(members_df: DataFrame) -> DataFrame:
    """Return the rows whose item has multiple owners, with the item frequency ``holders``, the set size ``n``
    and ``items_left``: the number of the set's items at or after this one in ascending frequency order.
    """
    item_counts_df = (
        members_df.groupBy("item")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    set_sizes_df = members_df.groupBy("owner").agg(count("*").alias("n"))
    salt = pmod(xxhash64("item"), lit(_BLOCKS_PER_FREQUENCY))
    frequency_desc_block = -col("holders") * _BLOCKS_PER_FREQUENCY + salt
    shared_df = skew_join(members_df, item_counts_df, ["item"])
    ranked_df = with_running_totals(
        shared_df, ["owner"], "item", frequency_desc_block, {"items_left": lit(1)}
    )
    return skew_join(ranked_df, set_sizes_df, ["owner"])
