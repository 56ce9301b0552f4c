"""Joins on skewed or nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

# Maximum number of 64-bit words in the join key Bloom filter, which bounds its broadcast size.
_KEY_FILTER_WORDS = 1 << 18


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that a skewed key on the left can be split across tasks.

    Adaptive query execution (AQE) splits a skewed key only if both sides are shuffled for the join itself and no
    downstream operator relies on the join's partitioning. A plain join to an aggregate on the same keys fails the
    first condition, and one that is aggregated afterwards fails the second. Null-safe equality partitions by
    derived keys and so meets both. The result has the left columns followed by the right non-key columns.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a Bloom filter on all columns of ``keys_df``.

    Neither output is shuffled. The first contains every match plus false positives, whose rate grows with the number
    of keys: a few percent at two million keys. Rows with equal keys end up in the same output.
    """
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*[col(name).cast(dtypes[name]) for name in keys_df.columns])
    hash_columns = {
        "_hash": key_hash,
        "_word": key_hash.bitwiseAND(_KEY_FILTER_WORDS - 1),
    }
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_filter_df = (
        keys_df.withColumns(hash_columns)
        .groupBy("_word")
        .agg(expr(f"bit_or({bitmask_sql}) AS _bits"))
    )
    probed_df = df.withColumns(hash_columns).join(
        broadcast(bloom_filter_df), "_word", "left"
    )
    may_match = expr(f"(({bitmask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return probed_df.filter(may_match).select(*df.columns), probed_df.filter(
        ~may_match
    ).select(*df.columns)


def semi_join_on_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df``, using null-safe equality.

    A Bloom filter drops most non-matching rows before the shuffle.
    """
    return skew_join(
        split_by_key_filter(df, keys_df)[0], keys_df, keys_df.columns, "left_semi"
    )
