"""Range partitioning for writes, so that each output file covers one bucket range and is about the same size.

Spark's built-in range partitioning would evaluate the input two or three times in order to sample it. Here the range
bounds come from the size of each bucket in each partition, which a job can usually estimate from its input. One bound
per file is collected to the driver, and rows find their range in a lookup table with one row per partition.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from foliolake.sources.parcels import packed_shuffle

# Fixed size per value, excluding string content.
VALUE_BYTES = 8

# A task sorts all its rows before writing, so multiple files share a task only up to this size.
TASK_BYTES = 256 << 20
# Padding and pointers inflate rows by up to this factor during that sort.
_SORT_OVERHEAD = 2

# A packed shuffle pays off for large writes, unless there are so many tasks that each block holds only a few rows.
_PACKED_SHUFFLE_MIN_BYTES = 256 << 20
_PACKED_SHUFFLE_MAX_TASKS = 2000

# Each entry is the lower bound of a range that spans `width` files, starting at file index `slot`.
_RANGE_BOUNDS_TYPE = pa.list_(
    pa.struct({"bucket": pa.string(), "slot": pa.int32(), "width": pa.int32()})
)


def with_row_sizes(df: DataFrame) -> DataFrame:
    """Add an ``n_bytes`` column with the estimated uncompressed size of each row."""
    string_lengths = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return df.withColumn(
        "n_bytes",
        expr(" + ".join([f"{VALUE_BYTES * len(df.columns)}L", *string_lengths])),
    )


def get_deterministic_columns(df: DataFrame) -> list[str]:
    """Return the columns that are stable across task retries. Excludes doubles, whose sums can vary in the last bit."""
    return [name for name, dtype in df.dtypes if "double" not in dtype]


def repartition_by_file_range(
    df: DataFrame, sizes: DataFrame, partition_cols: Sequence[str], file_bytes: int
) -> DataFrame:
    """Repartition so each task gets at most one range per table partition. Oversized buckets are salted across files.

    ``sizes`` must contain ``partition_cols``, ``bucket`` and ``n_bytes``. Inaccurate sizes cause uneven files but
    no data loss.
    """
    spark = df.sparkSession
    bounds = defaultdict(list)
    n_files = 0
    n_bytes = 0
    for partition_hash, bucket, range_bytes in sorted(
        _compute_file_ranges(sizes, partition_cols, file_bytes).collect()
    ):
        width = max(1, round(range_bytes / file_bytes))
        bounds[partition_hash].append((bucket, n_files, width))
        n_files = n_files + width
        n_bytes = n_bytes + range_bytes
    max_partition_files = max(
        (sum(width for *_, width in ranges) for ranges in bounds.values()), default=1
    )
    target_tasks = max(
        math.ceil(n_bytes * _SORT_OVERHEAD / TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    n_tasks = max(
        max_partition_files, math.ceil(n_bytes / file_bytes), min(n_files, target_tasks)
    )

    lookup = pa.table(
        {
            "_folder": pa.array(bounds.keys(), pa.int64()),
            "_cuts": pa.array(bounds.values(), _RANGE_BOUNDS_TYPE),
        }
    )
    keyed_df = df.withColumns({"_folder": _folder(partition_cols), "_at": lit(0)})
    joined_df = keyed_df.join(
        broadcast(spark.createDataFrame(lookup)), "_folder", "left"
    )
    # Binary search over the range bounds, unrolled so that it runs in whole-stage codegen.
    for bit in reversed(range((max_partition_files - 1).bit_length())):
        probe = f"_at + {1 << bit}"
        joined_df = joined_df.withColumn(
            "_at", expr(f"if(get(_cuts, {probe}).bucket <= bucket, {probe}, _at)")
        )
    # Include the source partition ID in the salt to spread duplicate rows. It is stable across task retries.
    salt = f"pmod(bigint(hash({', '.join(get_deterministic_columns(df))})) + spark_partition_id(), _cuts[_at].width)"
    task_id = expr(
        f"int(coalesce(_cuts[_at].slot + if(_cuts[_at].width > 1, {salt}, 0), 0) % {n_tasks})"
    )
    routed_df = joined_df.select(*df.columns, task_id.alias("_task"))
    if n_bytes >= _PACKED_SHUFFLE_MIN_BYTES and n_tasks <= _PACKED_SHUFFLE_MAX_TASKS:
        return packed_shuffle(routed_df, n_tasks)
    return routed_df.repartitionById(n_tasks, col("_task")).drop("_task")


def _compute_file_ranges(
    sizes: DataFrame, partition_cols: Sequence[str], file_bytes: int
) -> DataFrame:
    """Return the partition hash, first bucket and size of each range.

    Partitions are split evenly by size, and each bucket is assigned to the range that contains its midpoint.
    """
    buckets = sizes.groupBy(
        _folder(partition_cols).alias("folder"), expr("coalesce(bucket, '') AS bucket")
    )
    offsets_df = buckets.agg(expr("sum(n_bytes) AS n_bytes")).selectExpr(
        "*",
        "sum(n_bytes) OVER (PARTITION BY folder ORDER BY bucket) - n_bytes / 2 AS middle",
        "sum(n_bytes) OVER (PARTITION BY folder) AS total",
    )
    ranges = offsets_df.groupBy(
        "folder", expr(f"floor(middle / total * ceil(total / {file_bytes})) AS number")
    )
    return ranges.agg(F.min("bucket"), F.sum("n_bytes")).drop("number")


def _folder(partition_cols: Sequence[str]) -> Column:
    return xxhash64(lit(0), *partition_cols)
