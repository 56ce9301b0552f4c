"""Spark session setup and helpers for temporarily overriding settings."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Group aggregates are joined back to their rows, so that adaptive execution can split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run many short plans and streams repeat the same ones in every micro-batch, so compile each only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep an availableNow stream running after it replays a batch, regardless of its source.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
    # Parquet pages have their own checksums, and a checksum sidecar for each local file doubles the cost of a write.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_CONCURRENT_JOBS = 8

# Spark sizes tasks by compressed bytes, but snapshot rows need 10 to 20 times as much memory in a sort.
_TASK_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and catalog are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run a small job for each item in a thread pool, since each mostly waits on storage or catalog I/O."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        # Wrap once per item: threads that share a wrapper also share Spark's local properties and overwrite each other's.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def get_write_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for computing and writing a table: task sizes that fit in memory, and shuffle file cleanup.

    Sizes that the session already sets below the limits are preserved.
    """
    sizes = {
        key: str(min(_parse_byte_size(spark.conf.get(key)), limit))
        for key, limit in _TASK_BYTE_LIMITS.items()
    }
    return {**sizes, "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within the block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
