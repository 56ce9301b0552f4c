"""Helpers for idempotent micro-batch processing with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from foliolake.operators.joins import skew_join
from foliolake.sources.lake import Lake
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.scratch import temporary_results

BatchHandler = Callable[[Lake, DataFrame, int], None]


def start_stream(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    handler: BatchHandler,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler`` and checkpoints under ``name`` in the lake.

    With an ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Otherwise it uses
    the ``availableNow`` trigger and terminates after processing the input available at startup.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(), lake.reopened() as batch_lake:
            handler(batch_lake, batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", lake.stream_checkpoint(name)
    )
    return writer.trigger(**trigger).foreachBatch(process_batch_with_cleanup).start()


def merge_idempotent(
    table: ParquetTable,
    changes: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a micro-batch's changes into a table that has a ``batch_id`` column, at most once per key.

    Each merged row is tagged with the batch ID, so a replay skips the keys that the batch already wrote.
    """
    table.log.complete()
    batch_metadata = {"batch_id": lit(batch_id).cast("bigint")}
    applied_keys = (
        table.read_near(changes).filter(col("batch_id") == batch_id).select(*keys)
    )
    pending_changes = skew_join(changes, applied_keys, keys, "left_anti")
    table.merge(
        pending_changes.withColumns(batch_metadata),
        keys,
        lambda df: combine(df).withColumns(batch_metadata),
    )


class KeyedStateStore:
    """Table-backed streaming state that holds the current rows for each key, partitioned by ``day``.

    ``evict`` receives all rows for a set of keys and returns those that have not been superseded, so state size grows
    with the number of keys rather than the number of deliveries. ``day`` must be derivable from the keys.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: str,
        keys: Sequence[str],
        day: Column,
        evict: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.table = lake.table_by_bucket(
            name, f"{schema}, batch_id BIGINT", {"day": day}
        )
        self._keep = lake.scratch.table
        self._keys = list(keys)
        self._evict = evict

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a micro-batch and return the current rows of each key for which a new row survived eviction.

        Rows are tagged with their batch ID, so a replay overwrites them and returns the same result.
        """
        table = self.table
        keys = self._keys
        is_current_batch = col("batch_id") == batch_id
        table.log.complete()
        incoming = self._keep(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")).select(
                *table.columns
            )
        )
        incoming_keys = incoming.select(*keys).distinct()
        existing = skew_join(
            table.read_near(incoming_keys).filter(~is_current_batch),
            incoming_keys,
            keys,
            "left_semi",
        )
        retained = self._keep(self._evict(incoming.unionByName(existing)))
        changed_keys = self._keep(
            retained.filter(is_current_batch).select(*keys).distinct()
        )
        updated_state = skew_join(retained, changed_keys, keys, "left_semi")
        table.replace_keys(updated_state, changed_keys)
        return updated_state.drop("batch_id")
