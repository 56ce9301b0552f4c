"""Streaming source that emits the keys changed by each commit to a set of tables.

The offset is one commit number per table. Each trigger probes for the next commit number instead of listing
directories, so neither trigger cost nor checkpoint size grows with the commit history.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from foliolake.sources.task_files import resolve_filesystem, list_parquet_files

# Pickle by value: this code runs in Spark's Python workers, which may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGED_KEYS_DIR = "changes"

_COMMITS_PER_TASK = 64


def commit_name(number: int) -> str:
    return f"{number:010d}"


def find_last_commit(exists: Callable[[int], bool], known: int = 0) -> int:
    """Find the latest commit number by exponential search from ``known``. Numbers must be consecutive."""
    step = 1
    while exists(known + step):
        known, step = known + step, 2 * step
    while step := step // 2:
        if exists(known + step):
            known += step
    return known


def stream_changes(
    spark: SparkSession, log_uris: Sequence[str], schema: str
) -> DataFrame:
    """Stream the changed keys from the given commit logs, starting at the first commit. The logs need not exist yet."""
    spark.dataSource.register(_ChangeSource)
    return (
        spark.readStream.format(_ChangeSource.name())
        .schema(schema)
        .option("logs", json.dumps(list(log_uris)))
        .load()
    )


class ChangeReader(DataSourceStreamReader):
    """Tails commit logs. Offsets are keyed by log name, not path, so a lake can be moved with its checkpoints."""

    def __init__(self, log_uris: Sequence[str], columns: Sequence[str]) -> None:
        self._logs = {log_uri.rpartition("/")[2]: log_uri for log_uri in log_uris}
        self._columns = list(columns)
        self._newest = self.initialOffset()

    def initialOffset(self) -> dict[str, int]:
        return dict.fromkeys(self._logs, 0)

    def latestOffset(self) -> dict[str, int]:
        self._newest = {
            name: _find_last_commit_in_log(uri, self._newest[name])
            for name, uri in self._logs.items()
        }
        return self._newest

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        change_dirs = [
            f"{log_uri}/{commit_name(number)}/{CHANGED_KEYS_DIR}"
            for name, log_uri in self._logs.items()
            for number in range(start[name] + 1, end[name] + 1)
        ]
        chunk_starts = range(0, max(len(change_dirs), 1), _COMMITS_PER_TASK)
        return [
            InputPartition(change_dirs[i : i + _COMMITS_PER_TASK]) for i in chunk_starts
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for change_dir in partition.value:
            fs, path = resolve_filesystem(change_dir)
            for file_name in list_parquet_files(change_dir):
                with fs.open_input_file(f"{path}/{file_name}") as stream:
                    for batch in pq.ParquetFile(stream).iter_batches(
                        columns=self._columns
                    ):
                        yield pa.record_batch(batch.columns, self._columns)


class _ChangeSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "foliolake_changes"

    def streamReader(self, schema: StructType) -> ChangeReader:
        return ChangeReader(json.loads(self.options["logs"]), schema.names)


def _find_last_commit_in_log(log_uri: str, known: int) -> int:
    fs, path = resolve_filesystem(log_uri)
    not_found = FileType.NotFound
    return find_last_commit(
        lambda number: fs.get_file_info(f"{path}/{commit_name(number)}").type
        != not_found,
        known,
    )
