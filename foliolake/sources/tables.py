"""Readers for input tables, each stored in a data directory as ``NAME.parquet`` (a file or a directory of files).

A lake can also be used as the data directory, in which case its full history is read as ``raw_snapshots``.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from foliolake.functions.numbers import NumberFormat
from foliolake.operators.cleaning import parse_numeric_columns
from foliolake.schemas import INPUT_SCHEMAS, RAW_COLUMNS
from foliolake.sources.folders import Folder
from foliolake.sources.history import SnapshotHistory
from foliolake.sources.snapshots import SnapshotSource, day_predicate

# Session config key for the input number format used by the named reports and models: "pt_br" or "plain".
NUMBER_FORMAT_SETTING = "spark.foliolake.numbers"

# By default, Spark ignores files more than a week older than the newest file it has seen.
_STREAM_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if name == "raw_snapshots" and (history := _get_lake_history(spark, data_dir)):
        return history.read_as_text()
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a data directory's raw rows, parsing numeric columns in the format set by ``NUMBER_FORMAT_SETTING``."""
    if history := _get_lake_history(spark, data_dir):
        return history.read().select(*RAW_COLUMNS)
    return parse_numeric_columns(
        read_table(spark, data_dir, "raw_snapshots"), _number_format(spark)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # File streams require a directory or a glob; the braces form a glob that also matches a single file.
    return file_stream_reader(spark, INPUT_SCHEMAS[name], files_per_batch).parquet(
        table_path(data_dir, f"{{{name}}}")
    )


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that does not skip late-arriving files."""
    reader = spark.readStream.schema(schema).options(**_STREAM_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class SnapshotExport(SnapshotSource):
    """A source backed by a data directory's ``raw_snapshots`` table, where ``dt`` is not a partition column."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        df = read_table(self._spark, self._data_dir, "raw_snapshots")
        return df if days is None else df.filter(day_predicate(days))

    def changes(self, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(
            self._spark, self._data_dir, "raw_snapshots", files_per_batch
        ).select("bucket", "dt")


def _get_lake_history(spark: SparkSession, data_dir: str) -> SnapshotHistory | None:
    if Folder(spark, table_path(data_dir, "raw_snapshots")).exists():
        return None
    history = SnapshotHistory(spark, data_dir, _number_format(spark))
    return history if history.exists() else None


def _number_format(spark: SparkSession) -> NumberFormat:
    return NumberFormat(
        spark.conf.get(NUMBER_FORMAT_SETTING, NumberFormat.BRAZILIAN.value)
    )
