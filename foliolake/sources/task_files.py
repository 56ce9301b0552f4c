"""Executor-side file utilities: list files, read Parquet footers and copy files, without decoding any rows.

Tasks access files through PyArrow filesystems, which support local, HDFS, S3, GCS and Azure locations.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    # Hadoop leaves the path unescaped, so pass only the scheme and authority to Arrow.
    base_uri, path = re.fullmatch(
        "(?s)([^/]*//[^/]*)(.*)", re.sub("^s3[an]:", "s3:", uri)
    ).groups()
    fs, root_path = pyarrow.fs.FileSystem.from_uri(f"{base_uri}/")
    return fs, root_path.rstrip("/") + path


def list_parquet_files(directory: str) -> Iterator[str]:
    """Recursively yield the relative paths of non-hidden, non-empty Parquet files in a directory, if it exists."""
    fs, path = resolve_filesystem(directory)
    for file_info in fs.get_file_info(
        pyarrow.fs.FileSelector(path, allow_not_found=True, recursive=True)
    ):
        rel_path = file_info.path[len(path) :]
        if (
            file_info.is_file
            and file_info.size
            and rel_path.endswith(".parquet")
            and not re.search("/[._]", rel_path)
        ):
            yield rel_path[1:]


def read_footer_schema(uri: str, columns: Sequence[str]) -> str:
    """Return a Spark DDL schema for the requested columns that exist in a Parquet file and have a readable type."""
    fs, path = resolve_filesystem(uri)
    with fs.open_input_file(path) as stream:
        arrow_types = {field.name: field.type for field in pq.read_schema(stream)}
    spark_types = {
        name: _to_spark_type(arrow_types[name])
        for name in columns
        if name in arrow_types
    }
    return ", ".join(
        f"{name} {spark_type}" for name, spark_type in spark_types.items() if spark_type
    )


def file_size(uri: str) -> int:
    fs, path = resolve_filesystem(uri)
    return fs.get_file_info(path).size


def copy_file(source: str, target: str) -> None:
    """Copy a file, overwriting any output from a previous attempt."""
    (source_fs, source_path), (target_fs, target_path) = resolve_filesystem(
        source
    ), resolve_filesystem(target)
    target_fs.create_dir(target_path.rpartition("/")[0])
    pyarrow.fs.copy_files(
        source_path,
        target_path,
        source_filesystem=source_fs,
        destination_filesystem=target_fs,
    )


def _to_spark_type(arrow_type: pa.DataType) -> str | None:
    """Map an Arrow type to a Spark type, or ``None`` for null and nanosecond-precision types.

    Types are widened where Spark supports it, to reduce the number of distinct schemas.
    """
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_type(arrow_type.value_type)
    if pa.types.is_null(arrow_type) or getattr(arrow_type, "unit", None) == "ns":
        return None
    if pa.types.is_integer(arrow_type):
        return "decimal(20,0)" if arrow_type == pa.uint64() else "bigint"
    return (
        "double"
        if pa.types.is_floating(arrow_type)
        else from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    )
