"""Helpers for building input rows. All values here and in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foliolake.schemas import INPUT_SCHEMAS
from foliolake.sources.lake import Lake

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
# Target file size that yields about two rows per file.
TINY_FILE_BYTES = 240


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def june(day: int) -> date:
    return date(2024, 6, day)


def raw(
    day,
    ticker,
    weight="1,0",
    quantity="1.000",
    *,
    bucket="alpha",
    kind="ON",
    name="ACME",
    landed=None,
    file="a.parquet",
):
    """Build a raw snapshot row. An integer ``day`` is interpreted as that day of June 2024."""
    dt = june(day).isoformat() if isinstance(day, int) else str(day)
    return (
        bucket,
        dt,
        file,
        at(landed or "2024-06-30T18:00"),
        ticker,
        name,
        kind,
        weight,
        quantity,
    )


def record(ticker, weight="1,0", **overrides) -> dict:
    return {
        "cod": ticker,
        "asset": "ACME",
        "type": "ON",
        "part": weight,
        "theoricalQty": "1.000",
        **overrides,
    }


def page(
    page_id,
    number,
    records,
    total=1,
    *,
    bucket="alpha",
    fetched="2024-06-12T18:00",
    status=200,
):
    """Build a landed page row. ``records`` is a list of tickers or records, or the raw response body."""
    body = records
    if isinstance(records, list):
        results = [
            record(entry) if isinstance(entry, str) else entry for entry in records
        ]
        body = json.dumps(
            {"results": results}
            if total is None
            else {"page": {"totalPages": total}, "results": results}
        )
    return page_id, bucket, at(fetched), number, status, body


def make_s3_event(
    key,
    bucket="alpha",
    name="ObjectCreated:Put",
    time="2024-06-12T18:00:00.000",
    size=10,
) -> dict:
    return {
        "eventName": name,
        "eventTime": time,
        "s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": size}},
    }


def make_notification(delivery_id, events, received="2024-06-12T18:01"):
    """Build a notification row. ``events`` is a list of object keys or S3 event records, or the raw payload."""
    payload = events
    if isinstance(events, list):
        payload = json.dumps(
            {
                "Records": [
                    make_s3_event(entry) if isinstance(entry, str) else entry
                    for entry in events
                ]
            }
        )
    return delivery_id, at(received), payload


def run(
    run_id,
    job_date,
    state,
    started="2024-06-12T18:05",
    ended=None,
    *,
    bucket="alpha",
    retry_of=None,
    error=None,
):
    return (
        run_id,
        bucket,
        job_date,
        at(started),
        ended and at(ended),
        state,
        retry_of,
        error,
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string of non-nested columns."""
    columns = [
        column.split() for column in INPUT_SCHEMAS.get(schema, schema).split(",")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Append one Parquet file to an input table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write then rename so a running stream never reads a partial file; Spark skips names that start with "_".
    temp_path = table_dir / f"_{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / temp_path.name[1:])


def load(lake: Lake, rows: Iterable[Sequence]) -> Lake:
    lake.raw.load(frame(lake.spark, "raw_snapshots", rows))
    return lake


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def list_data_files(uri: str) -> set[str]:
    """List the Parquet files visible to readers under ``uri``. Spark gives every file it writes a unique name."""
    root = local_path(uri)
    files = (file.relative_to(root) for file in root.rglob("*.parquet"))
    return {
        str(file)
        for file in files
        if not any(name.startswith("_") for name in file.parts)
    }


def buckets_by_file(uri: str) -> dict[str, list[str]]:
    """Map each data file under ``uri`` to its ``bucket`` values, in row order."""
    return {
        file: pq.ParquetFile(local_path(uri) / file).read()["bucket"].to_pylist()
        for file in list_data_files(uri)
    }


def write_external_day_file(
    base_dir: Path, day, weight_type, quantity_type, rows, bucket=None, name="a.parquet"
) -> None:
    """Write (ticker, weight, quantity) rows as an external tool would, with a bucket column only if one is given."""
    schema = f"codigo STRING, participacao {weight_type}, qtd_teorica {quantity_type}, acao STRING, tipo STRING"
    table = make_arrow_table(
        f"{schema}, bucket STRING", [(*row, "ACME", "ON", bucket) for row in rows]
    )
    (base_dir / f"dt={day}").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table if bucket else table.drop_columns("bucket"), base_dir / f"dt={day}" / name
    )


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_ids = []
    first_job_id = scheduler.numTotalJobs()
    yield job_ids
    job_ids += range(first_job_id, scheduler.numTotalJobs())


def get_rewritten_partitions(before: set[str], after: set[str]) -> list[str]:
    """Return the values of the top-level partitions in which files were added or removed."""
    return sorted({file.split("/")[0].split("=")[1] for file in before ^ after})
