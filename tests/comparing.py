"""Helpers for comparing a Spark result with the reference SQL definition of the same query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foliolake.definitions import load_sql_definition
from foliolake.schemas import INPUT_SCHEMAS


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the query's SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        row = _first_difference(actual[name], expected[name])
        assert (
            row is None
        ), f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first so that rounding error cannot misalign the compared rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.combine_chunks().sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _first_difference(left: pa.ChunkedArray, right: pa.ChunkedArray) -> int | None:
    if left.equals(right):
        return None
    if pa.types.is_floating(left.type):
        is_close = np.isclose(
            left.fill_null(0).to_numpy(),
            right.fill_null(0).to_numpy(),
            rtol=1e-9,
            atol=1e-9,
        )
        mismatch_mask = ~is_close | (
            left.is_null().to_numpy() != right.is_null().to_numpy()
        )
    else:
        mismatch_mask = np.array(
            [a != b for a, b in zip(left.to_pylist(), right.to_pylist())]
        )
    return int(mismatch_mask.argmax()) if mismatch_mask.any() else None
