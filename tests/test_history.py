"""Tests for the combined history of imported and loaded days used by all jobs, reports, audits and models."""

import pytest
from pyspark.sql.functions import col, lit

from foliolake.functions.numbers import NumberFormat, format_decimal, parse_decimal
from foliolake.operators.cleaning import parse_numeric_columns
from foliolake.sources.lake import Lake
from foliolake.sources.tables import read_table
from tests.builders import TINY_FILE_BYTES, frame, june, load, raw, collect_sorted


def test_read_covering_excludes_superseded_rows(spark, new_lake):
    lake = new_lake(file_bytes=TINY_FILE_BYTES)
    buckets = [f"index-{n}" for n in range(8)]
    imported_df = parse_numeric_columns(
        frame(
            spark,
            "raw_snapshots",
            [raw(12, "OLD", bucket=bucket) for bucket in buckets],
        )
    )
    Lake(spark, lake.root).imported.load(
        imported_df.withColumn("stored_as", lit("numeric"))
    )
    load(lake, [raw(12, "NEW", bucket=bucket) for bucket in buckets[1:]])
    requested_df = frame(
        spark, "bucket STRING, data_pregao DATE", [("index-0", june(12))]
    )
    assert collect_sorted(
        lake.history.read_covering(requested_df).filter("codigo = 'OLD'"), "bucket"
    ) == [("index-0",)]


@pytest.mark.parametrize("number_format", NumberFormat)
def test_imported_weight_round_trips_exactly_through_text(spark, number_format):
    weights = [
        0.0,
        2.875,
        -0.001,
        1e-9,
        1.2345e-4,
        1e7,
        12345678.9,
        -1.5e22,
        5e-324,
        1.7976931348623157e308,
        None,
    ]
    weights_df = frame(spark, "weight DOUBLE", [(weight,) for weight in weights])
    round_trip_col = parse_decimal(
        format_decimal(col("weight"), number_format), number_format
    )
    assert collect_sorted(
        weights_df.select(round_trip_col.alias("weight"))
    ) == collect_sorted(weights_df)
