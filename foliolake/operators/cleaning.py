"""Clean raw string rows: validate dates, rename columns and cast types."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foliolake.functions.dates import parse_day
from foliolake.functions.numbers import NumberFormat, parse_decimal, parse_integer
from foliolake.schemas import BUSINESS_NAMES, DAY_COLUMN


def filter_valid_dates(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``dt`` and a non-null bucket, and add the parsed date as ``data_pregao``."""
    # For joins, Spark infers the bucket not-null filter on only some branches of a plan. Applying it
    # explicitly keeps the branches identical, so they reuse one scan and one shuffle.
    valid_df = raw_df.filter(
        parse_day(col("dt")).isNotNull() & col("bucket").isNotNull()
    )
    return valid_df.withColumn(DAY_COLUMN, col("dt").try_cast("date"))


def undated(raw_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_valid_dates` drops: those with an invalid ``dt`` or a null bucket."""
    return raw_df.filter(parse_day(col("dt")).isNull() | col("bucket").isNull())


def filter_date_range(
    raw_df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep rows whose ``dt`` is between ``first`` and ``last`` inclusive; ``None`` leaves that end unbounded.

    Dates are compared as strings, which orders valid dates correctly and allows partition and row group pruning.
    """
    if first is not None:
        raw_df = raw_df.filter(col("dt") >= first.isoformat())
    if last is not None:
        raw_df = raw_df.filter(col("dt") <= last.isoformat())
    return raw_df


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct dates in ``df``, sorted with null last.

    The result size is bounded by the number of calendar days, regardless of the row count.
    """
    return sorted(
        (row[DAY_COLUMN] for row in df.select(DAY_COLUMN).distinct().collect()),
        key=lambda day: (day is None, day),
    )


def rename_to_business_columns(raw_df: DataFrame) -> DataFrame:
    """Rename raw columns to their business names, leaving values unchanged."""
    return raw_df.withColumnsRenamed(BUSINESS_NAMES)


def parse_numeric_columns(
    raw_df: DataFrame, number_format: NumberFormat = NumberFormat.BRAZILIAN
) -> DataFrame:
    """Parse the raw weight and quantity columns as numbers; unparseable values become null.

    Columns that are already numeric are left unchanged, so the result is valid input for every job and report.
    """
    dtypes = dict(raw_df.dtypes)
    parsers = {"participacao": parse_decimal, "qtd_teorica": parse_integer}
    return raw_df.withColumns(
        {
            name: parse(col(name), number_format)
            for name, parse in parsers.items()
            if dtypes[name] == "string"
        }
    )


def rename_and_cast(
    valid_df: DataFrame, number_format: NumberFormat = NumberFormat.BRAZILIAN
) -> DataFrame:
    """Rename the columns of date-validated rows, casting ``dt`` to a date and weight and quantity to numbers."""
    return rename_to_business_columns(
        parse_numeric_columns(valid_df, number_format)
    ).withColumn("dt", col(DAY_COLUMN))


def clean_raw_rows(
    raw_df: DataFrame, number_format: NumberFormat = NumberFormat.BRAZILIAN
) -> DataFrame:
    """Drop raw rows with an invalid date or null bucket, then rename and cast the columns."""
    return rename_and_cast(filter_valid_dates(raw_df), number_format)
