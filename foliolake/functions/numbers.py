"""Parsing and formatting of numeric strings.

The feed contains values such as ``2,875`` and ``4.380.195.841``. A plain cast turns both into null, and
quantities often exceed 32 bits. The format is never inferred, since ``123.456`` is valid in both formats.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    overlay,
    repeat,
    replace,
    substring_index,
    trim,
    when,
)


class NumberFormat(str, Enum):
    """Format of numeric strings: ``1.234,5`` (Brazilian) or ``1234.5`` (plain)."""

    BRAZILIAN = "pt_br"
    PLAIN = "plain"

    @property
    def stored_as(self) -> str:
        """The label that the snapshot history uses for numbers ingested as strings in this format."""
        return f"{self.name.lower()}_text"


def parse_decimal(
    text: Column, number_format: NumberFormat = NumberFormat.BRAZILIAN
) -> Column:
    """Parse a string as a double; return null unless it is digits with an optional minus sign and decimal part."""
    stripped = _strip_number_formatting(text, number_format)
    if number_format == NumberFormat.PLAIN:
        return when(stripped.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), stripped.cast("double"))
    return when(
        stripped.rlike(r"^-?[0-9]+(,[0-9]+)?\z"),
        replace(stripped, lit(","), lit(".")).cast("double"),
    )


def parse_integer(
    text: Column, number_format: NumberFormat = NumberFormat.BRAZILIAN
) -> Column:
    """Parse a string as a 64-bit integer; return null if it has a decimal part, overflows or is not numeric."""
    stripped = _strip_number_formatting(text, number_format)
    return when(stripped.rlike(r"^-?[0-9]+\z"), stripped.try_cast("bigint"))


def format_decimal(
    number: Column, number_format: NumberFormat = NumberFormat.BRAZILIAN
) -> Column:
    """Format a finite double without scientific notation, so it round-trips exactly through :func:`parse_decimal`."""
    abs_text = F.abs(number).cast("string")
    digits = replace(substring_index(abs_text, "E", 1), lit("."))
    exponent = substring_index(abs_text, "E", -1).try_cast("int")
    padded = concat(digits, repeat(lit("0"), exponent + 2 - length(digits)))
    unsigned = (
        when(~abs_text.contains("E"), abs_text)
        .when(exponent < 0, concat(lit("0."), repeat(lit("0"), -exponent - 1), digits))
        .otherwise(overlay(padded, lit("."), exponent + 2, 0))
    )
    text = when(number < 0, concat(lit("-"), unsigned)).otherwise(unsigned)
    return (
        text
        if number_format == NumberFormat.PLAIN
        else replace(text, lit("."), lit(","))
    )


def exact_sum(column: str, window: WindowSpec | None = None) -> Column:
    """Sum 64-bit integers, returning null only if the final total overflows, regardless of summation order."""
    total = F.sum(col(column).cast("decimal(28, 0)"))
    return (total if window is None else total.over(window)).try_cast("bigint")


def _strip_number_formatting(text: Column, number_format: NumberFormat) -> Column:
    """Trim surrounding spaces and remove thousands separators."""
    trimmed = trim(text)
    return (
        trimmed if number_format == NumberFormat.PLAIN else replace(trimmed, lit("."))
    )
