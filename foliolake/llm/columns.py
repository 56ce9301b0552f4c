"""Column expressions shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def document_key() -> Column:
    """Build the key used to identify and sort documents: ``doc_id`` (nulls last), then a hash of the text."""
    id_nulls_last = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return struct(
        id_nulls_last.alias("id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), body)[0]


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
