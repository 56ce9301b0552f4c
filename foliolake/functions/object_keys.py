"""Column expressions that decode, parse and build the lake's object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    hour,
    lit,
    lower,
    minute,
    regexp_extract,
    regexp_replace,
    second,
    url_decode,
    when,
)

# A raw file is stored as raw/dt=YYYY-MM-DD/NAME.parquet.
RAW_PREFIX = "raw/"
DAY_FOLDER_PREFIX = "raw/dt="
PARQUET_SUFFIX = ".parquet"

_DAY_PARTITION_PATTERN = "(?:^|/)dt=([^/=]*)"
_INVALID_PERCENT_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def decode_key(key: Column) -> Column:
    """URL-decode a form-encoded key once, preserving any ``%`` that does not start a valid escape sequence."""
    return url_decode(regexp_replace(key, _INVALID_PERCENT_ESCAPE_PATTERN, "%25"))


def is_raw_parquet(key: Column) -> Column:
    """Check whether the key refers to a Parquet file in the raw layer."""
    return key.startswith(RAW_PREFIX) & key.endswith(PARQUET_SUFFIX)


def has_day_folder(key: Column) -> Column:
    """Check whether the key contains a raw-layer date partition directory."""
    return key.contains(DAY_FOLDER_PREFIX)


def day_text(key: Column) -> Column:
    """Extract the key's first ``dt=`` partition value without validating it; return null if there is none."""
    return when(
        key.rlike(_DAY_PARTITION_PATTERN),
        regexp_extract(key, _DAY_PARTITION_PATTERN, 1),
    )


def format_hhmmss(timestamp: Column) -> Column:
    """Format a wall-clock time as ``HHMMSS``. ``date_format`` would shift times in a daylight-saving gap."""
    return format_string(
        "%02d%02d%02d", hour(timestamp), minute(timestamp), second(timestamp)
    )


def snapshot_key(index_code: Column, fetched_at: Column) -> Column:
    """Build a snapshot's object key from its index code and fetch time; return null if the code is null."""
    return concat(
        lit(DAY_FOLDER_PREFIX),
        fetched_at.cast("date").cast("string"),
        lit("/"),
        lower(index_code),
        lit("_"),
        format_hhmmss(fetched_at),
        lit(PARQUET_SUFFIX),
    )
