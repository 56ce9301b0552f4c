"""Strict parsing of JSON string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_FIELD = "_seal"


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse a single JSON object as a struct of ``fields_ddl``; return null if it is malformed or does not match.

    ``from_json`` alone returns partial results for malformed documents and ignores anything after the
    first value. The input is therefore parsed as an array element between two sentinels. Each sentinel
    holds a hash of the input, which the input cannot contain, so closing the array early is detected.
    """
    digest = md5(text)
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), digest, lit('"}'))
    parsed = from_json(
        concat(lit('{"values":['), concat_ws(",", sentinel, text, sentinel), lit("]}")),
        f"values ARRAY<STRUCT<{fields_ddl}, {_SENTINEL_FIELD} STRING>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(document: Column) -> Column:
        values = document["values"]
        sentinels_match = (get(values, 0)[_SENTINEL_FIELD] == digest) & (
            get(values, 2)[_SENTINEL_FIELD] == digest
        )
        return when(
            document["corrupt"].isNull() & (size(values) == 3) & sentinels_match,
            values[1].dropFields(_SENTINEL_FIELD),
        )

    # Bind the result to a lambda variable so Spark parses the JSON once instead of once per reference.
    return transform(array(parsed), extract_payload)[0]


def is_string_or_null(value: Column) -> Column:
    """Check whether a ``VARIANT`` field is a JSON string, null or missing.

    A ``STRING`` field cannot be used for this check because it coerces any JSON value to a string.
    """
    return coalesce(schema_of_variant(value).isin("STRING", "VOID"), lit(True))
