"""Parsing of share class strings. For example, ``PN ED N1`` is a preferred share, ex-dividend, listed on level 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, upper, when

# Maps each share type to a regex for the first token of the share class.
_SHARE_TYPE_PATTERNS = {"common": "ON", "preferred": "PN[^ ]*", "unit": "UNT"}
SHARE_TYPES = [*_SHARE_TYPE_PATTERNS, "other"]


def classify_share_type(share_class: Column) -> Column:
    """Map a share class to one of :data:`SHARE_TYPES`, ignoring case and spacing. Null maps to ``other``."""
    matches = [
        when(share_class.rlike(rf"(?i)^ *{pattern}( |\z)"), share_type)
        for share_type, pattern in _SHARE_TYPE_PATTERNS.items()
    ]
    return coalesce(*matches, lit("other"))


def payout_flag(share_class: Column) -> Column:
    """Extract the ex-payout flag, such as ``ED`` or ``EJ``, from a share class; return null if there is none."""
    return upper(regexp_substr(share_class, lit(r"(?i)(?<= )E[A-Z]{1,3}(?= |\z)")))
