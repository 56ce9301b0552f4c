"""Helpers for building test documents. All texts here and in the tests are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from foliolake.llm.tokenizing import DEFAULT_TOKENIZER
from tests.builders import frame

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = [
    "score",
    "n_words",
    "key",
    "found",
    "rule",
    "host",
    "offset",
    "document",
    "component_id",
    "held_out",
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, a null ID, a duplicate row and an ID with two texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, random_text(904, 30_000)),
        (None, "no id at all here"),
        (905, "the same row twice"),
        (905, "the same row twice"),
        (906, "one id, first text"),
        (906, "One ID, Été second\r\ntext 語 😀"),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, plus the ``COLLIDING_COLUMNS``."""
    return with_colliding_columns(
        frame(spark, "doc_id BIGINT, text STRING", rows).repartition(3)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
