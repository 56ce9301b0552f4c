"""Line-level deduplication: remove runs of lines seen earlier in the corpus, found by winnowing over line hashes.

A run qualifies once it has ``min_lines`` lines or ``min_chars`` characters. The shortest qualifying run that
starts at a line is that line's window, and the minimum line hash in each window is a fingerprint. A window
depends only on its own lines, so all copies of a run are guaranteed to share a fingerprint (Schleimer, Wilkerson
and Aiken, 2003). Positions with a shared fingerprint are extended line by line in both directions, and each
extent is joined only to its earliest match. A line that appears in a million documents therefore produces a
million rows rather than all pairs. Overlapping matches combine into runs of any length. Uses only Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from foliolake.llm.columns import (
    WHITE_SPACE,
    document_key,
    let,
    temp_column_name,
    text_or_empty,
)
from foliolake.llm.storage import StepScratch, hint_document_join
from foliolake.operators.joins import skew_join


@dataclass(frozen=True)
class MinRunLength:
    """Thresholds for deleting a repeated run; meeting either is enough. 51 words span at least 100 characters."""

    min_lines: int = 3
    min_chars: int = 100

    def is_reached_by(self, lines: Column) -> Column:
        n_chars = aggregate(lines["n_chars"], lit(0), lambda acc, n: acc + n)
        return (size(lines) >= self.min_lines) | (n_chars >= self.min_chars)


def delete_repeated_runs(
    documents: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove repeated runs from ``text`` and add their zero-based line numbers as ``deleted_lines``.

    The earliest copy is kept: the first occurrence in the smallest ``doc_id``. A copy that overlaps it loses
    only the lines after the overlap. Lines are trimmed and compared by a 64-bit hash. Blank lines are ignored
    when matching and are deleted only inside a run.
    Every row is returned, even if its text ends up empty; null text stays null. Rows with the same id and text
    count as one document and get the same result; rows that share only an id are ordered by a hash of the text.
    """
    key_col = temp_column_name("key")
    deleted_col = temp_column_name("deleted")
    repeated_lines = find_repeated_lines(documents, min_run).toDF(key_col, deleted_col)

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), col(deleted_col))
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    text = when(col(deleted_col).isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
    return (
        documents.withColumn(key_col, document_key())
        .join(hint_document_join(repeated_lines), key_col, "left")
        .withColumns(
            {
                "text": text,
                "deleted_lines": coalesce(deleted_col, array().cast("array<int>")),
            }
        )
        .drop(key_col, deleted_col)
    )


def find_repeated_lines(
    documents: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Return each ``document`` key that has repeated runs, with their sorted line numbers in ``lines``."""
    scratch = StepScratch(documents.sparkSession)
    positions = scratch.table(winnow_fingerprints(documents, min_run))
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    matches = scratch.table(
        _expand_to_runs(
            skew_join(positions, shared_fingerprints, ["fingerprint"]), min_run
        )
    )

    location = struct("document", "first_line", "last_line")
    earliest = matches.groupBy("content").agg(F.min(location).alias("earliest"))
    duplicates = skew_join(matches, earliest, ["content"]).filter(
        location > col("earliest")
    )
    after_earliest = when(
        col("document") == col("earliest.document"), col("earliest.last_line") + 1
    )
    line_numbers = flatten(
        collect_set(sequence(greatest("first_line", after_earliest), "last_line"))
    )
    repeated_lines = duplicates.groupBy("document").agg(
        sort_array(array_distinct(line_numbers)).alias("lines")
    )
    result = StepScratch(documents.sparkSession).table(repeated_lines)
    scratch.clear()
    return result


def winnow_fingerprints(
    documents: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Return one row per window minimum, with its ``document`` and ``fingerprint``.

    ``around`` holds the surrounding lines, and ``centre`` is the index of the fingerprinted line among them.
    """
    radius = min_run.min_lines - 1

    def hash_line(line: Column, line_number: Column) -> Column:
        def to_struct(trimmed: Column) -> Column:
            return struct(
                xxhash64(trimmed).alias("hash"),
                line_number.alias("number"),
                F.length(trimmed).alias("n_chars"),
            )

        return let(btrim(line, lit(WHITE_SPACE)), to_struct)

    def select_fingerprints(lines: Column) -> Column:
        def find_min_hash_index(_: Column, start: Column) -> Column:
            runs = [
                F.slice(lines, start + 1, length)
                for length in range(1, min_run.min_lines + 1)
            ]
            window = coalesce(*[when(min_run.is_reached_by(run), run) for run in runs])
            return let(
                window["hash"],
                lambda hashes: start + array_position(hashes, array_min(hashes)) - 1,
            )

        def attach_context(index: Column) -> Column:
            centre = least(index, lit(radius)).cast("int")
            context = F.slice(
                lines, (index - centre + 1).cast("int"), centre + radius + 1
            )
            return struct(
                lines[index]["hash"].alias("fingerprint"),
                context.alias("around"),
                centre.alias("centre"),
            )

        return transform(
            array_distinct(array_compact(transform(lines, find_min_hash_index))),
            attach_context,
        )

    lines = F.filter(
        transform(split(text_or_empty(), "\n"), hash_line),
        lambda line: line["n_chars"] > 0,
    )
    fingerprints = documents.select(
        document_key().alias("document"),
        let(lines, select_fingerprints).alias("selected"),
    )
    # Use inline_outer so that Spark does not evaluate the array a second time just to filter out empty ones.
    return fingerprints.select("document", inline_outer("selected")).filter(
        col("fingerprint").isNotNull()
    )


def _expand_to_runs(positions: DataFrame, min_run: MinRunLength) -> DataFrame:
    """Extend each position left and right up to the maximum window size, and return every qualifying run."""
    centre = col("centre")
    extents = [
        when(centre >= left, F.slice("around", centre - left + 1, left + 1 + right))
        for left in range(min_run.min_lines)
        for right in range(min_run.min_lines - left)
    ]
    runs = array_distinct(F.filter(array(*extents), min_run.is_reached_by))
    return positions.select("document", explode(runs).alias("run")).select(
        "document",
        xxhash64("run.hash", "run.n_chars").alias("content"),
        array_min("run.number").alias("first_line"),
        array_max("run.number").alias("last_line"),
    )
