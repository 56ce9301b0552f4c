"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output from a Parquet table in the shared directory, so losing an executor
recomputes at most the current stage. Run it as ``python corpus_pipeline.py DATA_FOLDER OUTPUT``, where the
data folder contains ``documents.parquet`` and ``benchmark.parquet``.

Every stage processes texts of any length without truncation, returns empty output for empty input, and drops
input columns not in ``DOCUMENT_COLUMNS``. Duplicate rows are preserved, except by the Jaccard join, which keeps one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from foliolake.llm import decontamination, jaccard, language, lines
from foliolake.llm.columns import WORD_PATTERN
from foliolake.llm.queries import pack_with_checksums, read
from foliolake.session import build_session
from foliolake.sources.scratch import Scratch, temporary_results

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that clearly match no known language.

    Null texts and texts with no letters are also dropped. If no document is labelled, only those are dropped.
    """
    return language.filter_by_language_score(
        docs, language.train_classifier(docs)
    ).select(*DOCUMENT_COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of lines that appear in an earlier document, and drop documents left with no words as a result.

    Unmodified documents pass through, including null and empty ones. ``n_chars`` is recomputed for modified texts.
    """
    cleaned = lines.delete_repeated_runs(docs)
    is_unchanged = size("deleted_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        cleaned.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are all kept."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2048-token sequence. A null or empty text counts as a single EOS token."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing plan for the remaining documents."""
    docs = read(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        output_scratch = Scratch(spark)
        # Reserve outside the block below, so the output survives cleanup of the stage's intermediate tables.
        output_scratch.reserve()
        with temporary_results():
            docs = output_scratch.table(stage(spark, docs, sf_dir))
        previous_scratch.clear()
        previous_scratch = output_scratch
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the packing plan")
    args = parser.parse_args()
    with temporary_results():
        run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
