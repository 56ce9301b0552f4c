"""Queries that run the operators on the tables in a data directory, using the pipeline's settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, lit, sha2, size

from foliolake.llm import (
    decontamination,
    fingerprint_lookup,
    fingerprints,
    jaccard,
    language,
    language_model,
    lines,
    packing,
    phrases,
    quality,
    search,
    token_shards,
    urls,
    warc,
)
from foliolake.llm.storage import StepScratch
from foliolake.llm.url_labels import build_labelled_urls
from foliolake.sources.scratch import register_cleanup, create_shared_folder
from foliolake.sources.tables import table_path

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score. Trains on two thirds; the rest are ``held_out``."""
    documents = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(1, 3).alias("held_out")
    )
    classifier = language.train_classifier(documents.filter(~col("held_out")))
    return language.identify_languages(documents, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 2048-token training sequences, with a checksum of its token ids."""
    return pack_with_checksums(read(spark, data_dir, "documents"))


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Build the packing plan for the documents, replacing each chunk's token ids with their checksum."""
    return packing.pack_pieces(
        packing.chunk_documents(documents)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's position and checksum."""
    shards = token_shards.write_token_shards(
        read(spark, data_dir, "documents"), new_output_path(spark, "tokens")
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and locate every end-of-document token with wavelet select queries, without decoding."""
    shards = token_shards.write_token_shards(
        read(spark, data_dir, "documents"), new_output_path(spark, "tokens"), end_id=1
    )
    return shards.occurrences(token_id=1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict, using the matching rule or falling back to the URL classifier."""
    classifier = urls.train_url_classifier(build_labelled_urls(spark))
    classified = urls.classify_urls(
        read(spark, data_dir, "pages"), classifier, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back, and return each record's payload metadata."""
    records = warc.write_archive(
        read(spark, data_dir, "pages"), new_output_path(spark, "archive")
    ).records()
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of them; the rest are ``held_out``."""
    corpus = language_model.encode_corpus(
        read(spark, data_dir, "documents"), held_out=in_fold(0, 10)
    )
    return language_model.score_corpus(corpus, language_model.train_model(corpus))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, matched items and contamination flag."""
    overlap = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return overlap.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "longest_match"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.near_duplicate_groups(read(spark, data_dir, "documents")).drop(
        "document"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and verdicts under the base and standard policies."""
    metrics = StepScratch(spark).table(
        quality.compute_quality_metrics(read(spark, data_dir, "documents"))
    )
    return quality.apply_policy(
        metrics.withColumn("base_failed", quality.BASE_POLICY.rejects())
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, report the documents that fail it and those it alone decides under the standard policy."""
    return quality.compute_rule_ablations(
        StepScratch(spark).table(
            quality.compute_quality_metrics(read(spark, data_dir, "documents"))
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and report which lines were deleted."""
    deduplicated = lines.delete_repeated_runs(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_deleted_lines", size("deleted_lines"))


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest fingerprint match and match count among documents with ids divisible by 100."""
    documents = fingerprints.with_fingerprints(read(spark, data_dir, "documents"))
    doc_fingerprints = StepScratch(spark).table(
        documents.select("doc_id", "fingerprint")
    )
    references = doc_fingerprints.filter(col("doc_id") % 100 == 0).withColumnRenamed(
        "doc_id", "item_id"
    )
    return fingerprint_lookup.match_reference_fingerprints(doc_fingerprints, references)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus and return the top ten documents for each benchmark item by BM25 score."""
    index = search.write_index(
        read(spark, data_dir, "documents"), new_output_path(spark, "index")
    )
    return search.search(index, read(spark, data_dir, "benchmark"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return phrases.rank_collocations(
        phrases.count_phrases(read(spark, data_dir, "documents"))
    )


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a temporary path in the shared folder for files that a query writes and reads back."""
    folder = create_shared_folder(spark, name)
    register_cleanup(folder.remove)
    return f"{folder.uri}/{name}"
