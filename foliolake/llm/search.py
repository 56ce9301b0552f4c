"""Ranked lexical search using a full inverted index and integer BM25 scoring.

The index is partitioned by document. Each shard covers a few megabytes of text and has its own posting lists, so
indexing needs no shuffle and list length is bounded by the shard size, even for frequent terms. A search joins the
posting lists with the query terms, evaluates each block of queries per shard with :mod:`foliolake.llm.postings`,
and merges the per-shard top-k results. Neither the queries nor the term statistics are collected to the driver.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_set,
    explode,
    floor,
    lit,
    log,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from foliolake.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    offsets_to_row_indices,
    split_batches_by_bytes,
    split_terms,
    slice_texts_by_bytes,
)
from foliolake.llm.columns import text_or_empty
from foliolake.llm.postings import Postings, top_k_documents
from foliolake.llm.storage import STEP_SETTINGS, StepScratch
from foliolake.operators.joins import skew_join
from foliolake.operators.top_k import top_k
from foliolake.session import scoped_settings
from foliolake.sources.scratch import Scratch

SHARD_BYTES = 8 << 20
QUERIES_PER_BLOCK = 2_000

# Sentinel term (real terms are never empty). It lists all of a shard's documents, with their lengths as frequencies.
_ALL_DOCUMENTS_TERM = ""
_POSTINGS_SCHEMA = "term string, n_documents int, gaps binary, frequencies binary, n_terms long, doc_ids array<long>"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` in tenths and length normalisation ``b`` in percent.

    Let ``N`` be the number of documents with at least one term, ``L`` the total term count, ``n`` the document
    length, ``df`` the document frequency and ``tf`` the term frequency. Each term contributes
    ``w * ((10**9 * tf) // (1000 * tf + k1_tenths * m))``, where
    ``w = floor(1000 * ln((2*N + 2) / (2*df + 1)))`` and ``m = 100 - b_percent + (b_percent * n * N) // L``.
    Integer arithmetic makes scores independent of summation order.
    """

    k1_tenths: int = 8
    b_percent: int = 90


def write_index(
    documents: DataFrame, location: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write an inverted index of the documents as Parquet to a new location, and read it back.

    Each row is one term's posting list in one ``shard``: delta-encoded shard-local document indices and term
    frequencies, as 32-bit integers. Null or empty texts have no terms and never match. Duplicate rows are indexed
    separately.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, batch in enumerate(
            split_batches_by_bytes(batches, shard_bytes)
        ):
            posting_lists = _build_inverted_index(
                batch.take(pc.sort_indices(batch["doc_id"]))
            )
            yield posting_lists.append_column(
                "shard",
                pa.repeat(
                    (batch["task"][0].as_py() << 32) + shard_index, len(posting_lists)
                ),
            )

    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty(), spark_partition_id()
    )
    posting_lists = texts.toDF("doc_id", "text", "task").mapInArrow(
        index_partition, f"{_POSTINGS_SCHEMA}, shard long"
    )
    with scoped_settings(documents.sparkSession, STEP_SETTINGS):
        posting_lists.write.option("parquet.enable.dictionary", "false").parquet(
            location
        )
    return read_index(documents.sparkSession, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read an index written by :func:`write_index`."""
    return spark.read.schema(f"{_POSTINGS_SCHEMA}, shard long").parquet(location)


def combine_indexes(indexes: Sequence[DataFrame]) -> DataFrame:
    """Union several indexes without a rewrite or shuffle, so that new crawls can be indexed incrementally.

    Term weights are computed at query time, so the ranking matches that of a single index of all the documents.
    Shards are renumbered because their ids would collide in a plain union.
    """
    if not indexes:
        raise ValueError("Combine at least one index")
    renumbered = [
        index.withColumn("shard", col("shard") * len(indexes) + i)
        for i, index in enumerate(indexes)
    ]
    return reduce(DataFrame.unionByName, renumbered)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    short_list_fraction: float = 0.1,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` documents per query (``item_id``, ``text``) as ``item_id``, ``rank``, ``doc_id``, ``score``.

    Query terms are deduplicated. Only positive scores are returned, so a query with no indexed terms yields no rows.
    Ties are broken by ascending ``doc_id``, nulls last. Rows with the same ``item_id``, including null, form one query.
    A posting list counts as short if it covers at most ``short_list_fraction`` of its shard's documents; this
    threshold does not affect the results.
    """
    if k < 1:
        raise ValueError(f"Ask for at least one document per query, not {k}")
    spark = index.sparkSession
    shard_stats = index.filter(col("term") == _ALL_DOCUMENTS_TERM)
    n_documents, n_terms = (
        n or 0 for n in shard_stats.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    )

    query_terms = Scratch(spark).table(_collect_query_terms(queries, queries_per_block))
    # A materialised table has a known size, which lets Spark choose between broadcasting the terms and a shuffle join.
    posting_lists = Scratch(spark).table(
        index.join(query_terms.select("term"), "term", "left_semi")
    )
    idf = floor(1000 * log((2.0 * n_documents + 2) / (2 * F.sum("n_documents") + 1)))
    weighted_terms = query_terms.join(
        posting_lists.groupBy("term").agg(idf.alias("weight")), "term"
    )

    def search_group(shard: pa.Table) -> pa.Table:
        return _search_shard(
            shard.combine_chunks().to_batches()[0],
            k,
            ranking,
            short_list_fraction,
            n_documents,
            n_terms,
        )

    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    by_shard = skew_join(
        posting_lists.drop("n_documents", "n_terms"), weighted_terms, ["term"]
    ).groupBy("shard", "block")
    order = [col("score").desc(), col("doc_id").asc_nulls_last()]
    top_hits = top_k(
        by_shard.applyInArrow(search_group, schema), ["item_id"], order, k, "rank"
    )
    # Posting lists are small but expensive to score, so limit AQE's size-based partition coalescing.
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
        "spark.sql.optimizer.windowGroupLimitThreshold": str(k),
    }
    return StepScratch(spark, settings).table(
        top_hits.select("item_id", "rank", "doc_id", "score")
    )


def _collect_query_terms(queries: DataFrame, queries_per_block: int) -> DataFrame:
    """Collect query ids into ``items`` per ``block`` and ``term``. Every block includes the all-documents sentinel."""

    def tokenize(texts: pa.Array) -> pa.Array:
        chunks = (split_terms(texts[rows]) for rows in slice_texts_by_bytes(texts))
        return pa.concat_arrays(
            [
                to_list_array(vocabulary.take(codes), offsets)
                for vocabulary, codes, offsets in chunks
            ]
        )

    n_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    terms = array_append(
        arrow_udf(tokenize, "array<string>")(text_or_empty()), _ALL_DOCUMENTS_TERM
    )
    block = pmod(xxhash64("item_id"), lit(n_blocks)).alias("block")
    item_terms = queries.select(block, "item_id", explode(terms).alias("term"))
    # Wrap the id in a struct because collect_set drops nulls.
    return item_terms.groupBy("block", "term").agg(
        collect_set(struct("item_id"))["item_id"].alias("items")
    )


def _build_inverted_index(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one shard's posting lists, numbering documents in input order and skipping those with no terms."""
    terms, codes, offsets = split_terms(batch["text"])
    lengths = np.diff(offsets)
    doc_ids = batch["doc_id"].filter(lengths > 0)
    lengths = lengths[lengths > 0]
    n_documents = len(lengths)
    # Sorted terms compress better and let readers skip pages. The empty sentinel term comes first.
    order = pc.sort_indices(terms).to_numpy()
    term_ranks = np.empty(len(terms), np.int64)
    term_ranks[order] = np.arange(1, len(terms) + 1)
    occurrences = term_ranks[codes] << 32 | np.repeat(np.arange(n_documents), lengths)
    postings, frequencies = np.unique(occurrences, return_counts=True)
    postings = np.append(np.arange(n_documents), postings)
    frequencies = np.append(lengths, frequencies)
    list_offsets = np.searchsorted(postings, np.arange(len(terms) + 2) << 32)
    doc_indices = postings.astype(np.int32)
    gaps = np.diff(doc_indices, prepend=np.int32(0))
    list_starts = list_offsets[list_offsets < len(doc_indices)]
    gaps[list_starts] = doc_indices[list_starts]
    return pa.record_batch(
        {
            "term": pa.concat_arrays(
                [pa.array([_ALL_DOCUMENTS_TERM]), terms.take(order)]
            ),
            "n_documents": np.diff(list_offsets).astype(np.int32),
            "gaps": to_binary_array(gaps, list_offsets),
            "frequencies": to_binary_array(frequencies.astype(np.int32), list_offsets),
            "n_terms": np.append(len(codes), np.zeros(len(terms), np.int64)),
            "doc_ids": to_list_array(doc_ids, np.minimum(list_offsets, n_documents)),
        }
    )


def _search_shard(
    posting_lists: pa.RecordBatch,
    k: int,
    ranking: Bm25,
    short_list_fraction: float,
    n_documents: int,
    n_terms: int,
) -> pa.Table:
    """Return one shard's top ``k`` documents for each query in a block."""
    gaps, offsets = from_binary_array(posting_lists["gaps"], np.int32)
    frequencies = from_binary_array(posting_lists["frequencies"], np.int32)[0].astype(
        np.int64
    )
    rows = offsets_to_row_indices(offsets)
    prefix_sums = np.append(0, np.cumsum(gaps, dtype=np.int64))
    doc_indices = prefix_sums[1:] - prefix_sums[offsets[rows]]

    sentinel_row = pc.index(posting_lists["term"], _ALL_DOCUMENTS_TERM).as_py()
    # Use Python integers because the product can overflow 64 bits.
    lengths = frequencies[offsets[sentinel_row] : offsets[sentinel_row + 1]].astype(
        object
    )
    norms = (
        100
        - ranking.b_percent
        + ranking.b_percent * n_documents * lengths // max(n_terms, 1)
    ).astype(np.int64)
    saturated_tf = (
        10**9
        * frequencies
        // (1000 * frequencies + ranking.k1_tenths * norms[doc_indices])
    )
    scores = posting_lists["weight"].to_numpy()[rows] * saturated_tf

    postings_by_query: dict[object, list[Postings]] = defaultdict(list)
    for row, item_ids in enumerate(posting_lists["items"].to_pylist()):
        if row != sentinel_row:
            span = slice(offsets[row], offsets[row + 1])
            postings = Postings(
                doc_indices[span], scores[span], int(scores[span].max())
            )
            for item_id in item_ids:
                postings_by_query[item_id].append(postings)
    hits = [
        (item_id, doc_index, score)
        for item_id, query_postings in postings_by_query.items()
        for score, doc_index in top_k_documents(
            query_postings, k, int(short_list_fraction * len(lengths))
        ).best
    ]
    item_ids, hit_doc_indices, hit_scores = zip(*hits) if hits else ((), (), ())
    return pa.table(
        {
            "item_id": pa.array(item_ids, posting_lists["items"].type.value_type),
            "doc_id": posting_lists["doc_ids"][sentinel_row].values.take(
                pa.array(hit_doc_indices, pa.int64())
            ),
            "score": pa.array(hit_scores, pa.int64()),
        }
    )
