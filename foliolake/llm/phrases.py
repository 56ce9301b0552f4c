"""Phrase mining: exact counts of all frequent phrases, and collocation ranking.

Words are counted first. A phrase is no more frequent than its rarest word, so only frequent words get vocabulary ids
and the others end a phrase, as punctuation does. Every suffix of the corpus is then truncated to the maximum phrase
length and partitioned by its first two words (the ``route`` column). Each partition is counted by
:mod:`foliolake.llm.multikey`.

Prefixes that would skew a partition are *hot*. Their suffixes are partitioned by one more word, repeatedly if
needed, while the hot phrases themselves are counted per shard and summed. Which phrases are treated as hot affects
only partition balance, never the counts.

A-Z are lowercased. Texts are split into clauses at ``.,;:!?`` and line breaks, and clauses into words at spaces
and tabs. Phrases never cross clause boundaries, and everything is computed per ``lang``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from foliolake.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    to_list_array,
    split_words,
    slice_texts_by_bytes,
)
from foliolake.llm.columns import text_or_empty
from foliolake.llm.multikey import END_SYMBOL, find_frequent_prefixes
from foliolake.llm.storage import WIDE_ROW_SETTINGS, StepScratch
from foliolake.operators.joins import skew_join
from foliolake.operators.top_k import top_k

MIN_COUNT = 100
MAX_WORDS = 5
SUFFIXES_PER_PARTITION = 1_000_000
UNKNOWN_LANGUAGE = "und"

_CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
_CLAUSE_TRANSLATION_TABLE = bytes.maketrans(
    _CLAUSE_DELIMITERS, b"." * len(_CLAUSE_DELIMITERS)
).lower()
_SHARD_BYTES = 8 << 20
# Expected number of suffixes sampled per full partition when planning the partitioning.
_SAMPLES_PER_PARTITION = 200
# Hot phrases are identified by this many bits of their hash, which bounds the size of the broadcast.
_MARK_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PHRASE_COUNT_SCHEMA = "numbers array<long>, count long"


class PhraseCounts(NamedTuple):
    """Frequent phrases (``lang``, ``words``, ``count``) and total word counts per language (``lang``, ``n``)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    suffixes_per_route: int = SUFFIXES_PER_PARTITION,
) -> PhraseCounts:
    """Count every phrase of 1 to ``max_words`` words that occurs at least ``min_count`` times, including overlaps.

    Reads ``text`` and ``lang``. Null text is treated as empty and a null language as ``und``. Duplicate rows are
    each counted.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "A phrase must occur at least once and be allowed at least two words"
        )
    spark = documents.sparkSession
    token_scratch = StepScratch(spark, WIDE_ROW_SETTINGS)
    encoded_scratch = StepScratch(spark, WIDE_ROW_SETTINGS)
    result_scratch = StepScratch(spark)
    texts = documents.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)), text_or_empty()
    ).toDF("lang", "text")
    shards = texts.mapInArrow(
        _tokenise, "lang string, words array<string>, counts array<long>, codes binary"
    )
    shards = token_scratch.table(
        shards.withColumn("shard", monotonically_increasing_id())
    )

    words = shards.select("lang", inline(arrays_zip("words", "counts"))).toDF(
        "lang", "word", "count"
    )
    n_words = F.sum(
        aggregate("counts", lit(0).cast("long"), lambda acc, count: acc + count)
    )
    totals = encoded_scratch.table(shards.groupBy("lang").agg(n_words.alias("n")))
    frequent_words = (
        words.groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    vocabulary = encoded_scratch.table(
        frequent_words.withColumn("number", monotonically_increasing_id() + 1)
    )

    id_mappings = token_scratch.table(
        _lookup_vocabulary_ids(shards, vocabulary, suffixes_per_route)
    )
    stride = max(1, suffixes_per_route // _SAMPLES_PER_PARTITION)
    by_shard = (
        shards.select("shard", "codes")
        .groupBy("shard")
        .cogroup(id_mappings.groupBy("of_shard"))
    )
    schema = "numbers binary, codes binary, n_suffixes long, sample array<long>"
    corpus = encoded_scratch.table(
        by_shard.applyInArrow(
            lambda a, b: _reencode_shard(a, b, max_words, stride), schema
        )
    )
    token_scratch.clear()

    ngram_counts = encoded_scratch.table(
        _count_suffixes(corpus, min_count, max_words, suffixes_per_route, stride)
    )
    unigrams = vocabulary.select("lang", array("word").alias("words"), "count")
    counts = PhraseCounts(
        result_scratch.table(
            _decode_phrases(ngram_counts, vocabulary).unionByName(unigrams)
        ),
        result_scratch.table(totals),
    )
    encoded_scratch.clear()
    return counts


def rank_collocations(
    counts: PhraseCounts, top_n: int = 2000, subsumption_percent: int = 100
) -> DataFrame:
    """Return each language's ``top_n`` multi-word phrases, ranked by the ratio of observed to expected frequency.

    A phrase that occurs ``a`` times in ``n`` words, split into parts that occur ``l`` and ``r`` times, scores
    ``floor(1000 * a * n / (l * r))``, computed exactly. The lowest-scoring split is used, or the first on a tie.
    A phrase is excluded if a longer phrase containing it accounts for at least ``subsumption_percent`` percent of
    its occurrences. Ties in score are broken by descending ``a`` and then by the phrase's UTF-8 bytes.
    """
    n_words = size("words")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice("words", start, length), " ")

    def select_counts_as(name: str) -> DataFrame:
        return counts.phrases.select(
            "lang",
            slice_phrase(1, n_words).alias(f"{name}_part"),
            col("count").alias(name),
        )

    def to_decimal(name: str) -> str:
        return f"CAST({name} AS DECIMAL(38, 0))"

    candidates = counts.phrases.filter(n_words > 1).withColumns(
        {"phrase": slice_phrase(1, n_words), "a": col("count")}
    )
    # Counts never increase as a phrase grows, so only containing phrases one word longer need to be checked.
    subphrase = explode(
        array(slice_phrase(1, n_words - 1), slice_phrase(2, n_words - 1))
    ).alias("phrase")
    parent_counts = (
        candidates.filter(n_words > 2)
        .select("lang", "a", subphrase)
        .groupBy("lang", "phrase")
        .agg(F.max("a"))
    )
    is_subsumed = 100 * col("around") >= subsumption_percent * col("a")
    with_parent_counts = candidates.join(
        parent_counts.toDF("lang", "phrase", "around"), ["lang", "phrase"], "left"
    )
    k = col("k")
    splits = (
        with_parent_counts.filter(~is_subsumed.eqNullSafe(True))
        .withColumn("k", explode(sequence(lit(1), n_words - 1)))
        .select(
            "lang",
            "phrase",
            "a",
            "k",
            slice_phrase(1, k).alias("l_part"),
            slice_phrase(k + 1, n_words - k).alias("r_part"),
        )
    )
    for side in "lr":
        splits = skew_join(splits, select_counts_as(side), ["lang", f"{side}_part"])
    score = expr(
        f"(1000 * {to_decimal('a')} * {to_decimal('n')}) DIV ({to_decimal('l')} * {to_decimal('r')})"
    )
    min_score_split = F.min(struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = (
        skew_join(splits, counts.totals, ["lang"])
        .groupBy("lang", "phrase", "a", "n")
        .agg(min_score_split)
    )
    order = [col("cut.score").desc(), col("a").desc(), "phrase"]
    ranked = top_k(scored, ["lang"], order, top_n, "rank")
    columns = [
        "lang",
        col("rank").cast("long"),
        "phrase",
        "a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    ]
    scratch = StepScratch(
        scored.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": str(top_n)},
    )
    return scratch.table(ranked.select(*columns))


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-language shards with their distinct words, word counts and dictionary-encoded text."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = (
                batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.string())
            )
            for rows in slice_texts_by_bytes(texts, _SHARD_BYTES):
                data, _ = from_binary_array(
                    pc.binary_join_element_wise(texts[rows], "", "."), np.uint8
                )
                normalised = (
                    data.tobytes()
                    .translate(_CLAUSE_TRANSLATION_TABLE)
                    .replace(b".", b" . ")
                )
                words, codes, _ = split_words(pa.array([normalised]).view(pa.string()))
                counts = np.bincount(codes)
                # The clause delimiter is not a word. A zero count keeps it infrequent, so it ends phrases as rare words do.
                counts[codes[-1]] = 0
                offsets = np.array([0, len(words)])
                yield pa.record_batch(
                    [
                        pa.repeat(lang, 1),
                        to_list_array(words, offsets),
                        to_list_array(counts, offsets),
                        [codes.tobytes()],
                    ],
                    ["lang", "words", "counts", "codes"],
                )


def _lookup_vocabulary_ids(
    shards: DataFrame, vocabulary: DataFrame, words_per_task: int
) -> DataFrame:
    """Map each shard's ``frequent`` word codes to vocabulary ids (``numbers``), with one row per shard and bucket.

    The vocabulary and each shard's word list are hashed into buckets that fit in a task. Shards are salted and
    each vocabulary bucket is replicated per salt, which avoids skew even for a word that appears in every shard.
    """
    n_buckets = max(1, math.ceil(4 * vocabulary.count() / words_per_task))
    n_shard_words = shards.agg(F.sum(size("counts"))).first()[0] or 1
    n_salts = math.ceil(n_shard_words / words_per_task / n_buckets)

    def hash_to_bucket(word: Column) -> Column:
        return pmod(xxhash64(word), lit(n_buckets))

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            buckets = shard["sections"].flatten().to_numpy()
            codes = np.argsort(buckets, kind="stable").astype(np.int32)
            bucket_ids, sizes = np.unique(buckets, return_counts=True)
            list_columns = {
                "codes": codes,
                "words": shard["words"].flatten().take(codes),
            }
            yield pa.record_batch(
                {
                    name: pa.repeat(shard[name][0], len(bucket_ids))
                    for name in ("shard", "lang")
                }
                | {"section": bucket_ids}
                | {
                    name: to_list_array(values, lengths_to_offsets(sizes))
                    for name, values in list_columns.items()
                }
            )

    def lookup_ids(shard_words: pa.Table, bucket: pa.Table) -> pa.Table:
        indices = pc.index_in(
            pc.list_flatten(shard_words["words"]), bucket["word"].combine_chunks()
        ).combine_chunks()
        matched = np.flatnonzero(indices.is_valid())
        offsets = np.searchsorted(
            matched,
            lengths_to_offsets(pc.list_value_length(shard_words["words"]).to_numpy()),
        )
        codes = pc.list_flatten(shard_words["codes"]).take(matched)
        numbers = bucket["number"].take(indices.drop_null())
        list_columns = {
            "frequent": codes.combine_chunks(),
            "numbers": numbers.combine_chunks(),
        }
        return pa.table(
            {
                "of_shard": shard_words["shard"],
                **{
                    name: to_list_array(values, offsets)
                    for name, values in list_columns.items()
                },
            }
        )

    word_lists = shards.select(
        "shard", "lang", "words", transform("words", hash_to_bucket).alias("sections")
    )
    shard_buckets = word_lists.mapInArrow(
        split_by_bucket,
        "shard long, lang string, section long, codes array<int>, words array<string>",
    )
    shard_buckets = shard_buckets.withColumn(
        "copy", pmod(F.hash("shard"), lit(n_salts))
    )
    salt = explode(sequence(lit(0), lit(n_salts - 1)))
    vocab_buckets = (
        vocabulary.drop("count")
        .withColumn("section", hash_to_bucket(col("word")))
        .withColumn("copy", salt)
    )
    cogrouped = shard_buckets.groupBy("lang", "section", "copy").cogroup(
        vocab_buckets.groupBy("lang", "section", "copy")
    )
    return cogrouped.applyInArrow(
        lookup_ids, "of_shard long, frequent array<int>, numbers array<long>"
    )


def _reencode_shard(
    shard: pa.Table, id_mappings: pa.Table, max_words: int, stride: int
) -> pa.Table:
    """Re-encode a shard's frequent words against the vocabulary, drop isolated ones, and sample its phrase hashes."""
    codes = np.frombuffer(shard["codes"][0].as_buffer(), np.int32)
    frequent_codes, numbers = (
        pc.list_flatten(id_mappings[name]).to_numpy()
        for name in ("frequent", "numbers")
    )
    new_codes = np.zeros(codes.max() + 1, np.int32)
    new_codes[frequent_codes] = np.arange(1, len(frequent_codes) + 1)
    codes = new_codes[codes]
    numbers = np.append(END_SYMBOL, numbers)
    starts_bigram = np.append((codes[:-1] > 0) & (codes[1:] > 0), False)
    in_bigram = starts_bigram | np.roll(starts_bigram, 1)
    codes = np.where(in_bigram, codes, 0)[in_bigram | np.roll(in_bigram, 1)]

    starts = _suffix_starts(codes)
    sampled_starts = starts[
        np.random.default_rng(len(codes)).random(len(starts)) * stride < 1
    ]
    suffixes = numbers[_suffixes(codes, sampled_starts, max_words)]
    sample = _prefix_hashes(suffixes)[1:][suffixes[1:] != END_SYMBOL].view(np.int64)
    columns = {
        "numbers": [numbers.tobytes()],
        "codes": [codes.tobytes()],
        "n_suffixes": [len(starts)],
    }
    return pa.table(
        {**columns, "sample": to_list_array(sample, np.array([0, len(sample)]))}
    )


def _count_suffixes(
    corpus: DataFrame, min_count: int, max_words: int, partition_size: int, stride: int
) -> DataFrame:
    """Return the frequent multi-word phrases as vocabulary ids (``numbers``) with their ``count``."""
    n_partitions = max(
        1, math.ceil((corpus.agg(F.sum("n_suffixes")).first()[0] or 0) / partition_size)
    )
    sample_counts = (
        corpus.select(explode("sample").alias("hash")).groupBy("hash").count()
    )
    hot_hashes = sample_counts.filter(
        4 * stride * col("count") > partition_size
    ).select(shiftrightunsigned("hash", 64 - _MARK_BITS))
    hot_broadcast = corpus.sparkSession.sparkContext.broadcast(
        hot_hashes.distinct().toArrow()[0].to_numpy().astype(np.uint32)
    )

    def iter_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[_Suffixes]:
        hot_bitmap = np.zeros(1 << _MARK_BITS, bool)
        hot_bitmap[hot_broadcast.value] = True
        for batch in batches:
            for numbers, codes in zip(batch["numbers"], batch["codes"]):
                shard = np.frombuffer(numbers.as_buffer(), np.int64), np.frombuffer(
                    codes.as_buffer(), np.int32
                )
                yield _Suffixes(*shard, max_words, hot_bitmap)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (suffixes.parcels(n_partitions) for suffixes in iter_suffixes(batches))

    def count_hot_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (suffixes.hot_counts() for suffixes in iter_suffixes(batches))

    def count_partition(blocks: pa.Table) -> pa.Table:
        decompressed = (
            np.frombuffer(zstandard.decompress(block.as_buffer()), np.int64)
            for block in blocks["parcel"]
        )
        rows = np.concatenate(
            [block.reshape(max_words + 2, -1) for block in decompressed], axis=1
        )
        # Each key starts with the number of words it was partitioned by. Shorter prefixes are hot and counted separately.
        pointer, length, count = find_frequent_prefixes(rows[1:], rows[0], min_count)
        is_complete = length - 1 >= rows[1, pointer]
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    rows[2:, pointer[is_complete]],
                    length[is_complete] - 1,
                    count[is_complete],
                )
            ]
        )

    shards = corpus.select("numbers", "codes")
    partition_counts = (
        shards.mapInArrow(partition_suffixes, "route long, parcel binary")
        .groupBy("route")
        .applyInArrow(count_partition, _PHRASE_COUNT_SCHEMA)
    )
    hot_counts = (
        shards.mapInArrow(count_hot_phrases, _PHRASE_COUNT_SCHEMA)
        .groupBy("numbers")
        .agg(F.sum("count").alias("count"))
    )
    return partition_counts.union(hot_counts.filter(col("count") >= min_count))


class _Suffixes:
    """A shard's suffixes of at least two words, each with the length of its hot prefix."""

    def __init__(
        self,
        numbers: np.ndarray,
        codes: np.ndarray,
        max_words: int,
        hot_bitmap: np.ndarray,
    ) -> None:
        self._words = numbers[_suffixes(codes, _suffix_starts(codes), max_words)]
        self._hashes = _prefix_hashes(self._words)
        is_hot = np.ones(self._words.shape[1], bool)
        self._n_hot = np.ones(len(is_hot), np.int64)
        for words, hashes in zip(self._words[1:], self._hashes[1:]):
            is_hot &= (words != END_SYMBOL) & hot_bitmap[
                hashes >> np.uint64(64 - _MARK_BITS)
            ]
            self._n_hot += is_hot

    def parcels(self, n_partitions: int) -> pa.RecordBatch:
        """Return one compressed block per partition, holding the suffixes that are longer than their hot prefix.

        Identical suffixes are pre-aggregated into one weighted entry before the shuffle.
        """
        indices = np.flatnonzero(self._n_hot < np.count_nonzero(self._words, axis=0))
        partition_ids = (
            self._hashes[self._n_hot[indices], indices] >> np.uint64(20)
        ) % np.uint64(n_partitions)
        order = np.argsort(
            partition_ids << np.uint64(32) | self._hashes[-1, indices] >> np.uint64(32)
        )
        indices = indices[order]
        partition_ids = partition_ids[order].astype(np.int64)
        words = self._words[:, indices]
        run_starts = np.flatnonzero(np.diff(words, prepend=END_SYMBOL).any(axis=0))
        rows = np.vstack(
            [
                np.diff(run_starts, append=len(indices)),
                self._n_hot[indices[run_starts]] + 1,
                words[:, run_starts],
            ]
        )
        partition_ids, starts = np.unique(partition_ids[run_starts], return_index=True)
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(rows[:, start:end].tobytes())
            for start, end in zip(starts, [*starts[1:], None])
        ]
        return pa.record_batch(
            {"route": partition_ids, "parcel": pa.array(blocks, pa.binary())}
        )

    def hot_counts(self) -> pa.RecordBatch:
        """Count the occurrences of each hot phrase in this shard."""
        indices = np.flatnonzero(self._n_hot > 1)
        keys = np.where(
            np.arange(len(self._words))[:, None] < self._n_hot[indices],
            self._words[:, indices],
            END_SYMBOL,
        )
        pointer, length, count = find_frequent_prefixes(
            keys, np.ones(len(indices), np.int64), 1
        )
        return _to_record_batch(
            keys[:, pointer[length > 1]], length[length > 1], count[length > 1]
        )


def _suffix_starts(codes: np.ndarray) -> np.ndarray:
    return np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))


def _suffixes(codes: np.ndarray, starts: np.ndarray, max_words: int) -> np.ndarray:
    """Return one column per start position with its next ``max_words`` codes, zero-padded after a phrase boundary."""
    columns = np.empty((max_words, len(starts)), codes.dtype)
    for depth in range(max_words):
        columns[depth] = codes[starts]
        starts = starts + (columns[depth] > 0)
    return columns


def _prefix_hashes(suffixes: np.ndarray) -> np.ndarray:
    """Return a hash of every prefix of every suffix."""
    hashes = suffixes.astype(np.uint64)
    for depth in range(len(hashes)):
        if depth:
            hashes[depth] += hashes[depth - 1]
        hashes[depth] ^= hashes[depth] >> np.uint64(29)
        hashes[depth] *= _HASH_MULTIPLIER
    return hashes


def _to_record_batch(
    suffixes: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    numbers = suffixes.T[np.arange(len(suffixes)) < lengths[:, None]]
    return pa.record_batch(
        {
            "numbers": to_list_array(numbers, lengths_to_offsets(lengths)),
            "count": counts,
        }
    )


def _decode_phrases(ngram_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each phrase's vocabulary ids with its ``lang`` and ``words``."""
    exploded = ngram_counts.select(
        "numbers", "count", posexplode("numbers").alias("place", "number")
    )
    words = sort_array(collect_list(struct("place", "word")))["word"].alias("words")
    decoded = skew_join(exploded, vocabulary.drop("count"), ["number"])
    return (
        decoded.groupBy("lang", "numbers", "count")
        .agg(words)
        .select("lang", "words", "count")
    )
