"""A hidden Markov language model, trained on the corpus with Baum-Welch and used to score it.

Hidden states emit *symbols*: one per frequent word, one per word shape for rarer words, and one for
out-of-vocabulary words. Each symbol then emits one of its words in proportion to the word's smoothed count. This
keeps the broadcast parameters at a fixed size, while the full word counts stay in a table and are joined. With one
state the model reduces to the smoothed unigram model, which is also reported as a baseline.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)

from foliolake.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    to_list_array,
    concat_ranges,
    slice_by_weight,
    split_batches_by_bytes,
    split_words,
)
from foliolake.llm.columns import text_or_empty
from foliolake.llm.hmm import Hmm, expected_counts, log10_likelihoods
from foliolake.llm.storage import StepScratch

SMOOTHING = 0.1

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""
_UNKNOWN_SYMBOL = 0
_N_SHAPES = 2048
_MAX_FREQUENT_WORD_LENGTH = 64
_SHARD_BYTES = 8 << 20
_TOKENS_PER_BATCH = 250_000
_SHARD_SCHEMA = "doc_ids array<long>, words array<string>, counts array<long>, held_out binary, lengths binary, codes binary"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Alphabet:
    """Maps vocabulary words to symbol IDs. The unknown symbol comes first, then word shapes, then ``frequent`` words."""

    frequent: pa.Array

    @property
    def size(self) -> int:
        return 1 + _N_SHAPES + len(self.frequent)

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return each word's symbol ID, falling back to its shape if the word is not frequent.

        A shape is a hash of the first byte and the last two, which are good indicators of language and part of speech.
        """
        data, offsets = from_binary_array(words, np.uint8)
        data = np.append(data, 0).astype(np.int32)
        start = offsets[:-1]
        end = offsets[1:]
        shape_hashes = (
            data[start] * 257 + data[np.maximum(end - 2, start)]
        ) * 263 + data[np.maximum(end - 1, start)]
        shape_hashes[start == end] = 0
        frequent_index = pc.index_in(words, self.frequent).fill_null(-1).to_numpy()
        return 1 + np.where(
            frequent_index < 0, shape_hashes % _N_SHAPES, _N_SHAPES + frequent_index
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds every training ``word`` with its count ``n`` and its ``symbol``.

    ``mass`` is the total smoothed count per symbol.
    """

    vocabulary: DataFrame
    train_tokens: int
    mass: np.ndarray
    hmm: Hmm


def encode_corpus(documents: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Tokenize the documents once into a table of dictionary-encoded shards, used for both training and scoring.

    Documents where ``held_out`` is true are scored but excluded from training. Null is treated as false.
    """

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SHARD_BYTES):
            words, codes, offsets = split_words(pc.ascii_lower(batch["text"]))
            codes = np.insert(codes, offsets[1:], len(words)).astype(np.int32)
            lengths = np.diff(offsets) + 1
            words = pa.concat_arrays([words, pa.array([_END_TOKEN])])
            is_held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                codes[np.repeat(~is_held_out, lengths)], minlength=len(words)
            )
            list_columns = {
                "doc_ids": batch["doc_id"],
                "words": words,
                "counts": counts,
            }
            binary_columns = {
                "held_out": is_held_out,
                "lengths": lengths,
                "codes": codes,
            }
            yield pa.record_batch(
                {
                    name: to_list_array(values, np.array([0, len(values)]))
                    for name, values in list_columns.items()
                }
                | {name: [values.tobytes()] for name, values in binary_columns.items()}
            )

    held_out_flag = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = documents.select(
        col("doc_id").cast("long"), held_out_flag, text_or_empty()
    ).toDF("doc_id", "held_out", "text")
    shards = texts.mapInArrow(encode_shards, _SHARD_SCHEMA).withColumn(
        "shard", monotonically_increasing_id()
    )
    return StepScratch(documents.sparkSession).table(shards)


def train_model(
    corpus: DataFrame,
    n_states: int = 8,
    n_iterations: int = 5,
    n_frequent: int = 16_000,
    seed: int = 0,
) -> LanguageModel:
    """Train the model on every token of the documents that are not held out.

    Each document is a single sequence regardless of length; the backward pass stores one value per state and token.
    With no training data, every word maps to the unknown symbol and has probability 1.
    """
    shard_counts = (
        corpus.select(inline(arrays_zip("words", "counts")))
        .toDF("word", "n")
        .filter(col("n") > 0)
    )
    scratch = StepScratch(corpus.sparkSession)
    word_counts = scratch.table(shard_counts.groupBy("word").agg(F.sum("n").alias("n")))
    alphabet = Alphabet(
        pa.array(frequent_words(word_counts, n_frequent, scratch), pa.string())
    )

    def to_symbols(words: pa.Array) -> pa.Array:
        return pa.array(alphabet.symbols(words))

    vocabulary = StepScratch(corpus.sparkSession).table(
        word_counts.withColumn("symbol", arrow_udf(to_symbols, "long")("word"))
    )
    scratch.clear()
    n_tokens, n_words = np.zeros((2, alphabet.size), np.int64)
    for symbol, token_count, word_count in (
        vocabulary.groupBy("symbol").agg(F.sum("n"), count("*")).collect()
    ):
        n_tokens[symbol], n_words[symbol] = token_count, word_count
    n_words[_UNKNOWN_SYMBOL] = 1
    mass = n_tokens + SMOOTHING * n_words

    # Start with strong self-transitions and randomly perturbed emissions so that states quickly specialize by text type.
    emission_noise = np.random.default_rng(seed).lognormal(
        size=(n_states, alphabet.size)
    )
    hmm = _normalize_counts(
        Hmm(
            np.ones(n_states),
            1 + 20 * n_states * np.eye(n_states),
            mass * emission_noise,
        )
    )
    for _ in range(n_iterations):
        counts = _run_e_step(corpus, alphabet, hmm)
        state_weights = counts.emission.sum(axis=1, keepdims=True) + 1
        emission = (
            counts.emission + state_weights / state_weights.sum() * SMOOTHING * n_words
        )
        hmm = _normalize_counts(
            Hmm(counts.start + SMOOTHING, counts.transition + SMOOTHING, emission)
        )
    return LanguageModel(vocabulary, int(n_tokens.sum()), mass, hmm)


def frequent_words(
    word_counts: DataFrame, n_words: int, scratch: StepScratch
) -> list[str]:
    """Return the top ``n_words`` words by count ``n``, breaking ties by ``word`` and excluding overly long words.

    A plain top-k would collect ``n_words`` rows from every task. Instead, a log-scale histogram of the counts (eight
    buckets per doubling) gives a minimum count to prefilter on, and only the final result is collected.
    """
    candidates = word_counts.filter(octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    histogram = (
        candidates.groupBy(floor(8 * log2("n"))).agg(F.min("n"), count("*")).collect()
    )
    min_count, cumulative_words = 0, 0
    for _, min_count, bucket_size in sorted(histogram, reverse=True):
        cumulative_words += bucket_size
        if cumulative_words >= n_words:
            break
    top_words = scratch.table(
        candidates.filter(col("n") >= min_count)
        .orderBy(col("n").desc(), "word")
        .limit(n_words)
    )
    return [
        row["word"]
        for row in sorted(top_words.collect(), key=lambda row: (-row["n"], row["word"]))
    ]


def score_corpus(corpus: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document, with the log10 probability of its full text as ``score``.

    The other columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens``, ``base_score`` (the unigram baseline) and ``perplexity``. A null or empty text consists of
    the end token only. Rows are not deduplicated for either training or scoring.
    """
    broadcast_hmm = corpus.sparkSession.sparkContext.broadcast(tuple(model.hmm))
    mass = model.mass
    train_tokens = model.train_tokens

    def score_shard(shard: pa.Table, known_words: pa.Table) -> pa.Table:
        codes, lengths, is_held_out = _unpack_shard(shard)
        offsets = lengths_to_offsets(lengths)
        word_indices = known_words["place"].to_numpy()
        counts = np.zeros(codes.max() + 1)
        symbols = np.full(codes.max() + 1, _UNKNOWN_SYMBOL)
        counts[word_indices], symbols[word_indices] = (
            known_words["n"].to_numpy(),
            known_words["symbol"].to_numpy(),
        )

        def sum_by_document(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values[codes], offsets[:-1])

        symbol_log_likelihoods = log10_likelihoods(
            Hmm(*broadcast_hmm.value), symbols[codes], offsets
        )
        return pa.table(
            {
                "doc_id": shard["doc_ids"][0].values,
                "held_out": is_held_out,
                "n_tokens": lengths,
                "n_known": sum_by_document((counts > 0).astype(np.int64)),
                "train_tokens": np.full(len(lengths), train_tokens),
                "base_score": sum_by_document(
                    np.log10((counts + SMOOTHING) / mass.sum())
                ),
                "score": symbol_log_likelihoods
                + sum_by_document(np.log10((counts + SMOOTHING) / mass[symbols])),
            }
        )

    words = corpus.select(
        col("shard").alias("of_shard"), posexplode("words").alias("place", "word")
    )
    # Materialize the vocabulary join so that its shuffle data is released before the token shuffle starts.
    known_words = StepScratch(corpus.sparkSession).table(
        words.join(model.vocabulary, "word").drop("word")
    )
    tokens = corpus.drop("words", "counts")
    scored = (
        tokens.groupBy("shard")
        .cogroup(known_words.groupBy("of_shard"))
        .applyInArrow(score_shard, _SCORES_SCHEMA)
    )
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _run_e_step(corpus: DataFrame, alphabet: Alphabet, hmm: Hmm) -> Hmm:
    """Run one E-step: compute expected counts per partition, then sum them by count-matrix column."""
    broadcast_hmm = corpus.sparkSession.sparkContext.broadcast(
        [param.astype(np.float32) for param in hmm]
    )
    n_states = len(hmm.start)
    n_columns = 1 + n_states + alphabet.size
    state_cols = [f"state_{state}" for state in range(n_states)]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_states, n_columns))
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            for symbols, offsets in _training_sequences(shard, alphabet):
                totals += np.column_stack(
                    expected_counts(Hmm(*broadcast_hmm.value), symbols, offsets)
                )
        nonzero_columns = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_columns, *totals[:, nonzero_columns]], ["column", *state_cols]
        )

    schema = ", ".join(["column long", *(f"{name} double" for name in state_cols)])
    partial_counts = corpus.select("held_out", "lengths", "codes", "words").mapInArrow(
        accumulate_counts, schema
    )
    summed = (
        partial_counts.groupBy("column")
        .agg(*[F.sum(name).alias(name) for name in state_cols])
        .toArrow()
    )
    broadcast_hmm.unpersist()
    totals = np.zeros((n_states, n_columns))
    totals[:, summed["column"].to_numpy()] = [
        summed[name].to_numpy() for name in state_cols
    ]
    return Hmm(totals[:, 0], totals[:, 1 : 1 + n_states], totals[:, 1 + n_states :])


def _training_sequences(
    shard: pa.RecordBatch, alphabet: Alphabet
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the symbols and offsets of the shard's training documents, in batches of a few hundred of similar length."""
    codes, lengths, is_held_out = _unpack_shard(shard)
    symbols = alphabet.symbols(shard["words"][0].values)
    starts = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    rows = longest_first[~is_held_out[longest_first]]
    for batch_slice in slice_by_weight(lengths[rows], _TOKENS_PER_BATCH):
        yield symbols[
            codes[concat_ranges(starts[rows[batch_slice]], lengths[rows[batch_slice]])]
        ], lengths_to_offsets(lengths[rows[batch_slice]])


def _unpack_shard(shard: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Decode a shard's token codes (indices into its word list), document lengths and held-out flags."""
    dtypes = {"codes": np.int32, "lengths": np.int64, "held_out": bool}
    return [
        np.frombuffer(shard[name][0].as_buffer(), dtype)
        for name, dtype in dtypes.items()
    ]


def _normalize_counts(counts: Hmm) -> Hmm:
    return Hmm(
        *(
            param_counts / param_counts.sum(axis=-1, keepdims=True)
            for param_counts in counts
        )
    )
