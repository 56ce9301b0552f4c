"""Language identification with a string kernel.

The kernel counts the byte n-grams of length 1 to 4 that two texts have in common, normalized so that
self-similarity is 1. A one-vs-rest kernel ridge regression is solved in the span of a few hundred landmark
texts (the Nystrom method; Williams and Seeger, 2001). The landmarks and their coefficients are multiplied into
one weight matrix at training time, so scoring a batch is a single product with its n-gram presence matrix.

A long enough text contains nearly every n-gram, regardless of language. Long texts are therefore scored in
windows that cover the whole text, and the window scores are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from foliolake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    slice_texts_by_bytes,
    translate,
)
from foliolake.llm.columns import temp_column_name, text_or_empty
from foliolake.llm.storage import StepScratch

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 15
_WINDOW_BYTES = 16_384
_BATCH_ROWS = 128
_LETTER_PATTERN = r"\p{L}"
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained classifier. ``weights`` has one row per n-gram bucket and one column per entry in ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed from the ``text`` column only."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict(texts: pa.Array) -> pa.Array:
            raw_scores = np.concatenate(
                [
                    _predict_scores(texts[rows], broadcast_weights.value)
                    for rows in slice_texts_by_bytes(texts)
                ]
            )
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            undetermined_score = np.where(has_letter, -np.inf, np.inf)
            best_index = np.column_stack([raw_scores, undetermined_score]).argmax(
                axis=1
            )
            positive_scores = np.maximum(raw_scores, 0).astype(np.float64)
            score = (
                has_letter
                * positive_scores.max(axis=1, initial=0)
                / np.maximum(positive_scores.sum(axis=1), 1e-12)
            )
            return pa.StructArray.from_arrays(
                [labels.take(best_index), score], ["lang_pred", "score"]
            )

        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
        return arrow_udf(
            predict, "lang_pred string, score double"
        ).asNondeterministic()(text_or_empty())


def train_classifier(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    n_landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Train a classifier on the ``text`` and ``lang`` columns, using at most ``rows_per_language`` texts per language.

    Texts are sampled by hash, and ``n_landmarks`` of them, split evenly across languages, become the landmarks.
    Rows with a null language or no letters are excluded, and texts are deduplicated within each language.
    With no valid training rows, the classifier predicts ``und`` for every text.
    """
    spark = labelled.sparkSession
    valid_df = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    language_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(language for language, _ in language_counts)
    if not languages:
        return LanguageClassifier((), np.zeros((1 << _BUCKET_BITS, 0), np.float32))

    scratch = StepScratch(spark)
    sample = scratch.table(
        _sample_training_texts(valid_df, dict(language_counts), rows_per_language)
    )
    landmarks_df = sample.filter(
        col("place") <= max(1, n_landmarks // len(languages))
    ).orderBy("label", "place")
    packed_landmarks = pa.array(
        [bytes(row["presence"]) for row in landmarks_df.collect()]
    )
    gram, moments = _normal_equations(sample, packed_landmarks, len(languages))
    scratch.clear()

    landmarks = _l2_normalize(_unpack_bits(packed_landmarks))
    # Diagonal jitter keeps the system nonsingular when two landmarks have the same n-grams.
    penalty = ridge * (landmarks @ landmarks.T) + 1e-6 * np.eye(len(landmarks))
    coefficients = np.linalg.solve(gram + penalty, moments)
    return LanguageClassifier(languages, landmarks.T @ coefficients.astype(np.float32))


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share (0 to 1) of all positive regression outputs.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language that sorts first.
    """
    prediction_col = temp_column_name("prediction")
    predicted = documents.withColumn(
        prediction_col, classifier.prediction(documents.sparkSession)
    )
    return predicted.withColumns(
        {field: col(prediction_col)[field] for field in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language_score(
    documents: DataFrame, classifier: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows predicted to be in a known language with a score of at least ``min_score``. Adds no columns.

    If the classifier has no languages, only null texts and texts without letters are dropped.
    """
    if not classifier.languages:
        return documents.filter(col("text").rlike(_LETTER_PATTERN))
    prediction_col = temp_column_name("prediction")
    predicted = documents.withColumn(
        prediction_col, classifier.prediction(documents.sparkSession)
    )
    return predicted.filter(
        (col(prediction_col)["lang_pred"] != UNDETERMINED)
        & (col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def _sample_training_texts(
    valid_df: DataFrame, language_counts: dict[str, int], rows_per_language: int
) -> DataFrame:
    """Return the training sample as ``label``, ``place`` (rank within the language) and bit-packed ``presence``."""

    def pack_presence(texts: pa.Array) -> pa.Array:
        data, offsets = _normalize_texts(texts)
        packed = np.concatenate(
            [
                np.packbits(rows, axis=1)
                for rows in _ngram_presence_matrices(data, offsets[:-1], offsets[1:])
            ]
        )
        return to_binary_array(
            packed.ravel(), np.arange(len(texts) + 1) * packed.shape[1]
        )

    label = array_position(lit(list(language_counts)), col("lang"))
    # Downsample by hash first so that each language's window partition is only slightly larger than its final sample.
    sample_rates = lit(
        [
            1.25 * (rows_per_language + 100) / max(count, 1)
            for count in language_counts.values()
        ]
    )
    hash_fraction = pmod(xxhash64("text"), lit(2**52)) / 2**52
    downsampled = (
        valid_df.filter(hash_fraction < get(sample_rates, label - 1))
        .select((label - 1).alias("label"), "text")
        .distinct()
    )
    ranked = downsampled.withColumn(
        "place",
        row_number().over(Window.partitionBy("label").orderBy(hash_fraction, "text")),
    )
    sample = ranked.filter(col("place") <= rows_per_language)
    return sample.select(
        "label", "place", arrow_udf(pack_presence, "binary")("text").alias("presence")
    )


def _normal_equations(
    sample: DataFrame, packed_landmarks: pa.Array, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``K.T @ K`` and ``K.T @ Y`` summed over partitions, where ``K`` is the sample-by-landmark kernel matrix."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(packed_landmarks)
    n_landmarks = len(packed_landmarks)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = _l2_normalize(_unpack_bits(broadcast_landmarks.value))
        sums = np.zeros((n_landmarks, n_landmarks + n_languages))
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch[start : start + _BATCH_ROWS]
                kernels = (
                    _l2_normalize(_unpack_bits(rows["presence"])) @ landmarks.T
                ).astype(np.float64)
                sums += kernels.T @ np.column_stack(
                    [kernels, np.eye(n_languages)[rows["label"].to_numpy()]]
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    # Coalesce to at most eight partitions to bound the data collected to the driver, regardless of sample size.
    partial_sums = sample.coalesce(8).mapInArrow(accumulate, "sums binary").collect()
    sums = sum(np.frombuffer(row["sums"]) for row in partial_sums).reshape(
        n_landmarks, -1
    )
    return sums[:, :n_landmarks], sums[:, n_landmarks:]


def _predict_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each text's regression outputs, averaged over equal-sized windows that overlap so no n-gram is lost."""
    data, offsets = _normalize_texts(texts)
    lengths = np.diff(offsets)
    n_windows = -(-lengths // _WINDOW_BYTES)
    window_offsets = lengths_to_offsets(n_windows)
    row = offsets_to_row_indices(window_offsets)
    starts = (
        offsets[row]
        + lengths[row] * (np.arange(len(row)) - window_offsets[row]) // n_windows[row]
    )
    ends = np.minimum(
        starts + lengths[row] // n_windows[row] + _MAX_NGRAM_LENGTH, offsets[row + 1]
    )
    window_scores = np.concatenate(
        [
            _l2_normalize(presence) @ weights
            for presence in _ngram_presence_matrices(data, starts, ends)
        ]
    )
    return np.add.reduceat(window_scores, window_offsets[:-1]) / n_windows[:, None]


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad each text, replace ASCII non-letters with spaces, and return the bytes and offsets."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    return from_binary_array(translate(padded, _LETTER_TRANSLATION_TABLE), np.uint8)


def _ngram_presence_matrices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of boolean rows marking which hashed n-grams occur in each byte range."""
    for batch_start in range(0, len(starts), _BATCH_ROWS):
        batch_slice = slice(batch_start, batch_start + _BATCH_ROWS)
        presence = np.zeros((len(starts[batch_slice]), 1 << _BUCKET_BITS), bool)
        for row, start, end in zip(presence, starts[batch_slice], ends[batch_slice]):
            _mark_ngrams(row, data[start:end])
        yield presence


def _mark_ngrams(row: np.ndarray, text: np.ndarray) -> None:
    ngrams = text.astype(np.uint32)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        row[(ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)] = True
        ngrams = (ngrams[:-1] << 8) | text[length:]


def _unpack_bits(packed: pa.Array) -> np.ndarray:
    return (
        np.unpackbits(from_binary_array(packed, np.uint8)[0])
        .view(bool)
        .reshape(len(packed), -1)
    )


def _l2_normalize(presence: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm so that their dot products equal the kernel values."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence], dtype=np.float32)
    return np.multiply(presence, 1 / norms[:, None], dtype=np.float32)
