"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The model (:mod:`shelfmark.llm.text_cnn`) is trained on a bounded sample of labelled documents. It
scores every document without a shuffle, and thresholds are calibrated on all labelled documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfmark.llm.arrays import RaggedArray
from shelfmark.llm.frames import with_lookup, coerce_text
from shelfmark.llm.text_cnn import TextCnnConfig, TextCnn, train, word_keys
from shelfmark.llm.words import letter_table, extract_letter_words, text_batch_slices
from shelfmark.sources.storage import store

DEFAULT_THRESHOLD = 0.3
DEFAULT_CNN_CONFIG = TextCnnConfig()

_BYTES_AT_ONCE = 2**21
_SCORE_STEPS = 100


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    is_toxic = F.max((col("toxic").cast("int") != 0).cast("int"))
    return valid_labels.groupBy("doc_id").agg(is_toxic.alias("toxic"))


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts, one per id, in ``doc_id`` hash (``lot``) order.

    Each class gets half of ``max_texts`` and half of ``max_bytes``.
    """
    hashed_labels = labels.withColumn("lot", xxhash64("doc_id"))
    non_toxic, toxic = (
        hashed_labels.filter(col("toxic") == label).orderBy("lot").limit(max_texts // 2)
        for label in (0, 1)
    )
    candidates = store(
        documents.select("doc_id", coerce_text().alias("text"))
        .join(broadcast(non_toxic.union(toxic)), "doc_id")
        .groupBy("toxic", "lot")
        .agg(F.min("text").alias("text"))
        .groupBy("toxic", "text")
        .agg(F.min("lot").alias("lot")),
        "toxicity-sample",
    )
    remaining_bytes = [max_bytes // 2] * 2
    selected_hashes = []
    for id_hash, label, size in sorted(
        candidates.select("lot", "toxic", octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(id_hash)
    selected = candidates.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    return candidates.join(broadcast(selected), "lot")


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct word keys and each text encoded as indices into them."""
    vocabularies, codes = [], []
    for chunk in text_batch_slices(texts, _BYTES_AT_ONCE):
        words = extract_letter_words(texts[chunk], letter_table())
        vocabularies.append(word_keys(words.vocabulary))
        codes.append(words.codes)
    keys = np.unique(np.concatenate([np.zeros(0, np.int64), *vocabularies]))
    encoded = RaggedArray.of_lengths(np.zeros(0, np.int32), [])
    for vocabulary, local_codes in zip(vocabularies, codes, strict=True):
        key_indices = np.searchsorted(keys, vocabulary).astype(np.int32)
        encoded = encoded.followed_by(
            RaggedArray(key_indices[local_codes.values], local_codes.offsets)
        )
    return keys, encoded


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_texts: int = 10_000,
    max_bytes: int = 2**25,
    settings: TextCnnConfig = DEFAULT_CNN_CONFIG,
) -> TextCnn:
    """Train the classifier on the ``text`` of documents listed in ``labels`` (doc_id, toxic).

    The sample is capped at ``max_texts`` labels and ``max_bytes`` of text, split equally between
    the classes. Sample weights restore the original class distribution. Texts are deduplicated.

    Labels with a null in either column are ignored, and conflicting labels resolve to toxic.
    If either class has no examples, the model gives every text the same score.
    """
    labels = store(_deduplicate_labels(labels), "toxicity-labels")
    class_sizes = dict(labels.groupBy("toxic").count().collect())
    sample = (
        _sample_training_texts(documents, labels, max_texts, max_bytes)
        .toArrow()
        .sort_by("lot")
    )
    keys, codes = _encode_texts(sample["text"].combine_chunks())
    targets = np.asarray(sample["toxic"])
    weights = np.array([class_sizes.get(label, 0) for label in (0, 1)])[targets]
    weights = weights / np.bincount(targets)[targets]
    return train(
        keys, codes, targets, weights * len(targets) / max(weights.sum(), 1), settings
    )


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, without a shuffle.

    Null text is scored as empty. Duplicate rows are preserved and other columns pass through
    unchanged, except that an existing ``score`` is overwritten.
    """
    char_classes = letter_table()

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_batch_slices(texts, _BYTES_AT_ONCE):
                words = extract_letter_words(texts[chunk], char_classes)
                yield pa.array(model.predict(word_keys(words.vocabulary), words.codes))

    return documents.withColumn("score", score(coerce_text()))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, *, min_examples: int = 10
) -> DataFrame:
    """Find the ``threshold`` per ``lang`` that maximises ``f1`` on its labels, in steps of 0.01.

    Ties go to the threshold closest to the default. Null languages and those with fewer than
    ``min_examples`` in either class are omitted. Scores are aggregated into per-language
    histograms, so skewed language distributions are safe.
    """
    labelled = scored.select("doc_id", "lang", "score").join(
        _deduplicate_labels(labels), "doc_id"
    )
    bucket = floor(col("score") * _SCORE_STEPS).alias("step")
    histogram = (
        labelled.filter(col("lang").isNotNull())
        .groupBy("lang", "toxic", bucket)
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    toxic = col("toxic") == 1
    flagged = col("step") >= col("cut")
    threshold = col("cut") / _SCORE_STEPS
    rank_key = struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    return (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(_SCORE_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(
            try_divide(
                2 * count_where(toxic & flagged),
                count_where(toxic) + count_where(flagged),
            ).alias("f1"),
            least(count_where(toxic), count_where(~toxic)).alias("examples"),
        )
        .filter(col("examples") >= min_examples)
        .groupBy("lang")
        .agg(max_by(threshold, rank_key).alias("threshold"), F.max("f1").alias("f1"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold`` (looked up by ``lang``, falling back to the default) and ``flagged``."""

    def apply_threshold(df: DataFrame, match: Column) -> DataFrame:
        threshold = coalesce(match["threshold"], lit(DEFAULT_THRESHOLD))
        return df.withColumns(
            {"threshold": threshold, "flagged": col("score") >= threshold}
        )

    lookup = store(
        thresholds.selectExpr("lang AS key", "threshold"), "toxicity-thresholds"
    )
    return with_lookup(scored, col("lang"), lookup, apply_threshold)
