"""Word-based language identification with backoff to character n-grams.

The model is the log frequency of words, and of the character n-grams within words, in each
language (after Jauhiainen et al., "HeLI", 2016). A word seen in any language is scored by its own
frequencies. An out-of-vocabulary word is scored by the mean over its known 4-grams, backing off to
3-grams and so on down to unigrams if it has none. The prediction for a text is the language with
the highest total score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    when,
)

from shelfmark.llm.arrays import (
    RaggedArray,
    is_run_start,
    concat_ranges,
    splitmix64,
    window_hashes,
)
from shelfmark.llm.frames import (
    content_hash,
    configure_arrow_batch_size,
    with_temp_column,
    with_lookup,
    coerce_text,
)
from shelfmark.llm.words import (
    code_points,
    hash_words,
    letter_table,
    extract_letter_words,
    text_batch_slices,
)
from shelfmark.operators.bounds import broadcast_if_small
from shelfmark.sources.storage import store

UNDETERMINED = "und"
MIN_SCORE = 0.3

_WHOLE_WORD_ORDER = 0
_BYTES_AT_ONCE = 2**21
_LEVELS_PER_NAT = 64

# A feature missing from a language is treated as this much rarer than the model's rarest feature.
_ABSENCE_PENALTY = math.log(4)


def _hash_ngrams(words: pa.Array, order: int) -> RaggedArray:
    """Hash each word's character n-grams. For orders above 1, spaces mark the word boundaries."""
    lengths = np.asarray(pc.utf8_length(words), np.int64)
    letters = RaggedArray.of_lengths(
        code_points(RaggedArray.of_strings(words).values), lengths
    )
    if order > 1:
        letters = letters.padded(lengths + 2, ord(" "), before=1)
    counts = np.maximum(letters.lengths - order + 1, 0)
    hashes = window_hashes(splitmix64(letters.values), order)
    return RaggedArray.of_lengths(
        hashes[concat_ranges(letters.offsets[:-1], counts)].view(np.int64), counts
    )


def _extract_features(words: pa.Array, order: int) -> RaggedArray:
    if order == _WHOLE_WORD_ORDER:
        return RaggedArray(hash_words(words).view(np.int64), np.arange(len(words) + 1))
    return _hash_ngrams(words, order)


def _sum_word_scores(scores: np.ndarray, codes: RaggedArray) -> np.ndarray:
    """Return one row per text: per-language score totals, scored word count, total word count."""
    totals = np.zeros((len(codes), len(scores) + 2))
    nonempty_rows = np.flatnonzero(codes.lengths)
    starts = codes.offsets[nonempty_rows]
    for column, word_values in enumerate([*scores, scores.any(axis=0)]):
        totals[nonempty_rows, column] = np.add.reduceat(
            word_values.astype(float)[codes.values], starts
        )
    totals[:, -1] = codes.lengths
    return totals


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log frequencies of each known feature.

    ``speakers`` holds the indices of the languages each feature occurs in. ``gains`` holds the
    corresponding log frequencies minus that of a missing feature, so a missing feature scores 0.
    If the arrays hold only the frequent features, ``table`` has the ``gain`` of every ``feature``
    by ``order`` and ``lang``. The methods use only the arrays; :func:`identify_languages` and
    :func:`filter_identified` use the full model.
    """

    languages: list[str]
    max_order: int
    features: pd.Index
    speakers: RaggedArray
    gains: np.ndarray
    letters: np.ndarray
    table: DataFrame | None = None

    @property
    def orders(self) -> list[int]:
        """The backoff sequence: whole words, then n-grams from longest to shortest."""
        return [_WHOLE_WORD_ORDER, *range(self.max_order, 0, -1)]

    def score_words(self, words: pa.Array, back_off: bool = True) -> np.ndarray:
        """Return a languages-by-words score matrix. Words with no known features score 0."""
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        unscored = np.arange(len(words))
        for order in self.orders if back_off else [_WHOLE_WORD_ORDER]:
            features = _extract_features(words.take(unscored), order)
            feature_indices = self.features.get_indexer(features.values)
            known = RaggedArray(feature_indices, features.offsets).keep(
                feature_indices >= 0
            )
            starts = self.speakers.offsets[known.values]
            n_entries = self.speakers.offsets[known.values + 1] - starts
            entries = concat_ranges(starts, n_entries)
            word_indices = np.repeat(known.owners, n_entries)
            flat_indices = (
                self.speakers.values[entries] * len(words) + unscored[word_indices]
            )
            contributions = (
                self.gains[entries] / known.lengths.astype(np.float32)[word_indices]
            )
            np.add.at(scores.reshape(-1), flat_indices, contributions)
            unscored = unscored[known.lengths == 0]
        return scores

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and confidence for each text."""
        words = extract_letter_words(texts, self.letters)
        return self.decide(
            _sum_word_scores(self.score_words(words.vocabulary), words.codes)
        )

    def decide(self, totals: np.ndarray) -> pa.StructArray:
        """Return the predicted language and confidence for each :func:`_sum_word_scores` row."""
        labels = np.full(len(totals), UNDETERMINED, object)
        confidence = np.zeros(len(totals))
        nonempty_rows = np.flatnonzero(totals[:, -1])
        if len(nonempty_rows) and self.languages:
            scores, (n_scored, n_words) = (
                totals[nonempty_rows, :-2].T,
                totals[nonempty_rows, -2:].T,
            )
            # Words in a text are highly correlated, so evidence grows with sqrt(word count).
            odds = np.exp((scores - scores.max(axis=0)) / np.sqrt(n_words))
            labels[nonempty_rows] = np.array(self.languages, object)[
                scores.argmax(axis=0)
            ]
            confidence[nonempty_rows] = n_scored / n_words / odds.sum(axis=0)
        columns = [pa.array(labels, pa.string()), pa.array(confidence)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _count_words(labelled: DataFrame) -> DataFrame:
    letters = letter_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for batch_slice in text_batch_slices(texts, _BYTES_AT_ONCE):
                    words = extract_letter_words(texts[batch_slice], letters)
                    counts = np.bincount(
                        words.codes.values, minlength=len(words.vocabulary)
                    )
                    columns = [
                        pa.repeat(language, len(counts)),
                        words.vocabulary,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "word", "n"]).filter(
                        counts > 0
                    )

    texts = labelled.where(col("lang").isNotNull())
    texts = texts.select(col("lang").cast("string"), coerce_text().alias("text"))
    counts = texts.mapInArrow(count_partition, "lang string, word string, n long")
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _count_features(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Count words and n-grams by hash. N-grams are extracted from distinct words, not texts."""
    keys = ["lang", "order", "feature"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(max_order + 1):
                features = _extract_features(batch["word"], order)
                rows = pa.table(batch.select(["lang", "n"])).take(features.owners)
                rows = rows.append_column("feature", pa.array(features.values))
                groups = rows.group_by(["lang", "feature"], use_threads=False)
                sums = groups.aggregate([("n", "sum")])
                sums = sums.append_column("order", pa.repeat(order, len(sums)))
                yield from sums.select([*keys, "n_sum"]).to_batches()

    counts = word_counts.mapInArrow(
        count_partition, "lang string, order long, feature long, n_sum long"
    )
    return counts.groupBy(*keys).agg(F.sum("n_sum").alias("n"))


def _select_top_entries(
    frequencies: DataFrame, frequency_col: str, limit: int
) -> DataFrame:
    """Select at most ``limit`` of the most frequent entries, using a histogram for the cutoff."""
    bucket = floor(-col(frequency_col) * _LEVELS_PER_NAT)
    histogram = sorted(frequencies.groupBy(bucket).count().collect())
    cumulative_counts = accumulate(count for _, count in histogram)
    top_buckets = [
        row[0]
        for row, total in zip(histogram, cumulative_counts, strict=True)
        if total <= limit
    ]
    return frequencies.where(bucket <= max(top_buckets, default=-1))


def _select_top_features(frequencies: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` entries, ranking features by their top frequency in any language.

    A selected feature keeps its entries for all languages.
    """
    candidates = _select_top_entries(frequencies, "log_frequency", limit).select(
        "feature"
    )
    max_frequency = F.max("log_frequency").over(Window.partitionBy("feature"))
    entries = frequencies.join(broadcast(candidates), "feature", "semi").withColumn(
        "best", max_frequency
    )
    return _select_top_entries(store(entries, "language-frequent"), "best", limit)


def fit_language_profiles(
    labelled: DataFrame, *, max_order: int = 4, max_entries: int = 500_000
) -> LanguageProfiles:
    """Fit profiles from word and n-gram counts in the full ``text`` of rows with non-null ``lang``.

    The model keeps every (feature, language) pair. At most ``max_entries`` of them are collected
    and sent to tasks. The rest are looked up with joins, which gives the same results.
    """
    configure_arrow_batch_size(labelled)
    counts = store(
        _count_features(_count_words(labelled), max_order), "language-counts"
    )
    totals = store(
        counts.groupBy("lang", "order").agg(F.sum("n").alias("total")), "language-sizes"
    )
    frequencies = counts.join(broadcast_if_small(totals), ["lang", "order"]).select(
        "order", "feature", "lang", log(col("n") / col("total")).alias("log_frequency")
    )
    n_entries, min_log_frequency = frequencies.agg(
        F.count("*"), F.min("log_frequency")
    ).first()
    missing_log_frequency = (min_log_frequency or 0) - _ABSENCE_PENALTY
    gain = (col("log_frequency") - missing_log_frequency).cast("float").alias("gain")
    fits_in_memory = n_entries <= max_entries
    selected = (
        frequencies
        if fits_in_memory
        else _select_top_features(frequencies, max_entries)
    )
    entries = (
        selected.select("feature", "lang", "log_frequency").toArrow().sort_by("feature")
    )

    languages = sorted(
        row.lang for row in totals.where(col("order") == _WHOLE_WORD_ORDER).collect()
    )
    language_indices = np.asarray(
        pc.index_in(entries["lang"], pa.array(languages, pa.string())), np.int64
    )
    features = np.asarray(entries["feature"])
    log_frequencies = np.asarray(entries["log_frequency"])
    starts = np.flatnonzero(is_run_start(features))
    return LanguageProfiles(
        languages=languages,
        max_order=max_order,
        features=pd.Index(features[starts]),
        speakers=RaggedArray(language_indices, np.append(starts, len(features))),
        gains=(log_frequencies - missing_log_frequency).astype(np.float32),
        letters=letter_table(),
        table=(
            None
            if fits_in_memory
            else frequencies.select("order", "feature", "lang", gain)
        ),
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    @arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_batch_slices(texts, _BYTES_AT_ONCE):
                yield profiles.identify(texts[batch_slice])

    return identify(coerce_text())


def _score_frequent_words(
    documents: DataFrame, local_profiles: LanguageProfiles
) -> DataFrame:
    """Return each row's text ``key``, frequent-word totals (``tally``) and ``rare`` words."""

    @arrow_udf("tally array<double>, rare array<string>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_batch_slices(texts, _BYTES_AT_ONCE):
                words = extract_letter_words(texts[batch_slice], local_profiles.letters)
                scores = local_profiles.score_words(words.vocabulary, back_off=False)
                totals = pa.array(
                    list(_sum_word_scores(scores, words.codes)), pa.list_(pa.float64())
                )
                codes = words.codes.keep(
                    ~scores.any(axis=0)[words.codes.values]
                ).to_lists()
                rare_words = pa.ListArray.from_arrays(
                    codes.offsets, words.vocabulary.take(codes.values)
                )
                yield pa.StructArray.from_arrays(
                    [totals, rare_words], ["tally", "rare"]
                )

    df = documents.select(
        content_hash(coerce_text()).alias("key"), coerce_text().alias("text")
    )
    df = df.select("key", score_texts("text").alias("words")).select("key", "words.*")
    return store(df.withColumn("row", monotonically_increasing_id()), "language-texts")


def _score_by_order(
    words: DataFrame, profiles: LanguageProfiles, order: int
) -> DataFrame:
    """Return each word's mean ``scores`` over its known features of ``order``, or null if none."""

    @arrow_udf("array<long>")
    def hash_features(word_batch: pa.Array) -> pa.Array:
        return _extract_features(word_batch, order).to_lists()

    entries = profiles.table.where(col("order") == order).drop("order")
    features = words.select(
        "word", posexplode_outer(hash_features("word")).alias("place", "feature")
    )
    n_known = size(collect_set(when(col("gain").isNotNull(), col("place"))))
    means = [
        F.sum(when(col("lang") == language, col("gain")).otherwise(0)) / n_known
        for language in profiles.languages
    ]
    scores = when(n_known > 0, array(*means).cast("array<float>")).alias("scores")
    matched = features.join(broadcast_if_small(entries), "feature", "left")
    return store(matched.groupBy("word").agg(scores), "language-words")


def _score_rare_words(words: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``scores`` for each distinct ``word`` with a known feature in the full model."""
    scored = []
    for order in profiles.orders:
        order_scores = _score_by_order(words, profiles, order)
        scored.append(order_scores.where(col("scores").isNotNull()))
        words = order_scores.where(col("scores").isNull())
        if words.isEmpty():
            break
    return reduce(DataFrame.unionByName, scored)


def _predict_with_joins(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``lang_pred`` and ``score`` for each text ``key``. Only rare words are shuffled."""
    local_profiles = replace(profiles, table=None)
    n_languages = len(profiles.languages)

    @arrow_udf("lang_pred string, score double")
    def predict(totals: pa.Array) -> pa.Array:
        return local_profiles.decide(
            RaggedArray.of_lists(totals).values.reshape(-1, n_languages + 2)
        )

    texts = _score_frequent_words(documents, local_profiles)
    rare_words = texts.select("row", explode("rare").alias("word"))
    scores = _score_rare_words(rare_words.select("word").distinct(), profiles)
    # A rare word increments the scored word count. The total word count already includes it.
    increment = concat("scores", array(lit(1.0), lit(0.0))).alias("tally")
    elementwise_sum = array(*(F.sum(col("tally")[i]) for i in range(n_languages + 2)))
    totals = (
        rare_words.join(scores, "word")
        .select("row", increment)
        .unionByName(texts.select("row", "tally"))
        .groupBy("row")
        .agg(elementwise_sum.alias("tally"))
        .join(texts.select("row", "key"), "row")
        .dropDuplicates(["key"])
    )
    predictions = totals.select("key", predict("tally").alias("guess")).select(
        "key", "guess.*"
    )
    return store(predictions, "language-guesses")


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score``, based only on the full ``text``.

    The score, from 0 to 1, is the top language's softmax probability times the fraction of words
    the model could score. Ties go to the first language by name, so a text in an unknown script
    gets that language with score 0. The result is ``und`` with score 0 if the text is null or has
    no letters, or if the model has no languages. Duplicate rows are kept and other columns pass
    through. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    def unpack_prediction(df: DataFrame, prediction: Column) -> DataFrame:
        return df.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def join_predictions(df: DataFrame, key: Column) -> DataFrame:
        return with_lookup(
            df, key, _predict_with_joins(documents, profiles), unpack_prediction
        )

    configure_arrow_batch_size(documents)
    if profiles.table is None:
        return with_temp_column(
            documents, _predict_language(profiles), unpack_prediction
        )
    return with_temp_column(documents, content_hash(coerce_text()), join_predictions)


def filter_identified(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents whose language score exceeds ``min_score``, with columns unchanged.

    A model with no languages cannot score texts, so every text containing a letter is kept.
    """
    if not profiles.languages:
        return documents.where(coerce_text().rlike(r"\p{L}"))
    configure_arrow_batch_size(documents)
    if profiles.table is None:
        return documents.where(_predict_language(profiles)["score"] > min_score)
    rejected_keys = (
        _predict_with_joins(documents, profiles)
        .where(col("score") <= min_score)
        .select("key")
    )
    return with_lookup(
        documents,
        content_hash(coerce_text()),
        rejected_keys,
        lambda df, match: df.where(match.isNull()),
    )
