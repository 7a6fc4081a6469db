"""Model comparison on held-out data: feature variants, class weights and cross-validation.

The functions take examples as returned by :func:`shelfmark.models.training.split_corpus`:
``content``, a category and the ``split``. Inputs are read many times, so materialise them first.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from shelfmark.columns import CATEGORY, CONTENT
from shelfmark.concurrency import map_concurrently
from shelfmark.functions.text import tokenize
from shelfmark.models import features
from shelfmark.models.classifier import TextClassifier
from shelfmark.models.features import VOCAB_SIZE, assemble_content
from shelfmark.models.training import TrainingSet, select_labelled_content
from shelfmark.operators.evaluation import METRICS, weighted_metrics
from shelfmark.operators.sampling import TEST, assign_folds, get_train_test_sets
from shelfmark.operators.stop_words import StopWords, build_stop_word_table
from shelfmark.operators.tokens import explode_tokens
from shelfmark.sources.storage import materialize, store


class Hyperparameters(NamedTuple):
    """One parameter combination in the search grid."""

    vocab_size: int
    penalty: float


class TuningResult(NamedTuple):
    """Mean F1 across folds per combination, the best one, and its model refit on all rows."""

    scores: dict[Hyperparameters, float]
    chosen: Hyperparameters
    model: TextClassifier


def evaluate_model(
    model: TextClassifier, examples: DataFrame, *, label_col: str = CATEGORY
) -> DataFrame:
    """Return one row with the number of ``predictions`` and the four weighted metrics."""
    actual = col(label_col).cast("string").alias("actual")
    scored = model.predict(examples.select(CONTENT, actual))
    return weighted_metrics(scored, label_col="actual", prediction_col="predicted")


def train_and_evaluate(
    examples: DataFrame,
    stop_words: StopWords | None = None,
    *,
    vocab_size: int = VOCAB_SIZE,
    label_col: str = CATEGORY,
) -> tuple[TextClassifier, DataFrame]:
    """Fit on the training split. Return the model and a row of split sizes and test metrics."""
    train, test = get_train_test_sets(examples)
    training_set = TrainingSet.learn(
        train, stop_words, vocab_size=vocab_size, label_col=label_col
    )
    model = training_set.fit()
    train_rows = lit(training_set.size).cast("bigint")
    return model, evaluate_model(model, test, label_col=label_col).select(
        (train_rows + col("predictions")).alias("clean_rows"),
        train_rows.alias("train_rows"),
        col("predictions").alias("test_rows"),
        *METRICS,
    )


def compare_stop_word_removal(examples: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return test metrics and vocabulary stop word counts, with and without stop word removal."""
    spark = examples.sparkSession
    variants = {"filtered": stop_words, "unfiltered": []}
    stop_word_table = build_stop_word_table(spark, stop_words)

    def evaluate_variant(variant: str) -> DataFrame:
        model, metrics = train_and_evaluate(examples, variants[variant])
        n_stop_terms = (
            model.term_table(spark).join(stop_word_table, "token", "left_semi").count()
        )
        return metrics.withColumns(
            {"variant": lit(variant), "stop_terms": lit(n_stop_terms)}
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, evaluate_variant, variants).values(),
    )


def compare_text_fields(
    articles: DataFrame, stop_words: StopWords, variants: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return test metrics per ``text_field``, a named set of columns used as the content."""

    def evaluate_variant(variant: str) -> DataFrame:
        _, metrics = train_and_evaluate(
            assemble_content(articles, variants[variant]), stop_words
        )
        return metrics.withColumn("text_field", lit(variant))

    results = map_concurrently(articles.sparkSession, evaluate_variant, variants)
    return reduce(DataFrame.unionByName, results.values())


def compare_class_weighting(examples: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return test recall per category, with and without balanced class weights."""
    train, test = get_train_test_sets(examples)
    training_set = TrainingSet.learn(train, stop_words)
    variants = {"plain_recall": False, "balanced_recall": True}

    def compute_recall(variant: str) -> DataFrame:
        scored = training_set.fit(balanced=variants[variant]).predict(test)
        is_correct = (col("predicted") == col(CATEGORY)).cast("int")
        return scored.groupBy(CATEGORY).agg(avg(is_correct).alias(variant))

    class_counts = examples.groupBy(CATEGORY).agg(
        count("*").alias("documents_cnt"),
        count_if(col("split") == TEST).alias("test_rows"),
    )
    unweighted, balanced = map_concurrently(
        examples.sparkSession, compute_recall, variants
    ).values()
    return class_counts.join(unweighted, CATEGORY, "left").join(
        balanced, CATEGORY, "left"
    )


def tune_hyperparameters(
    train: DataFrame,
    stop_words: StopWords,
    *,
    vocab_sizes: Sequence[int] = (1_000, 10_000),
    penalties: Sequence[float] = (0.0, 0.1),
    folds: int = 3,
) -> TuningResult:
    """Select vocabulary size and penalty by cross-validated weighted F1, then refit on ``train``.

    The vocabulary and scaler are refit with each validation fold held out. Ties go to the smaller
    vocabulary and then to the lower penalty. Tokens are counted once for all vocabularies, and the
    text is vectorised once per fold, regardless of the grid size.
    """
    spark = train.sparkSession
    with_folds = assign_folds(train, folds)
    nonempty_folds = sorted(
        row.fold for row in with_folds.select("fold").distinct().collect()
    )
    if len(nonempty_folds) < 2:
        raise ValueError("There are too few rows to cross-validate.")
    grid = [
        Hyperparameters(*values)
        for values in product(sorted(vocab_sizes), sorted(penalties))
    ]

    labelled = select_labelled_content(with_folds, CATEGORY, "fold")
    tokens = explode_tokens(labelled, "fold", text_col=CONTENT, split=tokenize)
    token_counts = store(tokens.groupBy("token", "fold").count(), "token-uses")

    def build_training_set(fold_filter: Column, vocab_size: int) -> TrainingSet:
        totals = (
            token_counts.filter(fold_filter)
            .groupBy("token")
            .agg(F.sum("count").alias("occurrences"))
        )
        vocabulary = features.select_vocabulary(totals, stop_words, vocab_size)
        counts = features.count_terms(
            labelled.filter(fold_filter).drop("fold"), vocabulary
        )
        return TrainingSet.from_counts(counts, vocabulary)

    def prepare_fold(fold: int) -> dict[int, tuple[TrainingSet, DataFrame]]:
        """Return this fold's training set and validation term counts for each vocabulary size."""
        max_vocab_train = build_training_set(col("fold") != fold, max(vocab_sizes))
        validation = with_folds.filter(col("fold") == fold).fillna("", [CONTENT])
        validation = select_labelled_content(validation, CATEGORY)
        counts = materialize(
            features.count_terms(validation, max_vocab_train.vocabulary)
        )
        return {
            size: (
                (
                    max_vocab_train.narrowed(size),
                    features.truncate_count_vectors(counts, size),
                )
                if size < len(max_vocab_train.vocabulary)
                else (max_vocab_train, counts)
            )
            for size in vocab_sizes
        }

    fold_datasets = map_concurrently(spark, prepare_fold, nonempty_folds)

    def compute_fold_f1(trial: tuple[Hyperparameters, int]) -> float:
        params, fold = trial
        training_set, validation = fold_datasets[fold][params.vocab_size]
        scored = training_set.fit(penalty=params.penalty).predict_counts(validation)
        return (
            weighted_metrics(scored, label_col=CATEGORY, prediction_col="predicted")
            .first()
            .f1
        )

    # Start with the largest vocabulary, since those fits are the slowest.
    f1 = map_concurrently(
        spark, compute_fold_f1, product(reversed(grid), nonempty_folds)
    )
    scores = {
        params: fmean(f1[params, fold] for fold in nonempty_folds) for params in grid
    }
    best_params = max(grid, key=scores.get)
    full_training_set = build_training_set(lit(True), best_params.vocab_size)
    return TuningResult(
        scores, best_params, full_training_set.fit(penalty=best_params.penalty)
    )
