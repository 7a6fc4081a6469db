"""Training for the bag-of-words classifier: logistic regression on scaled term counts.

Training reads the text twice, once to build the vocabulary and once to vectorise it. The solver
then iterates over the persisted vectors only. Spark ML's solver is used except for large
multinomial fits, which take the same optimisation steps using the cheaper loss evaluation in
:mod:`shelfmark.models.loss`.
"""

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IndexToString,
    StandardScalerModel,
    StringIndexerModel,
    Tokenizer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfmark.columns import CATEGORY, CONTENT, ID, SUMMARY, TEXT, TITLE
from shelfmark.models import features
from shelfmark.models.classifier import (
    CHANCES,
    CLASS,
    SCORES,
    WINNER,
    TextClassifier,
    build_regression_model,
)
from shelfmark.models.features import (
    COUNTS,
    SCALED,
    TOKENS,
    VOCAB_SIZE,
    assemble_content,
)
from shelfmark.models.loss import penalized_loss
from shelfmark.models.optimum import Objective, minimize_lbfgs, fit_regression_weights
from shelfmark.operators.bounds import collect_bounded
from shelfmark.operators.cleaning import clean_articles, drop_incomplete, ensure_row_id
from shelfmark.operators.sampling import store_split
from shelfmark.operators.stop_words import StopWords, language_stop_words
from shelfmark.sources.storage import materialize

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

_ITERATIONS_TO_OPTIMUM = 2_000

# Below this row count, Python task startup overhead outweighs the savings from packed counts.
_MIN_ROWS_TO_PACK = 30_000

_MIN_ROWS_PER_TASK = 1_500
_MIN_PACKED_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 1_000_000
_GRADIENTS_PER_MERGE = 32

# Spark ML stores all of a model's coefficients in one JVM array, which cannot exceed this length.
_JVM_ARRAY_LENGTH = 2**31 - 1

_WEIGHT = "_weight"


def split_corpus(raw: DataFrame, *, label_col: str = CATEGORY) -> DataFrame:
    """Clean, split and persist articles as examples: id (if any), label, ``split``, ``content``."""
    required_cols = [TITLE, SUMMARY, TEXT, label_col]
    projected = raw.select(
        *[name for name in raw.columns if name in (ID, *required_cols)]
    )
    cleaned = clean_articles(
        ensure_row_id(projected, required_cols), required=required_cols
    )
    return store_split(assemble_content(cleaned))


def select_labelled_content(
    examples: DataFrame, label_col: str, *extra_cols: str
) -> DataFrame:
    """Select ``content``, the label as a category name, and ``extra_cols`` from complete rows."""
    complete = drop_incomplete(examples, [CONTENT, label_col])
    return complete.select(
        CONTENT, col(label_col).cast("string").alias(CATEGORY), *extra_cols
    )


def count_examples_by_class(examples: DataFrame, n_features: int) -> dict[str, int]:
    """Count the examples per class, ordered by descending count, then by name.

    The classes are part of the model, so their number is bounded only by Spark ML's model size limit.
    """
    max_classes = _JVM_ARRAY_LENGTH // (n_features + 2)
    class_counts = collect_bounded(
        examples.groupBy(CATEGORY).count(), max_classes, "classes in one model"
    )
    if not class_counts:
        raise ValueError("There are no labelled rows to train on.")
    return dict(sorted(class_counts, key=lambda row: (-row["count"], row[CATEGORY])))


def _choose_solver_partitions(
    spark: SparkSession, n_rows: int, min_rows_per_task: int = _MIN_ROWS_PER_TASK
) -> int:
    """Choose a partition count: one per core, unless partitions would be too small or too large.

    Each task returns a dense classes x terms gradient on every iteration, so more tasks than
    cores only add network traffic.
    """
    parallelism = min(
        math.ceil(n_rows / min_rows_per_task), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


def _aggregation_depth(n_partitions: int) -> int:
    return math.ceil(math.log(n_partitions, _GRADIENTS_PER_MERGE))


def pop_loss_history(model: Transformer) -> list[float]:
    """Return the loss history from the model's training summary, if any, and detach the summary.

    The summary is serialised to every scoring task. A binary model's summary references the
    session, which Spark 4.1 cannot serialise once that session has used an ``Observation``.
    """
    if not getattr(model, "hasSummary", False):
        return []
    losses = list(model.summary.objectiveHistory)
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return losses


@dataclass(frozen=True)
class TrainingSet:
    """Vectorised examples with their class counts, vocabulary and fitted scaler.

    Any number of models can be fitted from one training set without reading the text again.
    """

    counts: DataFrame
    class_sizes: dict[str, int]
    vocabulary: list[str]
    scaler: StandardScalerModel

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        stop_words: StopWords | None = None,
        *,
        vocab_size: int = VOCAB_SIZE,
        label_col: str = CATEGORY,
    ) -> Self:
        """Build a training set from the ``content`` and ``label_col`` of ``examples``.

        The input is read twice. ``stop_words`` defaults to Spark's built-in English list.
        """
        labelled = select_labelled_content(examples, label_col)
        stop_words = language_stop_words() if stop_words is None else stop_words
        vocabulary = features.learn_vocabulary(labelled, stop_words, size=vocab_size)
        return cls.from_counts(features.count_terms(labelled, vocabulary), vocabulary)

    @classmethod
    def from_counts(cls, counts: DataFrame, vocabulary: list[str]) -> Self:
        """Materialise labelled term ``counts``, then compute class sizes and fit the scaler."""
        counts = materialize(counts)
        class_sizes = count_examples_by_class(counts, len(vocabulary))
        return cls(counts, class_sizes, vocabulary, features.fit_scaler(counts))

    @property
    def size(self) -> int:
        """The number of examples."""
        return sum(self.class_sizes.values())

    def narrowed(self, vocab_size: int) -> Self:
        """Truncate the vocabulary to ``vocab_size`` terms without reading the text again.

        The result is the same as calling :meth:`learn` with the smaller size.
        """
        if vocab_size >= len(self.vocabulary):
            return self
        counts = materialize(features.truncate_count_vectors(self.counts, vocab_size))
        vocabulary = self.vocabulary[:vocab_size]
        scaler = features.fit_scaler(counts)
        return replace(self, counts=counts, vocabulary=vocabulary, scaler=scaler)

    def _scaled(self) -> DataFrame:
        indexer = StringIndexerModel.from_labels(
            list(self.class_sizes), CATEGORY, CLASS
        )
        return self.scaler.transform(indexer.transform(self.counts))

    def fit(
        self,
        *,
        penalty: float = 0.0,
        max_iterations: int = MAX_ITERATIONS,
        tolerance: float = TOLERANCE,
        balanced: bool = False,
        binary: bool = False,
    ) -> TextClassifier:
        """Fit a logistic regression with intercepts.

        ``penalty`` is the L2 regularisation strength: ``penalty / 2`` times the sum of squared
        coefficients is added to the mean loss. ``balanced`` weights examples by inverse class
        frequency. ``binary`` fits a binomial model, with one set of coefficients for two classes
        instead of one set per class.
        """
        if self.size >= _MIN_ROWS_TO_PACK and not (balanced or binary):
            return self._fit_packed(penalty, max_iterations, tolerance)
        n_partitions = _choose_solver_partitions(self.counts.sparkSession, self.size)
        regression = LogisticRegression(
            featuresCol=SCALED,
            labelCol=CLASS,
            rawPredictionCol=SCORES,
            probabilityCol=CHANCES,
            predictionCol=WINNER,
            family="binomial" if binary else "multinomial",
            regParam=penalty,
            maxIter=max_iterations,
            tol=tolerance,
            aggregationDepth=max(2, _aggregation_depth(n_partitions)),
        )
        scaled = self._scaled().coalesce(n_partitions)
        if balanced:
            mean_class_size = self.size / len(self.class_sizes)
            class_weights = lit(
                [mean_class_size / size for size in self.class_sizes.values()]
            )
            scaled = scaled.withColumn(_WEIGHT, class_weights[col(CLASS).cast("int")])
            # Disable standardisation, or the solver would regularise using the weighted standard
            # deviations instead of our scaler's.
            regression.setWeightCol(_WEIGHT).setStandardization(False)
        model = regression.fit(scaled)
        return self._classifier(model, pop_loss_history(model))

    def _fit_packed(
        self, penalty: float, max_iterations: int, tolerance: float
    ) -> TextClassifier:
        if min(penalty, max_iterations, tolerance) < 0:
            raise ValueError(
                "penalty, max_iterations and tolerance must not be negative."
            )
        means = self.scaler.mean.toArray() * self._scales()
        log_priors = np.log1p(list(self.class_sizes.values()))
        initial_weights = np.column_stack(
            [np.zeros((len(log_priors), len(means))), log_priors - log_priors.mean()]
        )
        with self._objective(penalty) as objective:
            weights, losses = fit_regression_weights(
                objective, initial_weights, means, tolerance, max_iterations
            )
        return self._classifier(build_regression_model(weights), losses)

    def _classifier(self, model: Transformer, losses: list[float]) -> TextClassifier:
        stages = [
            Tokenizer(inputCol=CONTENT, outputCol=TOKENS),
            features.build_count_vectorizer(self.counts.sparkSession, self.vocabulary),
            self.scaler,
            model,
            IndexToString(
                inputCol=WINNER, outputCol="predicted", labels=list(self.class_sizes)
            ),
        ]
        return TextClassifier(PipelineModel(stages), losses)

    def _scales(self) -> np.ndarray:
        """Return each term's scale factor: ``1 / std``, or 0 for zero-variance terms."""
        std_devs = self.scaler.std.toArray()
        return np.divide(1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0)

    def _objective(self, penalty: float) -> AbstractContextManager[Objective]:
        n_partitions = _choose_solver_partitions(
            self.counts.sparkSession, self.size, _MIN_PACKED_ROWS_PER_TASK
        )
        examples = self._scaled().select(CLASS, *features.unpack_sparse_vector(COUNTS))
        return penalized_loss(
            examples.coalesce(n_partitions),
            size=self.size,
            classes=len(self.class_sizes),
            scales=self._scales(),
            penalty=penalty,
            depth=max(1, _aggregation_depth(n_partitions)),
        )

    def steepest_slope(self, model: TextClassifier, penalty: float) -> float:
        """Return the infinity norm of the gradient of the unweighted, regularised mean loss."""
        with self._objective(penalty) as objective:
            _, gradient = objective(model.weights)
        return float(np.abs(gradient).max())

    def fit_to_optimum(
        self, *, penalty: float, max_slope: float = 1e-3
    ) -> TextClassifier:
        """Fit until the infinity norm of the objective's gradient is at most ``max_slope``.

        :meth:`fit` stops when the loss plateaus, which does not imply a small gradient, or when
        Spark ML's loss overflows. L-BFGS continues from there using :mod:`shelfmark.models.loss`.
        """
        model = self.fit(
            penalty=penalty,
            max_iterations=_ITERATIONS_TO_OPTIMUM,
            tolerance=max_slope * 1e-1,
        )
        with self._objective(penalty) as objective:
            weights, losses = minimize_lbfgs(
                objective, model.weights, max_slope, _ITERATIONS_TO_OPTIMUM
            )
        return model.with_weights(weights, losses) if losses else model
