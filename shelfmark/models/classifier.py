"""A trained category classifier, with inference, persistence and export to tables.

It wraps a standard Spark ML ``PipelineModel``, which scores batch or streaming DataFrames without
a shuffle. See :mod:`shelfmark.models.training` for how to train one.
"""

import logging
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self, TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, get, length, lit, posexplode, when

from shelfmark.columns import CATEGORY, CONTENT
from shelfmark.models import features
from shelfmark.operators.bounds import join_lookup

log = logging.getLogger(__name__)

# Internal pipeline columns: label index, predicted class index, raw scores and probabilities.
CLASS = "_class"
WINNER = "_winner"
SCORES = "_scores"
CHANCES = "_chances"

Stage = TypeVar("Stage", bound=Transformer)


def build_regression_model(weights: np.ndarray) -> LogisticRegressionModel:
    """Build a multinomial model from one row of weights per class, with the intercept last."""
    sc = SparkContext.getOrCreate()
    coefficients = DenseMatrix(*weights[:, :-1].shape, weights[:, :-1].ravel(), True)
    java_args = [
        _py2java(sc, arg) for arg in (coefficients, DenseVector(weights[:, -1]))
    ]
    # PySpark has no constructor that takes coefficients.
    java_class = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    model = LogisticRegressionModel(
        java_class(f"logreg_{uuid4().hex}", *java_args, len(weights), True)
    )
    model.setFeaturesCol(features.SCALED).setPredictionCol(WINNER)
    return model.setRawPredictionCol(SCORES).setProbabilityCol(CHANCES)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted pipeline that predicts a class name from ``content``.

    ``losses`` holds the training objective at the start and after each iteration. It is not
    saved with the model.
    """

    pipeline: PipelineModel
    losses: list[float] = field(default_factory=list)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the vocabulary, scaler, coefficients and class names to a new directory ``path``."""
        self.pipeline.save(path)
        log.info("Saved the classifier at %s", path)

    def _stage(self, stage_type: type[Stage]) -> Stage:
        return next(
            stage for stage in self.pipeline.stages if isinstance(stage, stage_type)
        )

    @property
    def regression(self) -> LogisticRegressionModel:
        """The logistic regression stage, which holds the coefficients and intercepts."""
        return self._stage(LogisticRegressionModel)

    @cached_property
    def labels(self) -> list[str]:
        """The class names in index order."""
        return list(self._stage(IndexToString).getLabels())

    @cached_property
    def vocabulary(self) -> list[str]:
        """The vocabulary terms in index order."""
        return features.get_vocabulary(self._stage(CountVectorizerModel))

    @property
    def weights(self) -> np.ndarray:
        """The coefficient matrix, with the intercepts appended as the last column."""
        params = (self.regression.coefficientMatrix, self.regression.interceptVector)
        return np.ascontiguousarray(
            np.column_stack([param.toArray() for param in params])
        )

    def with_weights(self, weights: np.ndarray, losses: list[float]) -> Self:
        """Return a copy of this multinomial model with new ``weights`` and ``losses`` appended."""
        old_stage = self.regression
        new_stage = build_regression_model(weights)
        stages = [
            new_stage if stage is old_stage else stage for stage in self.pipeline.stages
        ]
        return type(self)(PipelineModel(stages), [*self.losses, *losses])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the class index ``prediction``, its name ``predicted`` and its ``probability``.

        ``raw_prediction`` and ``probabilities`` hold the scores of all classes in index order.
        """
        output_cols = {
            "prediction": col(WINNER).cast("int"),
            "predicted": col("predicted"),
            "raw_prediction": vector_to_array(SCORES),
            "probabilities": vector_to_array(CHANCES),
            "probability": array_max(vector_to_array(CHANCES)),
        }
        df = df.drop(*output_cols)
        scored = self.pipeline.transform(df.fillna("", [CONTENT]))
        return scored.withColumns(output_cols).select(*df.columns, *output_cols)

    def predict_counts(self, counts: DataFrame) -> DataFrame:
        """Add ``predicted`` to rows already vectorised as ``counts`` of this model's terms."""
        stages = self.pipeline.stages
        remaining_stages = stages[stages.index(self._stage(CountVectorizerModel)) + 1 :]
        return (
            PipelineModel(remaining_stages)
            .transform(counts)
            .select(*counts.columns, "predicted")
        )

    def with_labels(self, df: DataFrame, label_col: str = CATEGORY) -> DataFrame:
        """Add ``label``, this model's index for each row's class, or null for unseen classes."""
        indices = pa.array(range(len(self.labels)), pa.int32())
        label_lookup = pa.table({"_name": self.labels, "label": indices})
        label_lookup = df.sparkSession.createDataFrame(label_lookup)
        keyed = df.drop("label").withColumn("_name", col(label_col).cast("string"))
        return join_lookup(keyed, label_lookup, ["_name"], "left").drop("_name")

    def categorize(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but return null predictions for rows with null or empty content."""
        has_content = length(CONTENT) > 0
        output_cols = (
            "prediction",
            "predicted",
            "raw_prediction",
            "probabilities",
            "probability",
        )
        return self.predict(df).withColumns(
            {name: when(has_content, col(name)) for name in output_cols}
        )

    def _per_class(self, values: np.ndarray) -> np.ndarray:
        """Expand to one row per class. A binary model stores only the second class's margin."""
        if len(self.labels) == 1:
            return np.zeros_like(values)
        return values if len(values) > 1 else np.concatenate([-values / 2, values / 2])

    def class_table(self, spark: SparkSession) -> DataFrame:
        """Return the classes in the stored model schema: ``label``, name and ``intercept``."""
        intercepts = self.regression.interceptVector.toArray()
        return spark.createDataFrame(
            pa.table(
                {
                    "label": pa.array(range(len(self.labels)), pa.int32()),
                    CATEGORY: self.labels,
                    "intercept": self._per_class(intercepts),
                }
            )
        )

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return the terms in the stored model schema, with one scaled coefficient per class."""
        vocab_size = len(self.vocabulary)
        coefficients = self._per_class(self.regression.coefficientMatrix.toArray())
        return spark.createDataFrame(
            pa.table(
                {
                    "term_index": pa.array(range(vocab_size), pa.int32()),
                    "token": pa.array(self.vocabulary, pa.string()),
                    "std_dev": self._stage(StandardScalerModel).std.toArray()[
                        :vocab_size
                    ],
                    "coefficients": pa.array(
                        list(coefficients.T[:vocab_size]), pa.list_(pa.float64())
                    ),
                }
            )
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per class and term. Intercepts have ``term_index`` -1 and a null token."""
        intercepts = self.class_table(spark).selectExpr(
            "-1 AS term_index",
            "string(NULL) AS token",
            "label",
            "intercept AS coefficient",
        )
        terms = self.term_table(spark).select(
            "term_index", "token", posexplode("coefficients")
        )
        class_name = get(lit(self.labels), "label").alias(CATEGORY)
        return intercepts.union(terms).select(
            "label", "term_index", class_name, "token", "coefficient"
        )

    def loss_table(self, spark: SparkSession, iterations: int) -> DataFrame:
        """Return ``loss`` per ``iteration``, padded with the final loss where ``ran`` is false."""
        if not self.losses:
            raise ValueError("A loaded model has no training history.")
        steps = np.arange(iterations + 1, dtype=np.int32)
        last_step = len(self.losses) - 1
        losses = np.array(self.losses)[np.minimum(steps, last_step)]
        has_run = steps <= last_step
        return spark.createDataFrame(
            pa.table({"iteration": steps, "loss": losses, "ran": has_run})
        )
