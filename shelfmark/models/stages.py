"""Configurable, unfitted Spark ML pipeline stages for the text classifier.

For example, naive Bayes on TF-IDF::

    stages = build_default_stages().replace("scaling", IDF()).replace("model", NaiveBayes())
    model = stages.fit(examples)

Input and output columns are chained at fit time, so callers do not need to set them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    IndexToString,
    StandardScaler,
    StringIndexerModel,
    Tokenizer,
)
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmark.columns import CATEGORY, CONTENT
from shelfmark.models import features
from shelfmark.models.classifier import CHANCES, CLASS, SCORES, WINNER, TextClassifier
from shelfmark.models.training import (
    select_labelled_content,
    count_examples_by_class,
    pop_loss_history,
)
from shelfmark.operators.stop_words import StopWords, language_stop_words

Stage = Estimator | Transformer


class TermCounter(Estimator, HasInputCol, HasOutputCol):
    """A ``CountVectorizer`` variant that excludes stop words and breaks ties deterministically."""

    def __init__(
        self, stop_words: StopWords, vocab_size: int = features.VOCAB_SIZE
    ) -> None:
        super().__init__()
        self._stop_words = stop_words
        self._vocab_size = vocab_size

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        tokens_col = self.getInputCol()
        vocabulary = features.learn_vocabulary(
            dataset,
            self._stop_words,
            size=self._vocab_size,
            text_col=tokens_col,
            split=col,
        )
        vectorizer = features.build_count_vectorizer(dataset.sparkSession, vocabulary)
        return vectorizer.setInputCol(tokens_col).setOutputCol(self.getOutputCol())


def _copy_with_columns(stage: Stage, **column_params: str) -> Stage:
    return stage.copy(
        {stage.getParam(name): column for name, column in column_params.items()}
    )


@dataclass(frozen=True)
class ClassifierStages:
    """Ordered, named pipeline ``stages``. Adding or replacing a stage returns a new instance.

    Each stage except the last maps one input column to one output column, starting from the text.
    The last stage must be a probabilistic classifier.
    """

    stages: Mapping[str, Stage]

    def _edited(self, name: str, replacement: Mapping[str, Stage]) -> Self:
        if name not in self.stages:
            raise KeyError(f"There is no stage {name!r} among {list(self.stages)}.")
        updated_stages = {}
        for stage_name, stage in self.stages.items():
            updated_stages |= replacement if stage_name == name else {stage_name: stage}
        return type(self)(updated_stages)

    def replace(self, name: str, stage: Stage) -> Self:
        """Return a copy with the stage called ``name`` replaced by ``stage``."""
        return self._edited(name, {name: stage})

    def add(self, name: str, stage: Stage, *, after: str) -> Self:
        """Return a copy with ``stage`` inserted under a new ``name``, following ``after``."""
        if name in self.stages:
            raise ValueError(f"There is a stage {name!r} already.")
        return self._edited(after, {after: self.stages.get(after), name: stage})

    def fit(self, examples: DataFrame, *, label_col: str = CATEGORY) -> TextClassifier:
        """Fit the pipeline on the ``content`` and ``label_col`` of persisted ``examples``."""
        *feature_stages, classifier = self.stages.values()
        columns = [CONTENT, *(f"_step{i}" for i in range(len(feature_stages)))]
        stages = [
            _copy_with_columns(stage, inputCol=columns[i], outputCol=columns[i + 1])
            for i, stage in enumerate(feature_stages)
        ]
        output_cols = {
            "predictionCol": WINNER,
            "rawPredictionCol": SCORES,
            "probabilityCol": CHANCES,
        }
        stages.append(
            _copy_with_columns(
                classifier, featuresCol=columns[-1], labelCol=CLASS, **output_cols
            )
        )

        labelled = select_labelled_content(examples, label_col)
        labels = list(count_examples_by_class(labelled, features.VOCAB_SIZE))
        indexed = StringIndexerModel.from_labels(labels, CATEGORY, CLASS).transform(
            labelled
        )
        fitted_stages = Pipeline(stages=stages).fit(indexed).stages
        label_decoder = IndexToString(
            inputCol=WINNER, outputCol="predicted", labels=labels
        )
        return TextClassifier(
            PipelineModel([*fitted_stages, label_decoder]),
            pop_loss_history(fitted_stages[-1]),
        )


def build_default_stages(
    stop_words: StopWords | None = None, *, vocab_size: int = features.VOCAB_SIZE
) -> ClassifierStages:
    """Build the default classifier stages: ``tokens``, ``counts``, ``scaling`` and ``model``."""
    stop_words = language_stop_words() if stop_words is None else stop_words
    return ClassifierStages(
        {
            "tokens": Tokenizer(),
            "counts": TermCounter(stop_words, vocab_size),
            "scaling": StandardScaler(withMean=False),
            "model": LogisticRegression(family="multinomial"),
        }
    )
