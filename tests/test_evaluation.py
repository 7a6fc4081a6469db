"""Tests for classification metrics and confusion matrices."""

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from shelfmark.operators import evaluation
from tests.comparing import rows_of


@pytest.fixture
def predictions(spark):
    def make_predictions(pairs):
        rows = [(float(label), float(prediction)) for label, prediction in pairs]
        return spark.createDataFrame(rows, "label double, prediction double")

    return make_predictions


def test_metrics_for_known_confusion_matrix(predictions):
    pairs = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4
    metrics = evaluation.weighted_metrics(predictions(pairs)).first()
    assert tuple(metrics) == pytest.approx(
        (12, 0.75, 0.757143, 0.75, 0.748252), abs=1e-6
    )


def test_metrics_with_classes_missing_from_predictions_or_labels(predictions):
    metrics = evaluation.weighted_metrics(
        predictions([(0, 0), (0, 0), (0, 3), (1, 0)])
    ).first()
    assert tuple(metrics) == pytest.approx((4, 0.5, 0.5, 0.5, 0.5))


def test_empty_predictions_return_null_metrics(predictions):
    assert rows_of(evaluation.weighted_metrics(predictions([]))) == [
        (0, None, None, None, None)
    ]


def test_metrics_match_spark_ml_evaluator(predictions):
    rng = random.Random(5)
    labels = rng.choices(range(6), weights=[9, 5, 3, 2, 1, 1], k=600)
    df = predictions(
        [(label, rng.choice([label, rng.randrange(1, 8)])) for label in labels]
    )
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    expected = [
        MulticlassClassificationEvaluator(metricName=n).evaluate(df)
        for n in metric_names
    ]
    metrics = evaluation.weighted_metrics(df).select(*evaluation.METRICS).first()
    assert list(metrics) == pytest.approx(expected)


def test_confusion_matrix_is_square_and_zero_filled(predictions):
    confusion_df = evaluation.confusion_by_index(predictions([(0, 2), (0, 2), (2, 2)]))
    assert [row.cell_count for row in sorted(confusion_df.collect())] == [
        0,
        0,
        2,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_confusion_by_name_includes_categories_without_predictions(spark):
    scored_df = spark.createDataFrame(
        [("a", "a")], "categoria string, predicted string"
    )
    categories_df = spark.createDataFrame([("a",), ("b",), ("b",)], "categoria string")
    expected = [("a", "a", 1), ("a", "b", 0), ("b", "a", 0), ("b", "b", 0)]
    assert rows_of(evaluation.confusion_by_name(scored_df, categories_df)) == expected
