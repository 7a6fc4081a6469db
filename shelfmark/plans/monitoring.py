"""Jobs that evaluate deployed models using the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.columns import CATEGORY, TEXT
from shelfmark.functions.numbers import power_of_two_floor
from shelfmark.functions.text import normalized_length
from shelfmark.models.stored import MODEL_ID
from shelfmark.operators import evaluation
from shelfmark.operators.cleaning import drop_incomplete
from shelfmark.plans import inputs
from shelfmark.sources.tables import read_table

PER_MODEL = (MODEL_ID,)


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_classes")


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and weighted precision, recall and F1."""
    return evaluation.weighted_metrics(_read_prediction_log(spark, data_dir), PER_MODEL)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and category to detect majority-class bias."""
    metrics = evaluation.class_metrics(_read_prediction_log(spark, data_dir), PER_MODEL)
    classes = _classes(spark, data_dir)
    named_metrics = evaluation.name_classes(
        metrics, classes, PER_MODEL, "label", CATEGORY
    )
    return named_metrics.select(
        MODEL_ID, "label", CATEGORY, *metrics.drop(MODEL_ID, "label").columns
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's square, zero-filled confusion matrix."""
    return evaluation.confusion_by_index(
        _read_prediction_log(spark, data_dir), PER_MODEL
    )


def named_confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion heatmap table, with category names on both axes."""
    return evaluation.confusion_rows(
        _read_prediction_log(spark, data_dir), _classes(spark, data_dir), PER_MODEL
    )


def most_confused_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequently confused category pairs for each model."""
    classes = _classes(spark, data_dir)
    pair_cols = ("label_a", "label_b", "category_a", "category_b")
    return (
        evaluation.top_confused_pairs(_read_prediction_log(spark, data_dir), PER_MODEL)
        .transform(evaluation.name_classes, classes, PER_MODEL, "label_a", "category_a")
        .transform(evaluation.name_classes, classes, PER_MODEL, "label_b", "category_b")
        .select(MODEL_ID, "pair_rank", *pair_cols, "a_as_b", "b_as_a")
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each pair of model versions on the articles both scored."""
    return evaluation.compare_models(_read_prediction_log(spark, data_dir))


def accuracy_by_article_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy by article length, using power-of-two buckets."""
    length_bucket = power_of_two_floor(normalized_length(TEXT))
    articles = drop_incomplete(inputs.raw_corpus(spark, data_dir), [TEXT])
    bucketed = articles.withColumn("length_band", length_bucket)
    return evaluation.accuracy_by_attribute(
        _read_prediction_log(spark, data_dir), bucketed, "length_band", PER_MODEL
    )
