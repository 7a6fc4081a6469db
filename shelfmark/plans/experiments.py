"""Jobs that compare classifier variants on the same train/test split."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.columns import SUMMARY, TEXT, TITLE
from shelfmark.models import experiments
from shelfmark.operators.sampling import store_split, get_train_test_sets
from shelfmark.plans import inputs
from shelfmark.sources.storage import new_shared_path

TEXT_FIELDS = {"summary": [SUMMARY], "documents": [TEXT], "both": [SUMMARY, TEXT]}

_TUNING_SCHEMA = (
    "setting int, vocab_size int, penalty double, cv_f1 double, chosen boolean, "
    "test_accuracy double"
)


def stop_word_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers trained with and without stop-word removal."""
    variants = experiments.compare_stop_word_removal(
        inputs.split_examples(spark, data_dir), inputs.model_stop_list(spark, data_dir)
    )
    return variants.select(
        "variant", "clean_rows", "test_rows", "stop_terms", "accuracy", "f1"
    )


def text_field_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers trained on summaries, full texts and both combined."""
    articles = store_split(inputs.cleaned_corpus(spark, data_dir).drop(TITLE))
    stop_words = inputs.model_stop_list(spark, data_dir)
    variants = experiments.compare_text_fields(articles, stop_words, TEXT_FIELDS)
    return variants.select("text_field", "clean_rows", "test_rows", "accuracy", "f1")


def class_weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights and compare recall against an unweighted baseline."""
    return experiments.compare_class_weighting(
        inputs.split_examples(spark, data_dir), inputs.model_stop_list(spark, data_dir)
    )


def tune_classifier(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Cross-validate vocabulary size and regularization, then save and evaluate the best model.

    The model is saved to ``model_path``, or by default to a new shared path, which is logged.
    """
    train, test = get_train_test_sets(inputs.split_examples(spark, data_dir))
    cv_scores, best_params, model = experiments.tune_hyperparameters(
        train, inputs.model_stop_list(spark, data_dir)
    )
    model.save(model_path or new_shared_path(spark, "tuned-model"))
    test_accuracy = {
        best_params: experiments.evaluate_model(model, test).first().accuracy
    }
    rows = [
        (index, *params, score, params == best_params, test_accuracy.get(params))
        for index, (params, score) in enumerate(cv_scores.items(), start=1)
    ]
    return spark.createDataFrame(rows, _TUNING_SCHEMA)
