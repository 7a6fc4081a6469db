"""Jobs that apply and inspect the linear models in ``model_classes`` and ``model_terms``.

Scoring jobs read these tables from ``model_dir``, which defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.columns import CATEGORY, CONTENT, ID, SUMMARY, TEXT, TITLE
from shelfmark.functions.text import concat_fields
from shelfmark.models import inspection
from shelfmark.models.stored import MODEL_ID, StoredModel, get_latest_version
from shelfmark.operators.cleaning import project_clean_articles
from shelfmark.operators.evaluation import accuracy_by_confidence
from shelfmark.operators.sizes import compare_shares
from shelfmark.plans import inputs
from shelfmark.sources.storage import new_shared_path, store
from shelfmark.sources.tables import read_table, write_table


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_terms")


def _score_submissions(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    model = StoredModel.load(spark, model_dir or data_dir)
    return model.score(inputs.submissions(spark, data_dir), ["submission_id"])


def _score_corpus(
    spark: SparkSession, data_dir: str, model_dir: str | None, *extra_cols: str
) -> DataFrame:
    articles = inputs.cleaned_corpus(spark, data_dir)
    examples = articles.withColumn(CONTENT, concat_fields(SUMMARY, TEXT))
    return StoredModel.load(spark, model_dir or data_dir).score(
        examples, [ID, *extra_cols]
    )


def score_with_stored_model(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score all submissions with the latest stored model and write the predictions."""
    scored = _score_submissions(spark, data_dir, model_dir)
    return write_table(scored, new_shared_path(spark, "categorized"))


def explain_article_predictions(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """List each submission's top 20 tokens favouring the predicted class over the runner-up."""
    submissions = inputs.submissions(spark, data_dir).select("submission_id", CONTENT)
    model = StoredModel.load(spark, model_dir or data_dir)
    return model.explain(store(submissions, "submissions"), ["submission_id"])


def submission_category_mix(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare the submissions' predicted category distribution with the corpus distribution."""
    scored = _score_submissions(spark, data_dir, model_dir)
    predicted = scored.select(col("predicted").alias(CATEGORY))
    return compare_shares(
        project_clean_articles(inputs.raw_corpus(spark, data_dir), CATEGORY), predicted
    )


def off_topic_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = 0.8,
    model_dir: str | None = None
) -> DataFrame:
    """Find articles whose label differs from the latest model's high-confidence prediction."""
    scored = _score_corpus(spark, data_dir, model_dir, TITLE, CATEGORY)
    is_confident_mismatch = (col("probability") >= confidence) & (
        col("predicted") != col(CATEGORY)
    )
    return (
        scored.filter(is_confident_mismatch)
        .drop("prediction")
        .withColumnRenamed("predicted", "suggested")
    )


def confidence_thresholds(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report the latest model's accuracy by confidence to help set an auto-labelling threshold."""
    scored = _score_corpus(spark, data_dir, model_dir, CATEGORY)
    return accuracy_by_confidence(
        scored, label_col=CATEGORY, prediction_col="predicted"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stored model's vocabulary coverage on new submissions."""
    submissions = inputs.submissions(spark, data_dir)
    stop_words = inputs.model_stop_list(spark, data_dir)
    return inspection.vocabulary_coverage(
        submissions, _terms(spark, data_dir), stop_words
    )


def unknown_submission_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 most frequent out-of-vocabulary submission tokens for the latest model."""
    submissions = inputs.submissions(spark, data_dir)
    terms = get_latest_version(_terms(spark, data_dir))
    return inspection.find_oov_tokens(
        submissions, terms, inputs.model_stop_list(spark, data_dir)
    )


def stored_model_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most influential tokens of each stored model."""
    return inspection.influential_tokens(_terms(spark, data_dir), [MODEL_ID])


def class_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 tokens with the largest positive weights per stored model and category."""
    classes = read_table(spark, data_dir, "model_classes")
    return inspection.get_top_positive_tokens(classes, _terms(spark, data_dir))


def influential_token_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dominant category for each of the latest model's top 20 tokens to check for bias."""
    terms = get_latest_version(_terms(spark, data_dir))
    return inspection.find_dominant_categories(terms, inputs.examples(spark, data_dir))
