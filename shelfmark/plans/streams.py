"""Streaming jobs that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models.stored import StoredModel
from shelfmark.operators.tokens import rank_tokens
from shelfmark.plans import inputs
from shelfmark.sources.deliveries import stream_deliveries
from shelfmark.sources.storage import new_shared_path
from shelfmark.sources.tables import stream_table
from shelfmark.streaming.corpus import (
    StreamingCategoryProfile,
    StreamingCleanCorpus,
    StreamingTokenCounts,
)
from shelfmark.streaming.predictions import (
    StreamingCategorization,
    StreamingDailyAccuracy,
)
from shelfmark.streaming.refilings import StreamingCategoryChangeCounts


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a folder for CSV deliveries and append their new, cleaned articles to the corpus."""
    corpus = StreamingCleanCorpus(spark, new_shared_path(spark, "live-corpus"))
    delivery_dir, max_fields = inputs.prepare_delivery_folder(spark, data_dir)
    return corpus.catch_up(
        stream_deliveries(spark, delivery_dir, max_fields=max_fields)
    )


def stream_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update article counts and text length statistics per category from the raw article stream."""
    profile = StreamingCategoryProfile(spark, new_shared_path(spark, "live-profile"))
    return profile.catch_up(stream_table(spark, data_dir, "articles"))


def stream_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update token counts from the raw article stream and rank them for the word clouds."""
    stop_words = inputs.profile_stop_list(spark, data_dir)
    counts = StreamingTokenCounts(
        spark, new_shared_path(spark, "live-tokens"), stop_words
    )
    return rank_tokens(counts.catch_up(stream_table(spark, data_dir, "articles")))


def stream_categorize_articles(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Categorize incoming submissions with the latest stored model."""
    model = StoredModel.load(spark, model_dir or data_dir)
    categorization = StreamingCategorization(
        spark, new_shared_path(spark, "live-categorized"), model
    )
    return categorization.catch_up(stream_table(spark, data_dir, "new_articles"))


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's daily accuracy from the prediction log stream."""
    daily_accuracy = StreamingDailyAccuracy(
        spark, new_shared_path(spark, "live-accuracy")
    )
    return daily_accuracy.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_refiling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles moved from one category to another, using the revision stream."""
    articles = inputs.raw_corpus(spark, data_dir)
    counts = StreamingCategoryChangeCounts(
        spark, new_shared_path(spark, "live-refilings"), articles
    )
    return counts.catch_up(stream_table(spark, data_dir, "article_revisions"))
