"""Jobs that approximate corpus statistics using sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import estimates
from shelfmark.operators.sizes import clean_lengths
from shelfmark.plans import inputs


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct article count per category without a full deduplication."""
    return estimates.estimate_distinct_articles(inputs.raw_corpus(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count per category to help choose a vocabulary size."""
    articles = inputs.cleaned_corpus(spark, data_dir)
    return estimates.estimate_vocabulary_sizes(
        articles, inputs.profile_stop_list(spark, data_dir)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of each category's text lengths."""
    return estimates.estimate_length_quantiles(
        clean_lengths(inputs.raw_corpus(spark, data_dir))
    )


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's 50 most frequent tokens without building its frequency table."""
    articles = inputs.cleaned_corpus(spark, data_dir)
    return estimates.estimate_frequent_tokens(
        articles, inputs.profile_stop_list(spark, data_dir)
    )
