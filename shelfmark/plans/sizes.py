"""Jobs that profile article counts and lengths by category."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.columns import CATEGORY, TEXT, TITLE
from shelfmark.functions.text import normalize, word_count
from shelfmark.operators import sizes
from shelfmark.operators.cleaning import project_clean_articles
from shelfmark.plans import inputs


def _load_article_lengths(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return sizes.clean_lengths(inputs.raw_corpus(spark, data_dir), *extra_cols)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean articles per category and flag underrepresented categories."""
    return sizes.category_sizes(
        project_clean_articles(inputs.raw_corpus(spark, data_dir), CATEGORY)
    )


def length_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's maximum, minimum and mean text length in characters."""
    return sizes.length_stats(_load_article_lengths(spark, data_dir), sizes.LENGTH)


def word_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's total, maximum, minimum and mean article word count."""
    raw = inputs.raw_corpus(spark, data_dir)
    word_counts = project_clean_articles(
        raw, CATEGORY, words=word_count(normalize(TEXT))
    )
    return sizes.word_stats(word_counts, "words")


def longest_and_shortest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest and the shortest article in each category."""
    return sizes.length_extremes(_load_article_lengths(spark, data_dir, TITLE))


def length_spread_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation and exact quartiles of article length per category."""
    return sizes.length_spread(_load_article_lengths(spark, data_dir))


def length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List articles over four times or under a quarter of their category's median length."""
    return sizes.length_outliers(_load_article_lengths(spark, data_dir, TITLE))
