"""Jobs that clean the corpus and audit what cleaning removes and retains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lower

from shelfmark.columns import ID
from shelfmark.functions.text import strip_special_characters, strip_tags
from shelfmark.operators import audits, cleaning
from shelfmark.plans import inputs
from shelfmark.sources.catalog import register_views
from shelfmark.sources.storage import new_shared_path
from shelfmark.sources.tables import read_parquet, read_table, table_path


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean corpus, log the size reduction and register the ``clean_articles`` view."""
    raw = read_parquet(spark, table_path(data_dir, "articles"))
    articles = cleaning.store_clean_corpus(
        raw, new_shared_path(spark, "clean")
    ).articles
    register_views(clean_articles=articles)
    return articles


def preview_clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three clean articles using Spark SQL."""
    register_views(
        clean_articles=cleaning.clean_view(inputs.raw_corpus(spark, data_dir))
    )
    return spark.sql(
        "SELECT row_id, title, categoria FROM clean_articles ORDER BY row_id LIMIT 3"
    )


def deduplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw articles by exact match and count the copies of each."""
    return cleaning.deduplicate_with_counts(inputs.raw_corpus(spark, data_dir))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw row is accepted and list its missing required fields."""
    flagged = cleaning.flag_missing_fields(inputs.raw_corpus(spark, data_dir))
    return flagged.select(ID, "accepted", "missing_fields")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's rows before and after every cleaning step."""
    return cleaning.cleaning_funnel(inputs.raw_corpus(spark, data_dir))


def strip_page_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from raw web pages and normalise them with the corpus cleaning rules."""
    pages = read_table(spark, data_dir, "pages")
    return (
        pages.select("page_id", strip_tags("html").alias("stripped"))
        .withColumn("normalized", lower(strip_special_characters("stripped")))
        .withColumn("normalized_len", length("normalized"))
    )


def cross_filed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that appear in more than one category."""
    return audits.find_cross_category_duplicates(inputs.raw_corpus(spark, data_dir))


def duplicates_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that differ from an earlier one only in case, markup or punctuation."""
    return audits.find_duplicates_after_cleaning(inputs.raw_corpus(spark, data_dir))
