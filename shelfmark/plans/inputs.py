"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.columns import SUMMARY, TEXT, TITLE
from shelfmark.models.features import assemble_content, prepare_submissions
from shelfmark.models.training import split_corpus
from shelfmark.operators.cleaning import clean_articles
from shelfmark.sources.deliveries import (
    compute_max_fields,
    read_deliveries,
    unpack_deliveries,
)
from shelfmark.sources.storage import new_shared_path
from shelfmark.sources.tables import read_stop_words, read_table


def raw_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled articles."""
    return read_table(spark, data_dir, "articles")


def cleaned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the labelled articles."""
    return clean_articles(raw_corpus(spark, data_dir))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, category and ``content`` of each clean article."""
    return assemble_content(cleaned_corpus(spark, data_dir))


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples with an 80/20 ``split``, materialized for reuse during training."""
    return split_corpus(raw_corpus(spark, data_dir))


def raw_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the raw unlabelled submissions."""
    new_articles = read_table(spark, data_dir, "new_articles")
    return new_articles.select("submission_id", TITLE, SUMMARY, TEXT).distinct()


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated unlabelled submissions with a ``content`` column."""
    return prepare_submissions(raw_submissions(spark, data_dir))


def prepare_delivery_folder(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Unpack the CSV deliveries and return their new folder and the required ``max_fields``."""
    files = read_table(spark, data_dir, "dump_files")
    return unpack_deliveries(
        files, new_shared_path(spark, "deliveries")
    ), compute_max_fields(files)


def delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from the delivered CSV files."""
    source_dir, max_fields = prepare_delivery_folder(spark, data_dir)
    return read_deliveries(spark, source_dir, max_fields=max_fields)


def model_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the English stop words used by the classifiers."""
    return read_stop_words(spark, data_dir, "english")


def profile_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop words used for profiling: the English list plus the word-cloud additions."""
    return read_stop_words(spark, data_dir, "english", "profile")
