"""Jobs for deterministic sampling and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.columns import CATEGORY, ID, SUMMARY, TEXT, TITLE
from shelfmark.operators import sampling
from shelfmark.operators.cleaning import project_clean_articles
from shelfmark.plans import inputs
from shelfmark.sources.storage import new_shared_path
from shelfmark.sources.tables import table_path


def build_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 40 raw articles per category and write them as a CSV dataset for tests."""
    source = table_path(data_dir, "articles")
    destination = new_shared_path(spark, "sample")
    sample = sampling.write_balanced_sample(spark, source, destination)
    return sample.rows.select(CATEGORY, "draw", ID, TITLE, SUMMARY, TEXT)


def sample_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the balanced sample's rows per category, before and after cleaning."""
    raw = inputs.raw_corpus(spark, data_dir)
    return sampling.summarize_sample_balance(raw, sampling.balanced_sample(raw))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean article to the train or test split."""
    articles = project_clean_articles(inputs.raw_corpus(spark, data_dir), CATEGORY)
    return sampling.assign_split(articles).select(ID, CATEGORY, "split")
