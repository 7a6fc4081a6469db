"""Unsupervised jobs for subtopic clustering and topic modelling."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models.features import count_terms, learn_vocabulary
from shelfmark.models.subtopics import cluster_subtopics
from shelfmark.models.topics import find_topics
from shelfmark.plans import inputs
from shelfmark.sources.storage import store


def cluster_category_subtopics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category's articles into three subtopics to suggest category splits."""
    examples = store(inputs.examples(spark, data_dir), "examples")
    vocabulary = learn_vocabulary(examples, inputs.model_stop_list(spark, data_dir))
    return cluster_subtopics(count_terms(examples, vocabulary), len(vocabulary))


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised topic model and report each topic's prevalence per category."""
    articles = inputs.cleaned_corpus(spark, data_dir)
    return find_topics(articles, inputs.profile_stop_list(spark, data_dir))
