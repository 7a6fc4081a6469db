"""Jobs that expose each stage of the classifier's feature pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shelfmark.columns import CATEGORY, CONTENT, ID, TEXT
from shelfmark.functions.text import tokenize
from shelfmark.models import features
from shelfmark.operators.cleaning import project_clean_articles
from shelfmark.operators.stop_words import filter_token_arrays
from shelfmark.plans import inputs
from shelfmark.sources.storage import store


def _vectorize_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[list[str], DataFrame]:
    """Return the clean corpus's vocabulary and a term count vector for each article."""
    examples = store(inputs.examples(spark, data_dir).select(ID, CONTENT), "examples")
    terms = features.learn_vocabulary(examples, inputs.model_stop_list(spark, data_dir))
    return terms, features.count_terms(examples, terms)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's input by concatenating the summary and the cleaned full text."""
    return inputs.examples(spark, data_dir)


def prepare_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the training preprocessing to unlabelled articles without filtering any out."""
    return inputs.submissions(spark, data_dir).select("submission_id", TEXT, CONTENT)


def model_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article's content, count the tokens, and remove English stop words."""
    tokenized = inputs.examples(spark, data_dir).select(
        ID, tokenize(CONTENT).alias("pieces")
    )
    stop_words = inputs.model_stop_list(spark, data_dir)
    filtered = filter_token_arrays(tokenized, stop_words, "pieces", "tokens")
    return filtered.select(ID, size("pieces").alias("token_count"), "tokens")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map label indices to category names, in descending order of frequency."""
    return features.index_labels(
        project_clean_articles(inputs.raw_corpus(spark, data_dir), CATEGORY)
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's vocabulary from the 10,000 most frequent tokens in the corpus."""
    examples = inputs.examples(spark, data_dir)
    return features.build_vocabulary_table(
        examples, inputs.model_stop_list(spark, data_dir)
    )


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each clean article as a sparse bag-of-words vector."""
    _, counts = _vectorize_corpus(spark, data_dir)
    indices, values = features.unpack_sparse_vector(features.COUNTS)
    return counts.select(
        ID,
        indices.alias("term_indices"),
        values.cast("array<int>").alias("term_counts"),
    )


def feature_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each term's per-article count for scaling."""
    terms, counts = _vectorize_corpus(spark, data_dir)
    return features.compute_term_stats(counts, terms)


def scaled_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts divided by their standard deviation, one row per feature vector entry."""
    terms, counts = _vectorize_corpus(spark, data_dir)
    return features.scale_term_counts(counts, terms)
