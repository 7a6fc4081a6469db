"""Jobs that profile categories by token frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.columns import CATEGORY, SUMMARY
from shelfmark.functions.text import tokenize, words
from shelfmark.operators import tokens
from shelfmark.operators.audits import tag_terms
from shelfmark.operators.cleaning import project_clean_articles, drop_incomplete
from shelfmark.operators.similarity import vocabulary_similarity
from shelfmark.operators.stop_words import remove_stop_words
from shelfmark.plans import inputs
from shelfmark.sources.catalog import register_views
from shelfmark.sources.tables import read_stop_words, read_table, spread

# Maps each stop list name to its language code.
LANGUAGE_CODES = {"english": "en", "french": "fr", "german": "de", "spanish": "es"}


def _token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = inputs.cleaned_corpus(spark, data_dir)
    return tokens.count_tokens(articles, inputs.profile_stop_list(spark, data_dir))


def token_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per category, excluding stop words and tokens that occur only once."""
    return tokens.drop_rare_tokens(_token_counts(spark, data_dir))


def top_tokens_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map of the 50 most frequent content tokens to their counts for each category."""
    articles = inputs.cleaned_corpus(spark, data_dir)
    stop_words = inputs.profile_stop_list(spark, data_dir)
    return tokens.top_token_maps(articles, stop_words=stop_words, split=words)


def profiled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the categories that have a word cloud under the built-in stop list, sorted by name."""
    register_views(
        token_maps=tokens.top_token_maps(inputs.cleaned_corpus(spark, data_dir))
    )
    return spark.sql("""
        SELECT categoria, size(freqs) AS cloud_tokens, array_max(map_values(freqs)) AS top_count
        FROM token_maps ORDER BY categoria
        """)


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word cloud's ranked tokens, weighted relative to its most frequent token."""
    return tokens.add_cloud_weights(tokens.rank_tokens(_token_counts(spark, data_dir)))


def top_tokens_custom_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tokens using only the ``custom`` stop list, which does not filter out empty tokens."""
    articles = inputs.cleaned_corpus(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir, "custom")
    return tokens.rank_tokens(tokens.count_tokens(articles, stop_words, split=tokenize))


def top_summary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank summary tokens, with the ``custom`` stop words added to the default stop list."""
    summaries = project_clean_articles(
        inputs.raw_corpus(spark, data_dir), CATEGORY, SUMMARY
    )
    stop_words = read_stop_words(spark, data_dir, "english", "profile", "custom")
    return tokens.rank_tokens(
        tokens.count_tokens(summaries, stop_words, text_col=SUMMARY)
    )


def top_tokens_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tokens in the ``documents`` table by language, using language-specific stop lists."""
    documents = drop_incomplete(
        spread(read_table(spark, data_dir, "documents")), ["text", "lang"]
    )
    common_stop_words = read_stop_words(spark, data_dir, "profile")
    language_stop_words = (
        read_stop_words(spark, data_dir, *LANGUAGE_CODES)
        .select(col("list_name").alias("lang"), "word")
        .replace(LANGUAGE_CODES, subset=["lang"])
    )
    counts = tokens.count_tokens(
        documents, common_stop_words, category_col="lang", text_col="text"
    )
    return tokens.rank_tokens(
        remove_stop_words(counts, language_stop_words, "lang"), category_col="lang"
    )


def distinctive_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's tokens by their frequency relative to all other categories."""
    return tokens.distinctive_tokens(_token_counts(spark, data_dir))


def ambiguous_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that appear in the word clouds of multiple categories."""
    return tokens.shared_cloud_tokens(
        tokens.rank_tokens(_token_counts(spark, data_dir))
    )


def category_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity of category token counts to detect overlap."""
    return vocabulary_similarity(_token_counts(spark, data_dir))


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 tokens by document frequency, excluding existing stop words."""
    articles = inputs.cleaned_corpus(spark, data_dir)
    return tokens.top_tokens_by_document_frequency(
        articles, inputs.profile_stop_list(spark, data_dir)
    )


def tag_watched_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the articles that mention place names or other terms on the editors' watch list."""
    articles = inputs.cleaned_corpus(spark, data_dir)
    return tag_terms(articles, read_table(spark, data_dir, "watch_terms"))
