"""Token frequencies per category and the profiles derived from them.

Tokens are counted by (category, token) with partial aggregation in each task, so work is
distributed across the vocabulary even when categories are few or skewed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
)

from shelfmark.columns import CATEGORY, TEXT
from shelfmark.functions.text import tokenize, words
from shelfmark.operators.ranking import top_overall, top_per_group
from shelfmark.operators.stop_words import (
    StopWords,
    profile_stop_words,
    remove_stop_words,
)

TOP_K = 50
MIN_COUNT = 2

Tokenizer = Callable[[str], Column]


def explode_tokens(
    df: DataFrame, *keep_cols: str, text_col: str = TEXT, split: Tokenizer = words
) -> DataFrame:
    """Explode text into one row per ``token`` occurrence, retaining ``keep_cols``."""
    return df.select(*keep_cols, explode(split(text_col)).alias("token"))


def count_tokens(
    articles: DataFrame,
    stop_words: StopWords | None = None,
    *,
    category_col: str = CATEGORY,
    text_col: str = TEXT,
    split: Tokenizer = words,
) -> DataFrame:
    """Count token ``occurrences`` per category (term frequency, not document frequency).

    If provided, ``stop_words`` fully replaces the default, :func:`profile_stop_words`.
    """
    tokens = explode_tokens(articles, category_col, text_col=text_col, split=split)
    counts = tokens.groupBy(category_col, "token").agg(count("*").alias("occurrences"))
    return remove_stop_words(
        counts, profile_stop_words() if stop_words is None else stop_words
    )


def drop_rare_tokens(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Keep the tokens that occur at least ``min_count`` times in their category."""
    return counts.filter(col("occurrences") >= min_count)


def rank_tokens(
    counts: DataFrame,
    *,
    top_k: int = TOP_K,
    min_count: int = MIN_COUNT,
    category_col: str = CATEGORY,
) -> DataFrame:
    """Return the ``top_k`` most frequent tokens per category, breaking ties by token ascending."""
    order_by = [desc("occurrences"), "token"]
    ranked = top_per_group(
        drop_rare_tokens(counts, min_count),
        [category_col],
        order_by,
        top_k,
        "token_rank",
    )
    return ranked.select(category_col, "token_rank", "token", "occurrences")


def build_frequency_maps(
    ranked: DataFrame, *, category_col: str = CATEGORY
) -> DataFrame:
    """Aggregate ranked tokens into one ``freqs`` map per category, with entries sorted by token."""
    entries = sort_array(collect_list(struct("token", "occurrences")))
    return ranked.groupBy(category_col).agg(map_from_entries(entries).alias("freqs"))


def add_cloud_weights(ranked: DataFrame, *, category_col: str = CATEGORY) -> DataFrame:
    """Add a word cloud ``weight``: each token's count divided by its category's maximum."""
    max_count = F.max("occurrences").over(Window.partitionBy(category_col))
    return ranked.withColumn("weight", col("occurrences") / max_count)


def top_token_maps(
    articles: DataFrame,
    *,
    top_k: int = TOP_K,
    min_count: int = MIN_COUNT,
    stop_words: StopWords | None = None,
    category_col: str = CATEGORY,
    text_col: str = TEXT,
    split: Tokenizer = tokenize,
) -> DataFrame:
    """Count and rank tokens, and return a frequency map of each category's top tokens.

    With the default ``split``, repeated whitespace produces empty tokens. They are counted unless
    the stop words include the empty string, as the default list does.
    """
    counts = count_tokens(
        articles, stop_words, category_col=category_col, text_col=text_col, split=split
    )
    ranked = rank_tokens(
        counts, top_k=top_k, min_count=min_count, category_col=category_col
    )
    return build_frequency_maps(ranked, category_col=category_col)


def distinctive_tokens(
    counts: DataFrame,
    *,
    top_k: int = TOP_K,
    min_count: int = MIN_COUNT,
    category_col: str = CATEGORY,
) -> DataFrame:
    """Return each category's top tokens by ``score``: count / (count in other categories + 1)."""
    total_occurrences = F.sum("occurrences").over(Window.partitionBy("token"))
    with_other_counts = counts.withColumn(
        "elsewhere", total_occurrences - col("occurrences")
    )
    scored = drop_rare_tokens(with_other_counts, min_count).withColumn(
        "score", expr("occurrences / (elsewhere + 1)")
    )
    ranked = top_per_group(
        scored, [category_col], [desc("score"), "token"], top_k, "token_rank"
    )
    return ranked.select(
        category_col, "token_rank", "token", "occurrences", "elsewhere", "score"
    )


def shared_cloud_tokens(
    ranked: DataFrame, *, category_col: str = CATEGORY
) -> DataFrame:
    """Return the ranked tokens that appear in more than one category."""
    token_stats = ranked.groupBy("token").agg(
        count("*").cast("int").alias("cloud_count"),
        sort_array(collect_list(category_col)).alias("categories"),
        F.sum("occurrences").alias("occurrences"),
    )
    return token_stats.filter("cloud_count > 1")


def top_tokens_by_document_frequency(
    articles: DataFrame,
    stop_words: StopWords,
    *,
    top_k: int = TOP_K,
    category_col: str = CATEGORY,
    text_col: str = TEXT,
) -> DataFrame:
    """Return the ``top_k`` tokens by document frequency, with each token's category count."""
    category_doc_freqs = count_tokens(
        articles,
        stop_words,
        category_col=category_col,
        text_col=text_col,
        split=lambda text: array_distinct(words(text)),
    )
    doc_freqs = category_doc_freqs.groupBy("token").agg(
        F.sum("occurrences").alias("article_count"),
        count("*").cast("int").alias("category_count"),
    )
    share = try_divide("article_count", articles.select(count("*")).scalar())
    return top_overall(
        doc_freqs, [desc("article_count"), "token"], top_k, "token_rank"
    ).select(
        "token_rank",
        "token",
        "article_count",
        share.alias("article_share"),
        "category_count",
    )
