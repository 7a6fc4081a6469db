"""Approximate profiles from fixed-size sketches, for corpora too expensive to profile exactly.

Each task aggregates its rows into one sketch per category, so only the sketches are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
)

from shelfmark.columns import CATEGORY, SUMMARY, TEXT, TITLE
from shelfmark.operators.bounds import join_lookup
from shelfmark.operators.cleaning import drop_incomplete
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.sizes import LENGTH
from shelfmark.operators.stop_words import StopWords, build_stop_word_table
from shelfmark.operators.tokens import TOP_K, explode_tokens

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Error bound of a frequent-items sketch with m counters: this factor * total occurrences / m.
_FREQUENT_ITEMS_ERROR = 3.5

# Each hash level holds this many times fewer tokens than the previous level.
_LEVEL_RATIO = 32


def _distinct_estimate(value: Column | str) -> Column:
    estimate = hll_sketch_estimate(hll_sketch_agg(value, _REGISTER_BITS))
    return least(estimate, count("*")).alias("distinct_estimate")


def _content_tokens(articles: DataFrame, stop_words: StopWords) -> DataFrame:
    stop_words_df = build_stop_word_table(articles.sparkSession, stop_words)
    # The text hash salts frequent tokens if the stop word list is too large to broadcast.
    hashed = articles.withColumn("_text", xxhash64(TEXT))
    tokens = explode_tokens(hashed, CATEGORY, "_text")
    return join_lookup(tokens, stop_words_df, ["token"], "left_anti")


def estimate_distinct_articles(raw: DataFrame) -> DataFrame:
    """Count the complete raw rows per category and estimate how many are distinct."""
    return (
        drop_incomplete(raw)
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("complete_rows"),
            _distinct_estimate(xxhash64(TITLE, SUMMARY, TEXT)),
        )
    )


def estimate_vocabulary_sizes(articles: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count token occurrences per category and estimate the number of distinct tokens."""
    return (
        _content_tokens(articles, stop_words)
        .groupBy(CATEGORY)
        .agg(count("*").alias("total_tokens"), _distinct_estimate(xxhash64("token")))
    )


def estimate_length_quantiles(
    lengths: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    *,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the length at each percentile (``pct``) per category, within ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(LENGTH, fractions, math.ceil(1 / rank_error))
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        lengths.groupBy(CATEGORY)
        .agg(quantiles.alias("quantiles"))
        .select(CATEGORY, explode(by_percentile).alias("pct", LENGTH))
    )


def estimate_frequent_tokens(
    articles: DataFrame,
    stop_words: StopWords,
    *,
    top_k: int = TOP_K,
    error: float = 0.0002,
) -> DataFrame:
    """Estimate each category's ``top_k`` token counts to within ``error`` times its token total.

    A saturated sketch reports only tokens whose counts exceed its error bound, possibly none.
    Tokens are therefore hashed into progressively smaller levels, each with its own sketch. The
    first level that fits its sketch is exact and has enough tokens to fill the result. The text
    is scanned once.
    """
    num_counters = max(
        4 * _LEVEL_RATIO * top_k, math.ceil(_FREQUENT_ITEMS_ERROR / error)
    )
    hash_fraction = (shiftrightunsigned(xxhash64("token"), 11) + 1) / 2**53
    estimates = (
        _content_tokens(articles, stop_words)
        .groupBy(CATEGORY, floor(-log(hash_fraction) / math.log(_LEVEL_RATIO)))
        .agg(expr(f"approx_top_k(token, {top_k}, {num_counters})").alias("top"))
        .select(CATEGORY, inline("top").alias("token", "estimate"))
    )
    order_by = [desc("estimate"), "token"]
    ranked = top_per_group(estimates, [CATEGORY], order_by, top_k, "token_rank")
    return ranked.select(CATEGORY, "token_rank", "token", "estimate")
