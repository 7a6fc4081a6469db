"""Tests for article counts, length statistics and token profiles on small datasets."""

import pytest
from pyspark.sql.functions import col

from shelfmark.operators import sizes, tokens
from shelfmark.operators.bounds import collect_bounded
from shelfmark.operators.similarity import vocabulary_similarity
from shelfmark.operators.stop_words import profile_stop_words
from shelfmark.sources.tables import read_stop_words
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture
def texts(articles):
    def build_corpus(**by_category):
        return articles(
            *[
                ("t", "s", doc, name)
                for name, docs in by_category.items()
                for doc in docs
            ]
        )

    return build_corpus


def test_article_counts_are_sorted_by_count_desc_then_name(texts):
    counts_df = sizes.count_articles(texts(c=["x"], b=["x", "x"], a=["x"]))
    assert counts_df.collect() == [("b", 2), ("a", 1), ("c", 1)]


def test_length_stats_are_sorted_by_mean_desc(texts):
    stats_df = sizes.length_stats(texts(a=["ab", "abcd"], b=["", "0123456789"]))
    assert stats_df.collect() == [("b", 10, 0, 5.0, 1), ("a", 4, 2, 3.0, 2)]


def test_word_stats_ignore_extra_whitespace(texts):
    assert rows_of(sizes.word_stats(texts(a=[" a  b\nc ", " "]))) == [
        ("a", 3, 3, 0, 1.5)
    ]


def test_profile_stop_words_defaults_and_overrides(spark, data_dir):
    expected = {
        row.word
        for row in read_stop_words(spark, data_dir, "english", "profile").collect()
    }
    assert set(profile_stop_words()) == expected >= {"the", "one", "http", ""}
    assert {"und", "twenty", "zzz"} <= set(profile_stop_words("german", extra=["zzz"]))


def test_token_maps_count_occurrences_excluding_stop_words_and_rare_tokens(texts):
    corpus_df = texts(
        tech=["the spark spark engine", "the  spark  cluster"], rare=["once"]
    )
    assert rows_of(tokens.top_token_maps(corpus_df)) == [("tech", {"spark": 3})]


def test_token_repeated_in_one_article_meets_min_count(texts):
    assert rows_of(tokens.top_token_maps(texts(c=["alpha beta beta"]))) == [
        ("c", {"beta": 2})
    ]


def test_custom_stop_words_replace_defaults_and_ignore_case(texts):
    maps_df = tokens.top_token_maps(
        texts(c=["The  the  Spark spark"]), stop_words=["SPARK"]
    )
    assert rows_of(maps_df) == [("c", {"the": 2, "": 2})]


def test_ties_are_broken_alphabetically_without_exceeding_top_k(spark):
    df = spark.createDataFrame(
        [("x", "d c b a a"), ("x", None)], "kind string, body string"
    )
    maps_df = tokens.top_token_maps(
        df, top_k=2, min_count=1, stop_words=[], category_col="kind", text_col="body"
    )
    assert rows_of(maps_df) == [("x", {"a": 2, "b": 1})]


def test_similarity_aggregates_across_tasks_without_overflow(spark):
    tokens_df = spark.range(30_000).select(col("id").cast("string").alias("token"))
    counts_df = (
        tokens_df.selectExpr("'a' AS categoria", "token", "3L AS occurrences")
        .union(tokens_df.filter("id < 7500").selectExpr("'b'", "token", "5000000000L"))
        .union(spark.sql("SELECT 'c', 'alone', 1L"))
    )
    expected = [("a", "b", 7_500, 0.5), ("a", "c", 0, 0.0), ("b", "c", 0, 0.0)]
    assert_same_rows(vocabulary_similarity(counts_df), expected)


def test_similarity_scales_to_thousands_of_categories(spark):
    counts_df = spark.range(4_097).selectExpr(
        "string(id) AS categoria", "string(id div 2) AS token", "3L AS occurrences"
    )
    pairs_df = vocabulary_similarity(counts_df)
    totals_df = pairs_df.selectExpr("count(*)", "sum(shared_tokens)", "sum(cosine)")
    assert totals_df.first() == (4_097 * 4_096 // 2, 2_048, 2_048)


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")
