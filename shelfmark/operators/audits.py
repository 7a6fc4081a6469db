"""Data quality audits for articles that pass cleaning but need editorial review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lower,
    sort_array,
)

from shelfmark.columns import CATEGORY, ID, SUMMARY, TEXT, TITLE
from shelfmark.functions.hashing import fingerprint
from shelfmark.functions.text import normalize, words
from shelfmark.operators.bounds import join_lookup
from shelfmark.operators.cleaning import project_clean_articles, drop_incomplete
from shelfmark.sources.storage import materialize


def find_cross_category_duplicates(raw: DataFrame) -> DataFrame:
    """Return one row per article that has exact duplicates in multiple categories."""
    article_categories = (
        drop_incomplete(raw)
        .groupBy(fingerprint(SUMMARY, TEXT).alias("body"), TITLE, CATEGORY)
        .agg(F.min(ID).alias(ID), count("*").alias("copies"))
    )
    articles = article_categories.groupBy("body", TITLE).agg(
        F.min(ID).alias(ID),
        count("*").cast("int").alias("category_count"),
        sort_array(collect_list(CATEGORY)).alias("categories"),
        F.sum("copies").alias("raw_rows"),
    )
    return articles.filter("category_count > 1").select(
        ID, TITLE, "category_count", "categories", "raw_rows"
    )


def find_duplicates_after_cleaning(raw: DataFrame) -> DataFrame:
    """Return articles that become duplicates only after text normalisation.

    The article with the lowest id in each group is omitted and referenced as ``kept_row_id``.
    """
    clean_fingerprint = fingerprint(TITLE, SUMMARY, normalize(TEXT), CATEGORY)
    variants = materialize(
        project_clean_articles(raw, TITLE, CATEGORY, cleaned=clean_fingerprint)
    )
    duplicate_groups = (
        variants.groupBy("cleaned")
        .agg(F.min(ID).alias("kept_row_id"), count("*").alias("variants"))
        .filter("variants > 1")
    )
    return (
        join_lookup(variants, materialize(duplicate_groups), ["cleaned"])
        .filter(col(ID) != col("kept_row_id"))
        .select(ID, "kept_row_id", TITLE, CATEGORY)
    )


def tag_terms(articles: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Match clean articles to ``watch_terms``, returning one row per article and ``tag_name``."""
    tag_lookup = watch_terms.select("tag_name", lower("term").alias("word")).distinct()
    article_words = articles.select(ID, CATEGORY, explode(words(TEXT)).alias("word"))
    return (
        join_lookup(article_words, tag_lookup, ["word"])
        .groupBy(ID, "tag_name", CATEGORY)
        .agg(
            count("*").alias("mentions"), sort_array(collect_set("word")).alias("terms")
        )
    )
