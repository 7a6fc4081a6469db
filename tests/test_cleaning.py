"""Tests for the article cleaning steps and the order they run in."""

import pytest
from pyspark.sql.functions import col

from shelfmark.operators import cleaning
from shelfmark.plans.cleaning import clean_corpus
from shelfmark.sources.tables import read_table
from tests.comparing import assert_same_rows, rows_of


def test_deduplication_keeps_lowest_row_id(articles):
    raw_df = articles(
        ("t", "s", "Doc", "c"), ("u", "s", "Doc", "c"), ("t", "s", "Doc", "c")
    )
    expected = [(0, "t", "s", "doc", "c"), (1, "u", "s", "doc", "c")]
    assert rows_of(cleaning.clean_articles(raw_df)) == expected


def test_drops_rows_with_nulls_but_keeps_empty_strings(articles):
    raw_df = articles(("t", None, "doc", "c"), ("", "", "!!!", ""))
    assert rows_of(cleaning.clean_articles(raw_df)) == [(1, "", "", "", "")]


def test_deduplication_runs_before_text_normalisation(articles):
    raw_df = articles(("t", "S!", "Doc", "c"), ("t", "S!", "<b>doc</b>", "c"))
    clean_df = cleaning.clean_articles(raw_df)
    assert rows_of(clean_df.drop("row_id")) == [("t", "S!", "doc", "c")] * 2
    assert cleaning.clean_articles(clean_df).count() == 1


@pytest.mark.parametrize("index", ["_c0", "Unnamed: 0", "source_index"])
def test_deduplication_ignores_csv_index_column(articles, index):
    raw_df = articles(*[("t", "s", "doc", "c")] * 2).withColumnRenamed("row_id", index)
    assert rows_of(cleaning.clean_articles(raw_df)) == [("t", "s", "doc", "c")]


def test_extra_columns_are_preserved_and_included_in_deduplication_key(articles):
    raw_df = articles(*[("t", "s", "doc", "c")] * 3).withColumn(
        "edition", col("row_id") > 0
    )
    clean_df = cleaning.clean_articles(raw_df)
    assert rows_of(clean_df.select("row_id", "edition")) == [(0, False), (1, True)]


def test_clean_view_and_stored_corpus_match_clean_articles(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "articles").repartition(5)
    clean_df = cleaning.clean_articles(raw_df)
    stored = cleaning.store_clean_corpus(raw_df, str(tmp_path / "clean"))
    assert_same_rows(cleaning.clean_view(raw_df), clean_df)
    assert_same_rows(stored.articles, clean_df)
    assert (stored.raw_rows, stored.clean_rows) == (raw_df.count(), clean_df.count())


def test_store_clean_corpus_overwrites_existing_output(articles, tmp_path):
    cleaning.store_clean_corpus(
        articles(("old", "s", "d", "c")), str(tmp_path / "clean")
    )
    stored = cleaning.store_clean_corpus(
        articles(("new", "s", "d", "c")), str(tmp_path / "clean")
    )
    assert rows_of(stored.articles.select("title")) == [("new",)]


def test_clean_corpus_registers_sql_view(spark, odd_dir):
    assert_same_rows(
        clean_corpus(spark, odd_dir), spark.sql("SELECT * FROM clean_articles")
    )


def test_missing_required_column_raises(spark, articles, tmp_path):
    articles(("t", "s", "d", "c")).drop("summary").write.parquet(
        f"{tmp_path}/articles.parquet"
    )
    with pytest.raises(ValueError, match="summary"):
        clean_corpus(spark, str(tmp_path))
