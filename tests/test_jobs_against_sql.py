"""Check that every job with a reference SQL query matches DuckDB's result for that query."""

import importlib
import importlib.util

import pytest

from shelfmark import plans
from tests.comparing import assert_matches_sql

JOBS = plans.discover_jobs()


def _get_job_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


SQL_STATEMENTS = {name: sql for name in JOBS if (sql := _get_job_sql(name))}

# The excluded job uses the built-in stop words, which differ from the stop_words test table.
JOBS_FOR_ARBITRARY_TABLES = [
    name for name in SQL_STATEMENTS if name != "profiled_categories"
]

# Training on an empty corpus is an error.
JOBS_WITHOUT_TRAINING = [
    name for name in SQL_STATEMENTS if name != "swap_classifier_stages"
]

JOBS_WITH_LOOKUPS = [
    "build_balanced_sample",
    "clean_csv_by_header",
    "duplicates_after_cleaning",
    "explain_article_predictions",
    "file_new_articles",
    "length_outliers",
    "model_tokens",
    "off_topic_audit",
    "refresh_token_counts",
    "stream_categorize_articles",
    "stream_refiling_counts",
    "tag_watched_terms",
    "upsert_revisions",
    "vocabulary_coverage",
    "word_cloud_weights",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_corpus(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", JOBS_FOR_ARBITRARY_TABLES)
def test_job_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", JOBS_WITHOUT_TRAINING)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_matches_sql_with_broadcast_disabled(spark, odd_dir, no_broadcast, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, SQL_STATEMENTS[name])
