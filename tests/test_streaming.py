"""Check that multi-batch streams match full-table reference SQL after a crash and restart."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from shelfmark.models.stored import StoredModel
from shelfmark.operators.tokens import rank_tokens
from shelfmark.plans import inputs, streams_sql
from shelfmark.sources.deliveries import stream_deliveries
from shelfmark.sources.tables import stream_table
from shelfmark.streaming.corpus import (
    StreamingCategoryProfile,
    StreamingCleanCorpus,
    StreamingTokenCounts,
)
from shelfmark.streaming.predictions import (
    StreamingCategorization,
    StreamingDailyAccuracy,
)
from shelfmark.streaming.refilings import StreamingCategoryChangeCounts
from tests.comparing import assert_matches_sql, rows_of
from tests.corpora import add_file, at, edge_case_tables


def crash_after_storing(table):
    """Patch the table to fail after writing a micro-batch but before the checkpoint commit."""
    original_store = table.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("stopped")

    table.store = store_and_crash
    return table


def run_stream_with_restarts(open_table, read_stream, write_input, rows):
    """Write the rows in three batches, restarting the stream after each. The second run crashes."""
    first, second, third = (rows[start::3] for start in range(3))
    write_input(first)
    open_table().catch_up(read_stream())
    write_input(second)
    with pytest.raises(StreamingQueryException, match="stopped"):
        crash_after_storing(open_table()).catch_up(read_stream())
    write_input(third)
    return open_table().catch_up(read_stream())


@pytest.fixture
def follow_table(spark, tmp_path):
    def run_stream(source_name, table_cls, *args):
        return run_stream_with_restarts(
            lambda: table_cls(spark, str(tmp_path / "live"), *args),
            lambda: stream_table(spark, str(tmp_path), source_name),
            lambda rows: add_file(tmp_path, source_name, rows),
            edge_case_tables()[source_name],
        )

    return run_stream


def test_delivery_ingestion_matches_sql(spark, odd_dir, tmp_path):
    def write_deliveries(files):
        for file_id, _, content in files:
            (tmp_path / "in" / f"{file_id}.csv").write_bytes(content.encode())

    (tmp_path / "in").mkdir()
    corpus_df = run_stream_with_restarts(
        lambda: StreamingCleanCorpus(spark, str(tmp_path / "live")),
        lambda: stream_deliveries(spark, str(tmp_path / "in"), files_per_batch=3),
        write_deliveries,
        edge_case_tables()["dump_files"],
    )
    assert_matches_sql(corpus_df, odd_dir, streams_sql.STREAM_DUMP_INGEST)


def test_category_profile_matches_sql(follow_table, odd_dir):
    profile_df = follow_table("articles", StreamingCategoryProfile)
    assert_matches_sql(profile_df, odd_dir, streams_sql.STREAM_CATEGORY_PROFILE)


def test_token_counts_match_sql(spark, follow_table, odd_dir):
    counts_df = follow_table(
        "articles", StreamingTokenCounts, inputs.profile_stop_list(spark, odd_dir)
    )
    assert_matches_sql(rank_tokens(counts_df), odd_dir, streams_sql.STREAM_TOP_TOKENS)


def test_categorization_matches_sql(spark, follow_table, odd_dir):
    predictions_df = follow_table(
        "new_articles", StreamingCategorization, StoredModel.load(spark, odd_dir)
    )
    assert_matches_sql(predictions_df, odd_dir, streams_sql.STREAM_CATEGORIZE_ARTICLES)


def test_daily_accuracy_matches_sql(follow_table, odd_dir):
    accuracy_df = follow_table("prediction_log", StreamingDailyAccuracy)
    assert_matches_sql(accuracy_df, odd_dir, streams_sql.STREAM_DAILY_ACCURACY)


def test_category_change_counts_match_sql(spark, follow_table, odd_dir):
    articles_df = inputs.raw_corpus(spark, odd_dir)
    counts_df = follow_table(
        "article_revisions", StreamingCategoryChangeCounts, articles_df
    )
    assert_matches_sql(counts_df, odd_dir, streams_sql.STREAM_REFILING_COUNTS)


def test_row_is_looked_up_in_corpus_only_on_first_revision(spark, articles, tmp_path):
    def apply_category_changes(corpus_df, *changes):
        rows = [
            (n, row_id, at(n), False, "t", "s", "d", category)
            for n, row_id, category in changes
        ]
        add_file(tmp_path, "article_revisions", rows)
        table = StreamingCategoryChangeCounts(spark, str(tmp_path / "live"), corpus_df)
        return rows_of(
            table.catch_up(stream_table(spark, str(tmp_path), "article_revisions"))
        )

    corpus_df = articles(*[("t", "s", "d", "a")] * 3)
    assert apply_category_changes(corpus_df, (1, 0, "b"), (2, 1, "b"), (3, 2, "b")) == [
        ("a", "b", 3)
    ]
    assert apply_category_changes(articles(), (4, 0, "a"), (5, 1, "c")) == [
        ("a", "b", 1),
        ("a", "c", 1),
    ]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    table = StreamingCleanCorpus(spark, str(tmp_path / "live"))
    add_file(tmp_path, "articles", [(1, "recent", "s", "d", "c")])
    table.catch_up(stream_table(spark, str(tmp_path), "articles"))
    add_file(tmp_path, "articles", [(2, "from the archive", "s", "d", "c")])
    os.utime(tmp_path / "articles.parquet" / "1.parquet", (10**9, 10**9))
    assert table.catch_up(stream_table(spark, str(tmp_path), "articles")).count() == 2


def test_hot_key_duplicates_are_dropped_before_state_store(spark, tmp_path):
    add_file(
        tmp_path,
        "articles",
        [(row_id, "hub", "s", "d", "c") for row_id in range(5_000)],
    )
    original_conf = spark.conf.getAll
    table = StreamingCleanCorpus(spark, str(tmp_path / "live"))
    query = table.start(stream_table(spark, str(tmp_path), "articles"))
    query.awaitTermination()

    [state] = query.lastProgress.stateOperators
    assert table.read().count() == state.numRowsTotal == 1
    assert state.customMetrics["numDroppedDuplicateRows"] == 0
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert spark.conf.getAll == original_conf
