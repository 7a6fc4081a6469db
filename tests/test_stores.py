"""Tests for how stores handle late, replayed and interrupted updates."""

import random

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from shelfmark.operators.cleaning import clean_articles
from shelfmark.operators.tokens import count_tokens
from shelfmark.models.stored import StoredModel
from shelfmark.plans import upkeep_sql
from shelfmark.sources.tables import read_table
from shelfmark.stores.clean_corpus import CleanCorpusStore
from shelfmark.stores.intake import SubmissionStore
from shelfmark.stores.revised_corpus import RevisedCorpus, split_revision_batches
from shelfmark.stores.token_counts import TokenCountStore
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.corpora import edge_case_tables, to_arrow

REVISIONS = edge_case_tables()["article_revisions"]


@pytest.fixture
def revisions(spark):
    return lambda rows: spark.createDataFrame(to_arrow("article_revisions", rows))


@pytest.fixture
def corpus(spark, odd_dir, tmp_path):
    store = RevisedCorpus(spark, str(tmp_path / "corpus"))
    store.load(read_table(spark, odd_dir, "articles"))
    return store


def failing(df):
    return df.withColumn("documents", concat("documents", raise_error(lit("stopped"))))


def test_merge_inserts_only_new_raw_articles(spark, articles, tmp_path):
    store = CleanCorpusStore(spark, str(tmp_path))
    store.merge(articles(("t", "s", "Old", "c")), "corpus")
    delivery_df = articles(
        *[("t", "s", text, "c") for text in ("Old", "OLD", "new", "new", None)]
    )
    with pytest.raises(Exception, match="stopped"):
        store.merge(failing(delivery_df), "dump")
    for origin in ("dump", "resent"):
        CleanCorpusStore(spark, str(tmp_path)).merge(delivery_df, origin)
    expected = [("new", "dump"), ("old", "corpus"), ("old", "dump")]
    assert rows_of(store.read().select("documents", "origin")) == expected


@pytest.mark.parametrize("seed", range(2))
def test_merge_is_independent_of_revision_order_and_batching(
    corpus, revisions, odd_dir, seed
):
    shuffled = random.Random(seed).sample(REVISIONS, len(REVISIONS))
    for start in range(0, len(shuffled), 5):
        corpus.merge(revisions(shuffled[start : start + 5]))
    assert_matches_sql(
        corpus.read().drop("fingerprint"), odd_dir, upkeep_sql.UPSERT_REVISIONS
    )


def test_compaction_preserves_rows_versions_and_tombstones(corpus, revisions, odd_dir):
    initial_rows = rows_of(corpus.read())
    corpus.merge(revisions(REVISIONS[:8]))
    merged_rows = rows_of(corpus.read())
    corpus.compact()
    assert (rows_of(corpus.read(0)), rows_of(corpus.read())) == (
        initial_rows,
        merged_rows,
    )
    assert not any("/merges/" in file for file in corpus.read().inputFiles())

    assert corpus.merge(revisions(REVISIONS[8:])) == 2
    assert_matches_sql(
        corpus.read().drop("fingerprint"), odd_dir, upkeep_sql.UPSERT_REVISIONS
    )


def test_merges_are_compacted_at_configured_interval(
    spark, revisions, odd_dir, tmp_path
):
    corpus = RevisedCorpus(spark, str(tmp_path), compact_every=2)
    corpus.load(read_table(spark, odd_dir, "articles"))
    for start in range(3):
        corpus.merge(revisions(REVISIONS[start::3]))
    batch_dirs = {
        "/".join(file.split("/")[-3:-1]) for file in corpus.read().inputFiles()
    }
    assert batch_dirs == {"bases/batch=2", "merges/batch=3"}
    assert_matches_sql(
        corpus.read().drop("fingerprint"), odd_dir, upkeep_sql.UPSERT_REVISIONS
    )


def test_submissions_are_accepted_queued_or_rejected_once(
    spark, articles, odd_dir, tmp_path
):
    store = SubmissionStore(spark, str(tmp_path))
    store.load(articles(("t", "s", "known", "pets")))
    texts = ["Cat <b>cat</b>", "Cat <b>cat</b>", "known", "unclear", None]
    rows = [
        (submission_id, None, "t", "s", text)
        for submission_id, text in enumerate(texts)
    ]
    submissions_df = spark.createDataFrame(to_arrow("new_articles", rows))
    for _ in range(2):
        store.file(submissions_df, StoredModel.load(spark, odd_dir))
    stored_df = store.corpus.read().select("documents", "categoria")
    assert rows_of(stored_df) == [("cat cat", "pets"), ("known", "pets")]
    assert rows_of(store.review.read().select("submission_id", "predicted")) == [
        (3, "pets")
    ]
    assert rows_of(store.turned_away.read([1]).select("submission_id", "outcome")) == [
        (1, "duplicate"),
        (2, "duplicate"),
        (4, "incomplete"),
    ]


def test_merge_is_atomic_and_idempotent(corpus, revisions):
    corpus.merge(revisions(REVISIONS[:8]))
    rows_before = rows_of(corpus.read())
    with pytest.raises(Exception, match="stopped"):
        corpus.merge(failing(revisions(REVISIONS[8:])))
    assert rows_of(corpus.read()) == rows_before

    merged_version = corpus.merge(revisions(REVISIONS[8:]))
    replayed_version = corpus.merge(revisions(REVISIONS[:8]))
    assert corpus.changes(merged_version, replayed_version).isEmpty()
    assert_same_rows(corpus.read(), corpus.read(merged_version))


def test_repeated_load_preserves_revisions(corpus, revisions, articles):
    corpus.merge(revisions(REVISIONS))
    rows_before = rows_of(corpus.read())
    corpus.load(articles(("other", "s", "d", "c")))
    assert rows_of(corpus.read()) == rows_before


def test_merge_requires_loaded_corpus(spark, revisions, tmp_path):
    with pytest.raises(FileNotFoundError):
        RevisedCorpus(spark, str(tmp_path)).merge(revisions(REVISIONS))


@pytest.mark.parametrize("count", [1, 3])
def test_split_revision_batches_preserves_all_rows(revisions, count):
    batches = split_revision_batches(revisions(REVISIONS), count)
    assert len(batches) == count
    assert_same_rows(
        [row for batch in batches for row in batch.collect()], revisions(REVISIONS)
    )


def test_incremental_token_counts_match_full_recompute(
    spark, corpus, revisions, tmp_path
):
    store = TokenCountStore(spark, str(tmp_path / "counts"), corpus, ["the"])
    store.refresh()
    for batches in ([REVISIONS[:4], REVISIONS[4:8]], [REVISIONS[8:]]):
        for batch in batches:
            corpus.merge(revisions(batch))
        version = store.refresh()
        current_df = clean_articles(corpus.read().drop("revision_id", "fingerprint"))
        assert_same_rows(store.read(), count_tokens(current_df, ["the"]))

    corpus.merge(revisions(REVISIONS))
    assert store.changes(version, store.refresh()).isEmpty()
