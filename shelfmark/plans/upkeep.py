"""Jobs that incrementally update stored tables from new deliveries and article revisions."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.models.stored import StoredModel
from shelfmark.plans import inputs
from shelfmark.sources.storage import new_shared_path
from shelfmark.sources.tables import read_table
from shelfmark.stores.clean_corpus import CleanCorpusStore
from shelfmark.stores.intake import MIN_PROBABILITY, SubmissionStore
from shelfmark.stores.revised_corpus import RevisedCorpus, split_revision_batches
from shelfmark.stores.token_counts import TokenCountStore


def _create_corpus_store(spark: SparkSession, data_dir: str) -> RevisedCorpus:
    corpus = RevisedCorpus(spark, new_shared_path(spark, "corpus"))
    corpus.load(inputs.raw_corpus(spark, data_dir))
    return corpus


def merge_dumps_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean corpus, then insert delivered articles that are not already present."""
    store = CleanCorpusStore(spark, new_shared_path(spark, "clean"))
    store.merge(inputs.raw_corpus(spark, data_dir), origin="corpus")
    store.merge(inputs.delivered_records(spark, data_dir), origin="dump")
    return store.read()


def file_new_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    min_probability: float = MIN_PROBABILITY,
    model_dir: str | None = None,
) -> DataFrame:
    """Add submissions classified with at least ``min_probability`` to the corpus.

    Lower-confidence submissions are queued for review. Duplicate or incomplete ones are rejected.
    """
    store = SubmissionStore(spark, new_shared_path(spark, "intake"))
    store.load(inputs.raw_corpus(spark, data_dir))
    model = StoredModel.load(spark, model_dir or data_dir)
    return store.file(inputs.raw_submissions(spark, data_dir), model, min_probability)


def upsert_revisions(
    spark: SparkSession, data_dir: str, *, batches: int = 2
) -> DataFrame:
    """Store the raw corpus and merge all inserts, updates and deletes into it in batches."""
    corpus = _create_corpus_store(spark, data_dir)
    for batch in split_revision_batches(
        read_table(spark, data_dir, "article_revisions"), batches
    ):
        corpus.merge(batch)
    return corpus.read().drop("fingerprint")


def refresh_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus's token counts, update them from the revisions and return the changes."""
    corpus = _create_corpus_store(spark, data_dir)
    stop_words = inputs.profile_stop_list(spark, data_dir)
    count_store = TokenCountStore(
        spark, new_shared_path(spark, "token-counts"), corpus, stop_words
    )
    before = count_store.refresh()
    corpus.merge(read_table(spark, data_dir, "article_revisions"))
    return count_store.changes(before, count_store.refresh())
