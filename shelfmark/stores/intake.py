"""Ingest unlabelled submissions into a clean corpus, using a model to predict their category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when, zeroifnull

from shelfmark.columns import ARTICLE_FIELDS, CATEGORY, SUMMARY, TEXT, TITLE
from shelfmark.functions.hashing import fingerprint
from shelfmark.functions.text import normalize
from shelfmark.models.features import prepare_submissions
from shelfmark.models.stored import StoredModel
from shelfmark.operators.bounds import broadcast_if_small, join_lookup
from shelfmark.operators.cleaning import clean_articles, is_complete
from shelfmark.sources.batch_tables import BatchTable
from shelfmark.sources.storage import materialize, store
from shelfmark.sources.tables import ARTICLE_SCHEMA

MIN_PROBABILITY = 0.8
INCOMPLETE = "incomplete"
DUPLICATE = "duplicate"
FILED = "filed"
REVIEW = "review"

_ID = "submission_id"
_TEXTS = (TITLE, SUMMARY, TEXT)
_SUBMISSION_SCHEMA = f"{_ID} bigint, title string, summary string, documents string"


def _text_fingerprint() -> Column:
    return fingerprint(*_TEXTS).alias("text_key")


class SubmissionStore:
    """Store for the ``corpus``, the ``review`` queue and rejected submissions (``turned_away``).

    Each call to :meth:`file` adds one batch to all three tables. The corpus keeps a fingerprint of
    each article's raw text fields, so resubmitting an accepted article always yields a duplicate.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        prediction_schema = "predicted string, probability double"
        self.corpus = BatchTable(
            spark, f"{base_dir}/corpus", f"{ARTICLE_SCHEMA}, text_key binary"
        )
        self.review = BatchTable(
            spark, f"{base_dir}/review", f"{_SUBMISSION_SCHEMA}, {prediction_schema}"
        )
        self.turned_away = BatchTable(
            spark, f"{base_dir}/turned-away", f"{_SUBMISSION_SCHEMA}, outcome string"
        )

    def load(self, raw_df: DataFrame) -> None:
        """Initialize the corpus with the cleaned articles of ``raw_df``, unless already loaded."""
        if not self.corpus.batches():
            self.corpus.write(
                clean_articles(raw_df.select(*ARTICLE_FIELDS, _text_fingerprint())), 0
            )

    def _judge(
        self, submissions_df: DataFrame, model: StoredModel, threshold: float
    ) -> DataFrame:
        complete_df = submissions_df.filter(is_complete(_TEXTS))
        first_ids_df = materialize(
            complete_df.groupBy(_text_fingerprint()).agg(F.min(_ID).alias(_ID))
        )
        corpus_keys_df = self.corpus.read().select("text_key")
        matched_keys_df = corpus_keys_df.join(
            broadcast_if_small(first_ids_df), "text_key", "left_semi"
        ).distinct()
        new_df = complete_df.join(
            first_ids_df.join(matched_keys_df, "text_key", "left_anti"),
            _ID,
            "left_semi",
        )
        outcome = (
            when(~is_complete(_TEXTS), INCOMPLETE)
            .when(isnull("predicted"), DUPLICATE)
            .when(col("probability") >= threshold, FILED)
            .otherwise(REVIEW)
        )
        scores_df = model.score(prepare_submissions(new_df), [_ID])
        return submissions_df.join(scores_df, _ID, "left").withColumn(
            "outcome", outcome
        )

    def file(
        self,
        submissions_df: DataFrame,
        model: StoredModel,
        min_probability: float = MIN_PROBABILITY,
    ) -> DataFrame:
        """Route raw submissions with unique IDs to tables by outcome and return a report.

        The ``outcome`` is the first that applies: incomplete, if a text field is null; duplicate,
        if the text fields match a corpus article or a submission with a lower ID; filed, if the
        probability is at least ``min_probability``; otherwise review. ``documents_cnt`` is the
        predicted category's article count after this batch is written.
        """
        staged_df = store(submissions_df.select(_ID, *_TEXTS), "submissions")
        outcomes_df = store(
            self._judge(staged_df, model, min_probability), "judged", "outcome"
        )
        outcome = col("outcome")
        batch_id = max(self.corpus.batches(), default=0) + 1
        review_df = outcomes_df.filter(outcome == REVIEW).select(
            _ID, *_TEXTS, "predicted", "probability"
        )
        rejected_df = outcomes_df.filter(outcome.isin(INCOMPLETE, DUPLICATE)).select(
            _ID, *_TEXTS, outcome
        )
        accepted_df = outcomes_df.filter(outcome == FILED).select(
            *_TEXTS, col("predicted").alias(CATEGORY), _text_fingerprint()
        )
        for table, df in ((self.review, review_df), (self.turned_away, rejected_df)):
            existing_df = table.read(
                [stored_id for stored_id in table.batches() if stored_id < batch_id]
            )
            table.write(df.join(existing_df, _ID, "left_anti"), batch_id)
        # Write the corpus last: it determines the batch ID, so a retry redoes an interrupted batch.
        self.corpus.write(accepted_df.withColumn(TEXT, normalize(TEXT)), batch_id)

        by_category = self.corpus.read().groupBy(col(CATEGORY).alias("predicted"))
        category_counts_df = materialize(by_category.agg(count("*").alias("size")))
        article_count = when(isnotnull("predicted"), zeroifnull("size")).alias(
            "documents_cnt"
        )
        report_df = outcomes_df.select(_ID, "outcome", "predicted", "probability")
        return join_lookup(report_df, category_counts_df, ["predicted"], "left").select(
            *report_df.columns, article_count
        )
