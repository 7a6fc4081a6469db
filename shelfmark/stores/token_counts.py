"""Incrementally maintained token counts per category for a revised corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shelfmark.columns import ARTICLE_FIELDS, CATEGORY, TEXT
from shelfmark.functions.text import normalize
from shelfmark.operators.bounds import broadcast_if_small
from shelfmark.operators.cleaning import clean_articles, drop_incomplete
from shelfmark.operators.stop_words import StopWords, remove_stop_words
from shelfmark.operators.tokens import count_tokens, explode_tokens
from shelfmark.sources.batch_tables import BATCH, BatchTable
from shelfmark.sources.storage import materialize
from shelfmark.stores.revised_corpus import RevisedCorpus

COUNT_SCHEMA = f"{CATEGORY} string, token string, occurrences bigint"


def _sum_token_counts(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(CATEGORY, "token").agg(F.sum(count_col).alias("occurrences"))


class TokenCountStore:
    """Token counts for a corpus's clean articles, stored by corpus version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        corpus: RevisedCorpus,
        stop_words: StopWords,
    ) -> None:
        self._table = BatchTable(spark, path, COUNT_SCHEMA)
        self._corpus = corpus
        self._stop_words = stop_words

    def read(self) -> DataFrame:
        """Return the counts as of the last refresh."""
        return self._table.read_last()

    def refresh(self) -> int:
        """Update the counts to the latest corpus version and return that version.

        The first refresh counts the full corpus. Later refreshes tokenize only the articles added
        to or removed from the clean corpus since the previous refresh.
        """
        version = self._corpus.version()
        refreshed_version = max(self._table.batches(), default=None)
        if refreshed_version is None:
            articles_df = clean_articles(
                self._corpus.read(version).select(*ARTICLE_FIELDS)
            )
            self._table.write(count_tokens(articles_df, self._stop_words), version)
        elif refreshed_version < version:
            combined_df = self.read().unionByName(
                self._corrections(refreshed_version, version)
            )
            self._table.write(
                _sum_token_counts(combined_df, "occurrences").filter("occurrences > 0"),
                version,
            )
        return version

    def _corrections(self, old_version: int, new_version: int) -> DataFrame:
        """Compute token count deltas. A duplicated article counts once while any copy remains."""
        net_changes_df = materialize(
            drop_incomplete(self._corpus.changes(old_version, new_version))
            .groupBy("fingerprint", CATEGORY, TEXT)
            .agg(F.sum("sign").alias("added"))
            .filter("added != 0")
        )
        copy_counts_df = (
            self._corpus.read(old_version)
            .groupBy("fingerprint")
            .agg(count("*").alias("copies"))
            .join(
                broadcast_if_small(net_changes_df.select("fingerprint")),
                "fingerprint",
                "left_semi",
            )
        )
        sign = expr("int(zeroifnull(copies) + added > 0) - int(copies IS NOT NULL)")
        added_or_removed_df = (
            net_changes_df.join(copy_counts_df, "fingerprint", "left")
            .withColumns({"sign": sign, TEXT: normalize(TEXT)})
            .filter("sign != 0")
        )
        deltas_df = _sum_token_counts(
            explode_tokens(added_or_removed_df, CATEGORY, "sign"), "sign"
        )
        return remove_stop_words(deltas_df, self._stop_words)

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Return counts that differ between two refreshed versions, using 0 for absent tokens."""
        grouped = self._table.read(sorted({old_version, new_version})).groupBy(
            CATEGORY, "token"
        )
        return grouped.agg(
            expr(f"sum(if({BATCH} = {old_version}, occurrences, 0))").alias(
                "old_occurrences"
            ),
            expr(f"sum(if({BATCH} = {new_version}, occurrences, 0))").alias(
                "new_occurrences"
            ),
        ).filter("old_occurrences != new_occurrences")
