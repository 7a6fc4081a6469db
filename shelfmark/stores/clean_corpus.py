"""A clean corpus built by incremental merges and deduplicated on raw article content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmark.columns import ARTICLE_FIELDS, TEXT
from shelfmark.functions.hashing import fingerprint
from shelfmark.functions.text import normalize
from shelfmark.operators.cleaning import drop_incomplete
from shelfmark.sources.batch_tables import BatchTable
from shelfmark.sources.tables import ARTICLE_SCHEMA

_SCHEMA = f"fingerprint binary, {ARTICLE_SCHEMA}, origin string"


class CleanCorpusStore:
    """Store of clean articles, each with its ``origin`` and the fingerprint of its raw row.

    A merge reads only the stored fingerprints and writes only the new articles.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, _SCHEMA)

    def merge(self, raw_df: DataFrame, origin: str) -> None:
        """Clean and append the complete raw articles that are not already stored."""
        fingerprint_col = fingerprint(*ARTICLE_FIELDS).alias("fingerprint")
        incoming_df = drop_incomplete(raw_df).select(fingerprint_col, *ARTICLE_FIELDS)
        new_df = incoming_df.dropDuplicates(["fingerprint"])
        if batch_ids := self._table.batches():
            new_df = new_df.join(
                self._table.read(batch_ids), "fingerprint", "left_anti"
            )
        self._table.append(
            new_df.withColumns({TEXT: normalize(TEXT), "origin": lit(origin)})
        )

    def read(self) -> DataFrame:
        """Return all stored articles."""
        return self._table.read().select(*ARTICLE_FIELDS, "origin")
