"""Streaming deduplication that keeps the first occurrence of each key."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shelfmark.columns import ARTICLE_FIELDS
from shelfmark.functions.hashing import fingerprint
from shelfmark.operators.cleaning import drop_incomplete


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key`` over the stream's lifetime, storing only the keys in state.

    Streaming ``dropDuplicates`` has no partial aggregation and would shuffle every duplicate of a
    hot key to one task. To reduce skew, each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def new_articles(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the first occurrence of each complete raw article."""
    fingerprint_col = fingerprint(*ARTICLE_FIELDS).alias("_article")
    keyed_df = drop_incomplete(raw_df).select(fingerprint_col, *columns)
    return deduplicate_stream(keyed_df, "_article").drop("_article")
