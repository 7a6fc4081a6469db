"""Maintain the clean corpus and its profiles from a stream of raw articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfmark.columns import ARTICLE_FIELDS, CATEGORY, TEXT
from shelfmark.functions.text import normalize, normalized_length
from shelfmark.operators.sizes import LENGTH, length_aggregates
from shelfmark.operators.stop_words import StopWords, remove_stop_words
from shelfmark.operators.tokens import explode_tokens
from shelfmark.sources.batch_tables import BATCH, BatchTable, KeyedTable
from shelfmark.sources.tables import ARTICLE_SCHEMA
from shelfmark.stores.token_counts import COUNT_SCHEMA
from shelfmark.streaming.arrivals import new_articles
from shelfmark.streaming.live_table import StreamingTable

_PROFILE_SCHEMA = (
    f"{CATEGORY} string, documents_cnt bigint, max_documents_len int, min_documents_len int, "
    "avg_documents_len double"
)


class StreamingCleanCorpus(StreamingTable):
    """Clean, deduplicated articles, each appended on its first occurrence."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._articles = BatchTable(spark, f"{base_dir}/articles", ARTICLE_SCHEMA)

    def changes(self, source_df: DataFrame) -> DataFrame:
        return new_articles(source_df, *ARTICLE_FIELDS).withColumn(
            TEXT, normalize(TEXT)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._articles.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._articles.read().drop(BATCH)


class StreamingCategoryProfile(StreamingTable):
    """Clean article count and maximum, minimum and mean text length per category."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._profile = KeyedTable(
            spark, f"{base_dir}/profile", _PROFILE_SCHEMA, [CATEGORY]
        )

    def changes(self, source_df: DataFrame) -> DataFrame:
        lengths_df = new_articles(
            source_df, CATEGORY, normalized_length(TEXT).alias(LENGTH)
        )
        article_count = count("*").alias("documents_cnt")
        return lengths_df.groupBy(CATEGORY).agg(
            article_count, *length_aggregates(LENGTH)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._profile.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._profile.read()


class StreamingTokenCounts(StreamingTable):
    """Token counts per category. Each micro-batch upserts only the counts that changed."""

    def __init__(
        self, spark: SparkSession, base_dir: str, stop_words: StopWords
    ) -> None:
        super().__init__(spark, base_dir)
        self._counts = KeyedTable(
            spark, f"{base_dir}/counts", COUNT_SCHEMA, [CATEGORY, "token"]
        )
        self._stop_words = stop_words

    def changes(self, source_df: DataFrame) -> DataFrame:
        articles_df = new_articles(source_df, CATEGORY, TEXT).withColumn(
            TEXT, normalize(TEXT)
        )
        tokens_df = explode_tokens(articles_df, CATEGORY)
        return tokens_df.groupBy(CATEGORY, "token").agg(count("*").alias("occurrences"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.write(remove_stop_words(batch_df, self._stop_words), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()
