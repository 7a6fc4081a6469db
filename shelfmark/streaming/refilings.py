"""Streaming counts of articles whose category was changed by a revision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from shelfmark.columns import CATEGORY, ID
from shelfmark.operators.bounds import broadcast_if_small
from shelfmark.sources.batch_tables import BatchTable, KeyedTable
from shelfmark.sources.storage import materialize
from shelfmark.streaming.live_table import StreamingTable

_CATEGORY_CHANGE_SCHEMA = f"{ID} bigint, from_category string, to_category string"
_COUNT_SCHEMA = "from_category string, to_category string, refiled_rows bigint"


class StreamingCategoryChangeCounts(StreamingTable):
    """Count recategorised rows of ``articles`` per (original, current) category pair.

    The streaming state holds the latest revision of each revised row, without its text. A row's
    original category is looked up once and stored alongside its current one. Each micro-batch
    fetches only the rows it affects and updates the counts incrementally: -1 for each superseded
    category change and +1 for each new one.
    """

    def __init__(self, spark: SparkSession, base_dir: str, articles: DataFrame) -> None:
        super().__init__(spark, base_dir)
        self._filings = KeyedTable(
            spark, f"{base_dir}/filings", _CATEGORY_CHANGE_SCHEMA, [ID]
        )
        self._counts = BatchTable(spark, f"{base_dir}/counts", _COUNT_SCHEMA)
        self._original = articles.select(ID, col(CATEGORY).alias("from_category"))

    def changes(self, source: DataFrame) -> DataFrame:
        category = when(~col("is_deleted"), col(CATEGORY))
        latest_category = max_by(category, struct("edited_at", "revision_id"))
        return source.groupBy(ID).agg(latest_category.alias("to_category"))

    def _moves(self, updates: DataFrame) -> DataFrame:
        """Add each row's original (``from_category``) and previous (``last_category``) category."""
        ids = broadcast_if_small(updates.select(ID))
        existing = materialize(self._filings.read().join(ids, ID, "left_semi"))
        new_ids = updates.select(ID).join(existing, ID, "left_anti")
        original_categories = self._original.join(
            broadcast_if_small(new_ids), ID, "left_semi"
        )
        previous = existing.unionByName(original_categories, allowMissingColumns=True)
        return updates.join(
            previous.withColumnRenamed("to_category", "last_category"), ID, "left"
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        transitions = materialize(self._moves(materialize(updates)))
        # Write the counts first, so a retried batch that finds them missing still reads the
        # previous categories.
        if batch_id not in self._counts.batches():
            deltas = transitions.selectExpr(
                "from_category", "stack(2, last_category, -1, to_category, 1)"
            )
            totals = (
                self._counts.read_last()
                .union(deltas)
                .filter("from_category != to_category")
                .groupBy("from_category", "to_category")
                .agg(F.sum("refiled_rows").alias("refiled_rows"))
            )
            self._counts.write(totals.filter("refiled_rows > 0"), batch_id)
        self._filings.write(
            transitions.select(ID, "from_category", "to_category"), batch_id
        )

    def read(self) -> DataFrame:
        return self._counts.read_last()
