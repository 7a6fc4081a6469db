"""Streaming classification of submissions and monitoring of model accuracy."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.columns import SUMMARY, TEXT, TITLE
from shelfmark.functions.numbers import utc_date
from shelfmark.models.features import prepare_submissions
from shelfmark.models.stored import MODEL_ID, StoredModel
from shelfmark.operators.evaluation import accuracy
from shelfmark.sources.batch_tables import BATCH, BatchTable, KeyedTable
from shelfmark.streaming.arrivals import deduplicate_stream
from shelfmark.streaming.live_table import StreamingTable

_CATEGORIZED_SCHEMA = (
    "submission_id bigint, title string, predicted string, probability double"
)
_ACCURACY_SCHEMA = "model_id bigint, scored_day date, predictions bigint, correct bigint, accuracy double"


class StreamingCategorization(StreamingTable):
    """Deduplicated submissions, each appended with the category predicted by a stored model."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str, model: StoredModel) -> None:
        super().__init__(spark, base_dir)
        self._articles = BatchTable(spark, f"{base_dir}/articles", _CATEGORIZED_SCHEMA)
        self._model = model

    def changes(self, source_df: DataFrame) -> DataFrame:
        submissions_df = source_df.select("submission_id", TITLE, SUMMARY, TEXT)
        return deduplicate_stream(submissions_df, "submission_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Persist because scoring may read its input twice, which would rerun the stateful operator.
        submissions_df = prepare_submissions(batch_df).drop(SUMMARY, TEXT).persist()
        try:
            scored_df = self._model.score(submissions_df, ["submission_id", TITLE])
            self._articles.write(scored_df.drop("prediction"), batch_id)
        finally:
            submissions_df.unpersist()

    def read(self) -> DataFrame:
        return self._articles.read().drop(BATCH)


class StreamingDailyAccuracy(StreamingTable):
    """Accuracy per model and UTC day. Late-arriving log rows update the day they were scored."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self._days = KeyedTable(
            spark, f"{base_dir}/days", _ACCURACY_SCHEMA, [MODEL_ID, "scored_day"]
        )

    def changes(self, source_df: DataFrame) -> DataFrame:
        scored_day = utc_date("scored_at").alias("scored_day")
        return accuracy(
            source_df.filter("scored_at IS NOT NULL"), [MODEL_ID, scored_day]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._days.read()
