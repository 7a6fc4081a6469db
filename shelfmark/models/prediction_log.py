"""Prediction logging for newly trained models, in the schema that the monitoring jobs read."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from shelfmark.columns import ID
from shelfmark.models.stored import MODEL_ID
from shelfmark.sources.tables import table_path, write_table

log = logging.getLogger(__name__)


def write_prediction_log(
    scored: DataFrame, model_id: int, output_dir: str
) -> DataFrame:
    """Write each article's ``label`` and ``prediction`` to ``prediction_log`` in ``output_dir``.

    Any existing log is overwritten. Each article is scored once, so its id is the prediction id.
    """
    entries = scored.select(
        col(ID).alias("prediction_id"),
        lit(model_id).cast("bigint").alias(MODEL_ID),
        ID,
        "label",
        "prediction",
        current_timestamp().alias("scored_at"),
    )
    prediction_log = write_table(entries, table_path(output_dir, "prediction_log"))
    log.info("Logged the predictions of model %d in %s", model_id, output_dir)
    return prediction_log
