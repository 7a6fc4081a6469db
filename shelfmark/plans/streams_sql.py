"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from shelfmark.plans import loading_sql
from shelfmark.plans.inputs_sql import (
    CLOUDS,
    LENGTHS,
    SUBMISSIONS,
    TOKEN_COUNTS,
    VALID_PREDICTIONS,
    LATEST_REVISIONS,
    build_query,
    stored_model_prediction_ctes,
)

STREAM_DUMP_INGEST = loading_sql.DUMP_TO_CLEAN_TABLE

STREAM_CATEGORY_PROFILE = build_query(
    LENGTHS,
    """
    SELECT categoria, count(*) AS documents_cnt, max(documents_len) AS max_documents_len,
           min(documents_len) AS min_documents_len, avg(documents_len) AS avg_documents_len
    FROM lengths GROUP BY ALL
    """,
)

STREAM_TOP_TOKENS = build_query(TOKEN_COUNTS, CLOUDS, "SELECT * FROM clouds")

STREAM_CATEGORIZE_ARTICLES = build_query(
    SUBMISSIONS,
    stored_model_prediction_ctes("submissions", "submission_id"),
    """
    SELECT submission_id, title, predicted, probability
    FROM submissions LEFT JOIN verdicts USING (submission_id)
    """,
)

STREAM_DAILY_ACCURACY = build_query(
    VALID_PREDICTIONS,
    """
    SELECT model_id, make_timestamp(epoch_us(scored_at))::DATE AS scored_day,
           count(*) AS predictions, count(*) FILTER (label = prediction) AS correct,
           correct / predictions AS accuracy
    FROM usable WHERE scored_at IS NOT NULL GROUP BY model_id, scored_day
    """,
)

STREAM_REFILING_COUNTS = build_query(
    LATEST_REVISIONS,
    """
    SELECT a.categoria AS from_category, w.categoria AS to_category, count(*) AS refiled_rows
    FROM articles a JOIN winners w USING (row_id)
    WHERE NOT is_deleted AND a.categoria <> w.categoria GROUP BY ALL
    """,
)
