"""DuckDB reference queries for the incremental update jobs, expressed as full table rebuilds."""

from shelfmark.plans.inputs_sql import (
    CLEAN,
    COMPLETE,
    DELIVERED,
    SUBMISSIONS,
    TOKEN_COUNTS,
    LATEST_REVISIONS,
    normalized,
    build_query,
    stop_list_sql,
    stored_model_prediction_ctes,
)

_REVISED = """
revised AS (
    SELECT row_id, title, summary, documents, categoria, NULL::BIGINT AS revision_id
    FROM articles ANTI JOIN winners USING (row_id)
    UNION ALL
    SELECT row_id, title, summary, documents, categoria, revision_id
    FROM winners WHERE NOT is_deleted)
"""

MERGE_DUMPS_INTO_CORPUS = build_query(
    CLEAN,
    DELIVERED,
    f"""
    SELECT title, summary, documents, categoria, 'corpus' AS origin FROM clean
    UNION ALL
    SELECT title, summary, {normalized("documents")}, categoria, 'dump'
    FROM (SELECT title, summary, documents, categoria FROM delivered WHERE {COMPLETE}
          EXCEPT SELECT title, summary, documents, categoria FROM articles)
    """,
)

FILE_NEW_ARTICLES = build_query(
    CLEAN,
    SUBMISSIONS,
    stored_model_prediction_ctes("submissions", "submission_id"),
    """
    texts AS (SELECT DISTINCT submission_id, title, summary, documents FROM new_articles),
    unseen AS (
        SELECT min(submission_id) AS submission_id
        FROM texts ANTI JOIN (FROM articles WHERE categoria IS NOT NULL)
            USING (title, summary, documents)
        WHERE title || summary || documents IS NOT NULL GROUP BY title, summary, documents),
    judged AS (
        SELECT submission_id,
               CASE WHEN title || summary || documents IS NULL THEN 'incomplete'
                    WHEN predicted IS NULL THEN 'duplicate'
                    WHEN probability >= 0.8 THEN 'filed' ELSE 'review' END AS outcome,
               predicted, probability
        FROM texts LEFT JOIN (FROM unseen JOIN verdicts USING (submission_id))
            USING (submission_id)),
    sizes AS (
        SELECT predicted, count(*) AS size
        FROM (SELECT predicted FROM judged WHERE outcome = 'filed'
              UNION ALL SELECT categoria FROM clean)
        GROUP BY ALL)
    """,
    """
    SELECT judged.*, if(predicted IS NULL, NULL, coalesce(size, 0)) AS documents_cnt
    FROM judged LEFT JOIN sizes USING (predicted)
    """,
)

UPSERT_REVISIONS = build_query(LATEST_REVISIONS, _REVISED, "SELECT * FROM revised")

REFRESH_TOKEN_COUNTS = build_query(
    SUBMISSIONS,
    TOKEN_COUNTS,
    LATEST_REVISIONS,
    _REVISED,
    f"""
    recounts AS (
        SELECT categoria, token, count(*) AS recount
        FROM (SELECT categoria,
                     unnest(regexp_extract_all({normalized("documents")}, '[a-z0-9]+')) AS token
              FROM (SELECT DISTINCT title, summary, documents, categoria
                    FROM revised WHERE {COMPLETE}))
        WHERE token NOT IN {stop_list_sql("english", "profile")} GROUP BY ALL)
    """,
    """
    SELECT categoria, token, coalesce(occurrences, 0) AS old_occurrences,
           coalesce(recount, 0) AS new_occurrences
    FROM counts FULL JOIN recounts USING (categoria, token)
    WHERE occurrences IS DISTINCT FROM recount
    """,
)
