"""DuckDB reference queries for the overview jobs."""

from shelfmark.plans.inputs_sql import CLOUDS, TOKEN_COUNTS, build_query, stop_list_sql
from shelfmark.plans.loading_sql import DUMP_TO_CLEAN_TABLE

EXPLORE_CORPUS = build_query(
    TOKEN_COUNTS,
    CLOUDS,
    """
    sizes AS (
        SELECT categoria, count(*) AS documents_cnt,
               max(length(documents))::INT AS max_documents_len,
               min(length(documents))::INT AS min_documents_len,
               avg(length(documents)) AS avg_documents_len
        FROM clean GROUP BY ALL)
    """,
    """
    token_maps AS (
        SELECT categoria, map(list(token ORDER BY token), list(occurrences ORDER BY token)) AS freqs
        FROM clouds GROUP BY ALL)
    """,
    "SELECT * FROM sizes LEFT JOIN token_maps USING (categoria)",
)

# Covers only the full_analysis_run columns that do not depend on the fitted model.
DELIVERED_CORPUS_PROFILE = build_query(
    f"corpus AS ({DUMP_TO_CLEAN_TABLE})",
    f"""
    counts AS (
        SELECT categoria, token, count(*) AS occurrences
        FROM (SELECT categoria, unnest(regexp_extract_all(documents, '[a-z0-9]+')) AS token
              FROM corpus)
        WHERE token NOT IN {stop_list_sql("english", "profile")} GROUP BY ALL)
    """,
    CLOUDS,
    """
    SELECT categoria, count(*) AS documents_cnt, avg(length(documents)) AS avg_documents_len,
           token AS top_token
    FROM corpus LEFT JOIN (SELECT * FROM clouds WHERE token_rank = 1) USING (categoria)
    GROUP BY ALL
    """,
)
