"""DuckDB reference queries for the feature jobs."""

from shelfmark.plans.inputs_sql import (
    CLEAN,
    EXAMPLES,
    SUBMISSIONS,
    build_query,
    stop_list_sql,
    tokenize_sql,
)

TERMS = f"""{EXAMPLES.rstrip()},
uses AS (
    SELECT row_id, token, count(*)::INT AS n
    FROM (SELECT row_id, unnest({tokenize_sql("content")}) AS token FROM examples)
    WHERE token NOT IN {stop_list_sql("english")} GROUP BY ALL),
terms AS (
    SELECT (row_number() OVER (ORDER BY sum(n) DESC, token) - 1)::INT AS term_index, token,
           sum(n)::BIGINT AS occurrences, count(*) AS article_count
    FROM uses GROUP BY token QUALIFY term_index < 10000)
"""

# Compute the variance from sums so that articles without the term count as zeros.
_DEVIATIONS = """
deviations AS (
    SELECT term_index, token, total / size AS mean_count,
           if(size > 1, sqrt((size * squares - total * total) / (size * (size - 1))), 0) AS std_dev
    FROM (SELECT term_index, token, sum(n) AS total, sum(n::BIGINT * n) AS squares,
                 (SELECT count(*) FROM examples) AS size
          FROM uses JOIN terms USING (token) GROUP BY term_index, token))
"""

MODEL_INPUT = build_query(EXAMPLES, "SELECT row_id, categoria, content FROM examples")

PREPARE_NEW_ARTICLES = build_query(
    SUBMISSIONS, "SELECT submission_id, documents, content FROM submissions"
)

MODEL_TOKENS = build_query(
    EXAMPLES,
    f"""
    SELECT row_id, len(pieces)::INT AS token_count,
           list_filter(pieces, lambda piece: NOT list_contains(stop, piece)) AS tokens
    FROM (SELECT row_id, {tokenize_sql("content")} AS pieces, ARRAY{stop_list_sql("english")} AS stop
          FROM examples)
    """,
)

LABEL_INDEX = build_query(
    CLEAN,
    """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, categoria) - 1)::INT AS label, categoria,
           count(*) AS documents_cnt
    FROM clean GROUP BY categoria
    """,
)

VOCABULARY = build_query(TERMS, "SELECT * FROM terms")

TERM_COUNT_VECTORS = build_query(
    TERMS,
    """
    vectors AS (
        SELECT row_id, list(term_index ORDER BY term_index) AS indices,
               list(n ORDER BY term_index) AS counts
        FROM uses JOIN terms USING (token) GROUP BY ALL)
    """,
    """
    SELECT row_id, coalesce(indices, []) AS term_indices, coalesce(counts, []) AS term_counts
    FROM examples LEFT JOIN vectors USING (row_id)
    """,
)

FEATURE_DEVIATIONS = build_query(TERMS, _DEVIATIONS, "SELECT * FROM deviations")

SCALED_TERM_VECTORS = build_query(
    TERMS,
    _DEVIATIONS,
    """
    SELECT row_id, term_index, if(std_dev = 0, 0, n / std_dev) AS scaled_count
    FROM uses JOIN deviations USING (token)
    """,
)
