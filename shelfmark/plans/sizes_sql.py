"""DuckDB reference queries for the size and length profiling jobs."""

from shelfmark.plans.inputs_sql import CLEAN, LENGTHS, build_query

_SPREAD = """
spread AS (
    SELECT categoria, n AS documents_cnt, std_len, sorted[(n + 3) // 4] AS q1_len,
           sorted[(n + 1) // 2] AS median_len, sorted[(3 * n + 3) // 4] AS q3_len
    FROM (SELECT categoria, count(*) AS n, stddev_samp(documents_len) AS std_len,
                 list_sort(list(documents_len)) AS sorted
          FROM lengths GROUP BY ALL))
"""

CATEGORY_COUNTS = build_query(
    CLEAN,
    """
    SELECT categoria, n AS documents_cnt,
           (row_number() OVER (ORDER BY n DESC, categoria))::INT AS size_rank,
           n / sum(n) OVER () AS corpus_share, n < max(n) OVER () / 2 AS under_half
    FROM (SELECT categoria, count(*) AS n FROM clean GROUP BY ALL)
    """,
)

LENGTH_STATS_BY_CATEGORY = build_query(
    LENGTHS,
    """
    SELECT categoria, max(documents_len) AS max_documents_len,
           min(documents_len) AS min_documents_len, avg(documents_len) AS avg_documents_len,
           (row_number() OVER (ORDER BY avg(documents_len) DESC, categoria))::INT AS length_rank
    FROM lengths GROUP BY categoria
    """,
)

WORD_STATS_BY_CATEGORY = build_query(
    CLEAN,
    """
    SELECT categoria, sum(n)::BIGINT AS total_words, max(n) AS max_words, min(n) AS min_words,
           avg(n) AS avg_words
    FROM (SELECT categoria, len(regexp_extract_all(documents, '[a-z0-9]+'))::INT AS n FROM clean)
    GROUP BY ALL
    """,
)

LONGEST_AND_SHORTEST_ARTICLES = build_query(
    LENGTHS,
    """
    SELECT categoria, 'longest' AS extreme, row_id, title, documents_len FROM lengths
    QUALIFY row_number() OVER (PARTITION BY categoria ORDER BY documents_len DESC, row_id) = 1
    UNION ALL
    SELECT categoria, 'shortest', row_id, title, documents_len FROM lengths
    QUALIFY row_number() OVER (PARTITION BY categoria ORDER BY documents_len, row_id) = 1
    """,
)

LENGTH_SPREAD_BY_CATEGORY = build_query(LENGTHS, _SPREAD, "SELECT * FROM spread")

LENGTH_OUTLIERS = build_query(
    LENGTHS,
    _SPREAD,
    """
    SELECT row_id, title, categoria, documents_len, median_len,
           if(documents_len > median_len, 'long', 'short') AS verdict
    FROM lengths JOIN spread USING (categoria)
    WHERE documents_len > 4 * median_len OR documents_len < median_len / 4
    """,
)
