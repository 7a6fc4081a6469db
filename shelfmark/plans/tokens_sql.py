"""DuckDB reference queries for the token profiling jobs."""

from shelfmark.plans.inputs_sql import (
    CLEAN,
    CLOUDS,
    PROFILE_TOKENS,
    WHITESPACE_CHARS,
    TOKEN_COUNTS,
    build_query,
    stop_list_sql,
    tokenize_sql,
)

TOKEN_COUNTS_BY_CATEGORY = build_query(
    TOKEN_COUNTS, "SELECT * FROM counts WHERE occurrences >= 2"
)

TOP_TOKENS_BY_CATEGORY = build_query(
    TOKEN_COUNTS,
    CLOUDS,
    """
    SELECT categoria, map(list(token ORDER BY token), list(occurrences ORDER BY token)) AS freqs
    FROM clouds GROUP BY ALL
    """,
)

# Assumes the english and profile lists in the stop_words table match the built-in ones.
PROFILED_CATEGORIES = build_query(
    TOKEN_COUNTS,
    CLOUDS,
    """
    SELECT categoria, count(*)::INT AS cloud_tokens, max(occurrences) AS top_count
    FROM clouds GROUP BY ALL ORDER BY categoria
    """,
)

WORD_CLOUD_WEIGHTS = build_query(
    TOKEN_COUNTS,
    CLOUDS,
    "SELECT *, occurrences / max(occurrences) OVER (PARTITION BY categoria) AS weight FROM clouds",
)

TOP_TOKENS_CUSTOM_STOP_LIST = build_query(
    CLEAN,
    f"""
    counts AS (
        SELECT categoria, token, count(*) AS occurrences
        FROM (SELECT categoria, unnest({tokenize_sql("documents")}) AS token FROM clean)
        WHERE token NOT IN {stop_list_sql("custom")} GROUP BY ALL)
    """,
    CLOUDS,
    "SELECT * FROM clouds",
)

TOP_SUMMARY_TOKENS = build_query(
    CLEAN,
    f"""
    counts AS (
        SELECT categoria, token, count(*) AS occurrences
        FROM (SELECT categoria, unnest(regexp_extract_all(lower(summary), '[^{WHITESPACE_CHARS}]+')) AS token
              FROM clean)
        WHERE token NOT IN {stop_list_sql("english", "profile", "custom")} GROUP BY ALL)
    """,
    CLOUDS,
    "SELECT * FROM clouds",
)

TOP_TOKENS_BY_LANGUAGE = build_query(
    f"""
    counts AS (
        SELECT lang AS categoria, token, count(*) AS occurrences
        FROM (SELECT lang, unnest(regexp_extract_all(lower(text), '[^{WHITESPACE_CHARS}]+')) AS token
              FROM documents WHERE lang IS NOT NULL)
        WHERE token NOT IN {stop_list_sql("profile")}
          AND NOT (lang = 'en' AND token IN {stop_list_sql("english")})
          AND NOT (lang = 'fr' AND token IN {stop_list_sql("french")})
          AND NOT (lang = 'de' AND token IN {stop_list_sql("german")})
          AND NOT (lang = 'es' AND token IN {stop_list_sql("spanish")})
        GROUP BY ALL)
    """,
    CLOUDS,
    "SELECT categoria AS lang, token_rank, token, occurrences FROM clouds",
)

DISTINCTIVE_TOKENS = build_query(
    TOKEN_COUNTS,
    """
    compared AS (
        SELECT *, (sum(occurrences) OVER (PARTITION BY token) - occurrences)::BIGINT AS elsewhere,
               occurrences / (elsewhere + 1) AS score
        FROM counts)
    """,
    """
    SELECT categoria,
           (row_number() OVER (PARTITION BY categoria ORDER BY score DESC, token))::INT
               AS token_rank,
           token, occurrences, elsewhere, score
    FROM compared WHERE occurrences >= 2 QUALIFY token_rank <= 50
    """,
)

AMBIGUOUS_TOKENS = build_query(
    TOKEN_COUNTS,
    CLOUDS,
    """
    SELECT token, count(*)::INT AS cloud_count, list_sort(list(categoria)) AS categories,
           sum(occurrences)::BIGINT AS occurrences
    FROM clouds GROUP BY token HAVING count(*) >= 2
    """,
)

CATEGORY_SIMILARITY = build_query(
    TOKEN_COUNTS,
    "norms AS (SELECT categoria, sqrt(sum(occurrences ** 2)) AS norm FROM counts GROUP BY ALL)",
    """
    overlap AS (
        SELECT a.categoria AS category_a, b.categoria AS category_b, count(*) AS shared,
               sum(a.occurrences * b.occurrences) AS product
        FROM counts a JOIN counts b USING (token) GROUP BY ALL)
    """,
    """
    SELECT a.categoria AS category_a, b.categoria AS category_b,
           coalesce(shared, 0) AS shared_tokens, coalesce(product, 0) / (a.norm * b.norm) AS cosine
    FROM norms a JOIN norms b ON a.categoria < b.categoria
    LEFT JOIN overlap o ON o.category_a = a.categoria AND o.category_b = b.categoria
    """,
)

STOP_WORD_CANDIDATES = build_query(
    PROFILE_TOKENS,
    """
    spread AS (
        SELECT token, count(DISTINCT row_id) AS article_count,
               count(DISTINCT categoria)::INT AS category_count
        FROM profile_tokens GROUP BY ALL)
    """,
    """
    SELECT (row_number() OVER (ORDER BY article_count DESC, token))::INT AS token_rank, token,
           article_count, article_count / (SELECT count(*) FROM clean) AS article_share,
           category_count
    FROM spread QUALIFY token_rank <= 50
    """,
)

TAG_WATCHED_TERMS = build_query(
    CLEAN,
    """
    SELECT row_id, tag_name, categoria, count(*) AS mentions,
           list_sort(list(DISTINCT word)) AS terms
    FROM (SELECT row_id, categoria, unnest(regexp_extract_all(documents, '[a-z0-9]+')) AS word
          FROM clean)
    JOIN (SELECT DISTINCT tag_name, lower(term) AS word FROM watch_terms) USING (word)
    GROUP BY ALL
    """,
)
