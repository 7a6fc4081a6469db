"""DuckDB reference queries for the cleaning jobs."""

from shelfmark.plans.inputs_sql import CLEAN, COMPLETE, normalized, build_query

CLEAN_CORPUS = build_query(CLEAN, "SELECT * FROM clean")

PREVIEW_CLEAN_ARTICLES = build_query(
    CLEAN, "SELECT row_id, title, categoria FROM clean ORDER BY row_id LIMIT 3"
)

DEDUPLICATE_ARTICLES = """
SELECT min(row_id) AS row_id, title, summary, documents, categoria, count(*) AS copies
FROM articles GROUP BY ALL
"""

CHECK_REQUIRED_FIELDS = f"""
SELECT row_id, {COMPLETE} AS accepted,
       concat_ws(',', if(title IS NULL, 'title', NULL), if(summary IS NULL, 'summary', NULL),
                 if(documents IS NULL, 'documents', NULL), if(categoria IS NULL, 'categoria', NULL))
           AS missing_fields
FROM articles
"""

CLEANING_FUNNEL = f"""
SELECT categoria, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_rows,
       count(*) FILTER ({COMPLETE}) AS clean_rows,
       count(*) FILTER ({COMPLETE} AND {normalized("documents")} = '') AS emptied_rows,
       clean_rows / raw_rows AS kept_share
FROM ({DEDUPLICATE_ARTICLES}) GROUP BY categoria
"""

STRIP_PAGE_MARKUP = f"""
SELECT page_id, regexp_replace(html, '<[^>]+>', '', 'g') AS stripped,
       {normalized("html")} AS normalized, length(normalized)::INT AS normalized_len
FROM pages
"""

CROSS_FILED_ARTICLES = f"""
SELECT min(row_id) AS row_id, title, count(DISTINCT categoria)::INT AS category_count,
       list_sort(list(DISTINCT categoria)) AS categories, count(*) AS raw_rows
FROM articles WHERE {COMPLETE}
GROUP BY title, summary, documents HAVING category_count >= 2
"""

DUPLICATES_AFTER_CLEANING = build_query(
    CLEAN,
    """
    SELECT row_id,
           min(row_id) OVER (PARTITION BY title, summary, documents, categoria) AS kept_row_id,
           title, categoria
    FROM clean QUALIFY row_id <> kept_row_id
    """,
)
