"""DuckDB reference queries for the loading jobs."""

from shelfmark.columns import ARTICLE_FIELDS
from shelfmark.plans.inputs_sql import (
    COMPLETE,
    DELIVERED,
    DELIVERED_FIELDS,
    normalized,
    build_query,
)

VALIDATE_DUMP_FILES = build_query(
    DELIVERED_FIELDS,
    """
    SELECT file_id,
           count(*) FILTER (position = 1 AND len(fields) = 5
               AND fields[2:5] = ['title', 'summary', 'documents', 'categoria']) = 1 AS header_ok,
           count(*) FILTER (position > 1) AS records,
           count(*) FILTER (position > 1 AND len(fields) < 5) AS short_records,
           count(*) FILTER (position > 1 AND len(fields) > 5) AS long_records,
           count(*) FILTER (position > 1 AND list_count(fields[2:5]) = 4) AS complete_records
    FROM dump_files LEFT JOIN delivered_fields USING (file_id) GROUP BY file_id
    """,
)

INGEST_DUMP_ONCE = build_query(DELIVERED, "SELECT * FROM delivered")

DUMP_TO_CLEAN_TABLE = build_query(
    DELIVERED,
    f"""
    SELECT title, summary, {normalized("documents")} AS documents, categoria
    FROM (SELECT DISTINCT title, summary, documents, categoria FROM delivered WHERE {COMPLETE})
    """,
)

_FIELDS_BY_NAME = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in ARTICLE_FIELDS
)
_EXPORTED_FIELDS = ", ".join(f"nullif({name}, '')" for name in ARTICLE_FIELDS)

CLEAN_CSV_BY_HEADER = build_query(
    DELIVERED_FIELDS,
    f"""
    headers AS (
        SELECT file_id, list_transform(fields, lambda name: lower(name)) AS names
        FROM delivered_fields WHERE position = 1),
    records AS (
        SELECT {_FIELDS_BY_NAME} FROM delivered_fields JOIN headers USING (file_id) WHERE position > 1
        UNION ALL SELECT {_EXPORTED_FIELDS} FROM articles)
    """,
    f"""
    SELECT title, summary, {normalized("documents")} AS documents, categoria, copies
    FROM (SELECT *, count(*) AS copies FROM records WHERE {COMPLETE} GROUP BY ALL)
    """,
)

PUBLISH_CORPUS_TABLE = "SELECT title, summary, documents, categoria FROM articles"

EXPORT_CORPUS_CSV = """
SELECT nullif(title, '') AS title, nullif(summary, '') AS summary,
       nullif(documents, '') AS documents, nullif(categoria, '') AS categoria
FROM articles
"""
