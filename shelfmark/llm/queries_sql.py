"""Brute-force DuckDB SQL reference queries for the two similarity joins."""

import string


def _build_components_sql(table_name: str, id_col: str) -> str:
    """Build CTEs for each ID's ``component_id`` and degree from symmetric ``links`` (one, other)."""
    return f"""
reached({id_col}, component_id) USING KEY ({id_col}) AS (
    SELECT {id_col}, {id_col} FROM {table_name}
    UNION ALL
    SELECT other, min(reached.component_id)
    FROM reached JOIN links ON one = reached.{id_col}
    JOIN recurring.reached AS known ON other = known.{id_col}
    WHERE reached.component_id < known.component_id GROUP BY other),
degrees AS (SELECT one AS {id_col}, count(*) AS n_links FROM links GROUP BY ALL)
"""


_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_SPLIT_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, len(embedding) AS dimension, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
      AND len(list_filter(embedding, lambda value: value <> 0)) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label, dimension)
    WHERE one <> other AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
{_build_components_sql("embeddings", "vec_id")}
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM reached LEFT JOIN degrees USING (vec_id)
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPLIT_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) WHERE one <> other GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)),
{_build_components_sql("documents", "doc_id")}
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) LEFT JOIN degrees USING (doc_id)
"""
