"""Shared CTEs and helpers for the DuckDB reference queries in the ``*_sql`` modules."""

import textwrap

# DuckDB's \s does not match vertical tabs, so list the whitespace characters explicitly.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"


def normalized(text: str) -> str:
    """Return SQL that strips tags and special characters from ``text`` and lowercases it."""
    stripped = f"regexp_replace({text}, '<[^>]+>', '', 'g')"
    return (
        f"lower(regexp_replace({stripped}, '[^A-Za-z0-9{WHITESPACE_CHARS}]', '', 'g'))"
    )


def tokenize_sql(text: str) -> str:
    """Return SQL to split ``text`` on each whitespace character, dropping trailing empty tokens."""
    trimmed = f"regexp_replace(lower({text}), '[{WHITESPACE_CHARS}]+$', '')"
    return (
        f"CASE WHEN {text} <> '' AND {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({trimmed}, '[{WHITESPACE_CHARS}]') END"
    )


def stop_list_sql(*names: str) -> str:
    """Return a subquery that selects the lowercased words from the named stop lists."""
    quoted = ", ".join(f"'{name}'" for name in names)
    return f"(SELECT lower(word) FROM stop_words WHERE list_name IN ({quoted}))"


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, final_select = (textwrap.dedent(part).strip() for part in parts)
    return "WITH " + ",\n".join(ctes) + "\n" + final_select


COMPLETE = "title IS NOT NULL AND summary IS NOT NULL AND documents IS NOT NULL AND categoria IS NOT NULL"

CLEAN = f"""
clean AS (
    SELECT row_id, title, summary, {normalized("documents")} AS documents, categoria
    FROM (SELECT min(row_id) AS row_id, title, summary, documents, categoria
          FROM articles WHERE {COMPLETE} GROUP BY ALL))
"""

LENGTHS = f"""{CLEAN.rstrip()},
lengths AS (SELECT row_id, title, categoria, length(documents)::INT AS documents_len FROM clean)
"""

PROFILE_TOKENS = f"""{CLEAN.rstrip()},
profile_tokens AS (
    SELECT * FROM (
        SELECT row_id, categoria, unnest(regexp_extract_all(documents, '[a-z0-9]+')) AS token
        FROM clean)
    WHERE token NOT IN {stop_list_sql("english", "profile")})
"""

TOKEN_COUNTS = f"""{PROFILE_TOKENS.rstrip()},
counts AS (SELECT categoria, token, count(*) AS occurrences FROM profile_tokens GROUP BY ALL)
"""

# Ranks tokens per category. Requires a preceding CTE named counts.
CLOUDS = """
clouds AS (
    SELECT categoria,
           (row_number() OVER (PARTITION BY categoria ORDER BY occurrences DESC, token))::INT
               AS token_rank,
           token, occurrences
    FROM counts WHERE occurrences >= 2 QUALIFY token_rank <= 50)
"""

EXAMPLES = f"""{CLEAN.rstrip()},
examples AS (SELECT row_id, title, categoria, summary || ' ' || documents AS content FROM clean)
"""

SUBMISSIONS = f"""
submissions AS (
    SELECT *, concat_ws(' ', summary, documents) AS content
    FROM (SELECT DISTINCT submission_id, title, summary, {normalized("documents")} AS documents
          FROM new_articles))
"""

# Parses each delivered CSV record into a list of field values. The header is at position 1.
DELIVERED_FIELDS = r"""
delivered_lines AS (
    SELECT file_id, list_filter(
        list_transform(regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+'),
                       lambda line: regexp_replace(line, '\r$', '')),
        lambda line: line <> '') AS lines
    FROM dump_files),
delivered_fields AS (
    SELECT file_id, position, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
        lambda field: nullif(
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
          FROM delivered_lines))
"""

DELIVERED = f"""{DELIVERED_FIELDS.rstrip()},
delivered AS (
    SELECT file_id, fields[1] AS source_index, fields[2] AS title, fields[3] AS summary,
           fields[4] AS documents, fields[5] AS categoria
    FROM delivered_fields WHERE position > 1)
"""

LATEST_REVISIONS = """
winners AS (
    SELECT * FROM article_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, revision_id DESC) = 1)
"""

VALID_PREDICTIONS = """
usable AS (SELECT * FROM prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL)
"""


def stored_model_prediction_ctes(table: str, key: str) -> str:
    """Return CTEs that score non-empty content with the latest model, ending in ``verdicts``."""
    return f"""
    classes AS (
        SELECT * FROM model_classes WHERE model_id = (SELECT max(model_id) FROM model_classes)),
    uses AS (
        SELECT {key}, token, count(*) AS n
        FROM (SELECT {key}, unnest({tokenize_sql("content")}) AS token FROM {table}) GROUP BY ALL),
    evidence AS (
        SELECT {key}, label, sum(n * coefficients[label + 1] / std_dev) AS total
        FROM uses JOIN model_terms USING (token) JOIN classes USING (model_id)
        WHERE std_dev <> 0 AND label >= 0 GROUP BY ALL),
    scores AS (
        SELECT {key}, label, categoria, intercept + coalesce(total, 0) AS score,
               max(score) OVER (PARTITION BY {key}) AS best
        FROM (SELECT {key}, (SELECT max(model_id) FROM classes) AS model_id
              FROM {table} WHERE content <> '')
        JOIN classes USING (model_id) LEFT JOIN evidence USING ({key}, label)),
    verdicts AS (
        SELECT {key}, min(label) FILTER (score = best) AS prediction,
               arg_min(categoria, label) FILTER (score = best) AS predicted,
               1 / sum(exp(score - best)) AS probability
        FROM scores GROUP BY ALL)
    """
