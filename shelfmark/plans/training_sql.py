"""DuckDB reference queries for the training jobs that have a closed-form solution."""

from shelfmark.plans.features_sql import TERMS
from shelfmark.plans.inputs_sql import SUBMISSIONS, build_query, tokenize_sql

SWAP_CLASSIFIER_STAGES = build_query(
    TERMS,
    SUBMISSIONS,
    f"""
    rarities AS (
        SELECT token, ln(((SELECT count(*) FROM examples) + 1) / (article_count + 1)) AS idf
        FROM terms),
    sums AS (
        SELECT categoria, token, sum(n * idf) AS total
        FROM uses JOIN rarities USING (token) JOIN examples USING (row_id) GROUP BY ALL),
    classes AS (
        SELECT (row_number() OVER (ORDER BY size DESC, categoria) - 1)::INT AS label, categoria,
               ln((size + 1) / sum(size + 1) OVER ()) AS prior,
               coalesce(total, 0) + (SELECT count(*) FROM terms) AS mass
        FROM (SELECT categoria, count(*) AS size FROM examples GROUP BY ALL)
        LEFT JOIN (SELECT categoria, sum(total) AS total FROM sums GROUP BY ALL) USING (categoria)),
    features AS (
        SELECT submission_id, token, sum(idf) AS feature
        FROM (SELECT submission_id, unnest({tokenize_sql("content")}) AS token FROM submissions)
        JOIN rarities USING (token) GROUP BY ALL),
    scores AS (
        SELECT submission_id, label, categoria,
               prior + coalesce(sum(feature * ln((coalesce(total, 0) + 1) / mass)), 0) AS score
        FROM (SELECT submission_id, classes.* FROM submissions, classes WHERE content <> '')
        LEFT JOIN features USING (submission_id) LEFT JOIN sums USING (categoria, token)
        GROUP BY submission_id, label, categoria, prior),
    verdicts AS (
        SELECT submission_id, min(label) FILTER (score = best) AS prediction,
               arg_min(categoria, label) FILTER (score = best) AS predicted,
               1 / sum(exp(score - best)) AS probability
        FROM (SELECT *, max(score) OVER (PARTITION BY submission_id) AS best FROM scores)
        GROUP BY ALL)
    """,
    """
    SELECT submission_id, prediction, predicted, probability
    FROM submissions LEFT JOIN verdicts USING (submission_id)
    """,
)
