"""DuckDB reference queries for the jobs that use stored models."""

from shelfmark.plans.inputs_sql import (
    CLEAN,
    EXAMPLES,
    SUBMISSIONS,
    build_query,
    stop_list_sql,
    stored_model_prediction_ctes,
    tokenize_sql,
)

SCORE_WITH_STORED_MODEL = build_query(
    SUBMISSIONS,
    stored_model_prediction_ctes("submissions", "submission_id"),
    """
    SELECT submission_id, prediction, predicted, probability
    FROM submissions LEFT JOIN verdicts USING (submission_id)
    """,
)

EXPLAIN_ARTICLE_PREDICTIONS = build_query(
    SUBMISSIONS,
    stored_model_prediction_ctes("submissions", "submission_id"),
    """
    duels AS (
        SELECT submission_id, label AS best, lead(label) OVER by_score AS second,
               categoria AS predicted, lead(categoria) OVER by_score AS runner_up,
               score - lead(score) OVER by_score AS margin
        FROM scores WINDOW by_score AS (PARTITION BY submission_id ORDER BY score DESC, label)
        QUALIFY row_number() OVER by_score = 1 AND runner_up IS NOT NULL),
    contributions AS (
        SELECT submission_id, predicted, runner_up, margin, token, n AS occurrences,
               n * (coalesce(coefficients[best + 1], 0) - coalesce(coefficients[second + 1], 0))
                   / nullif(std_dev, 0) AS contribution
        FROM duels JOIN uses USING (submission_id) JOIN model_terms USING (token)
        WHERE model_id = (SELECT max(model_id) FROM classes))
    """,
    """
    SELECT submission_id,
           (row_number() OVER (PARTITION BY submission_id ORDER BY contribution DESC, token))::INT
               AS token_rank,
           * EXCLUDE (submission_id)
    FROM contributions WHERE contribution > 0 QUALIFY token_rank <= 20
    """,
)

SUBMISSION_CATEGORY_MIX = build_query(
    CLEAN,
    SUBMISSIONS,
    stored_model_prediction_ctes("submissions", "submission_id"),
    """
    SELECT categoria, coalesce(filed, 0) AS documents_cnt, coalesce(sent, 0) AS submissions,
           coalesce(filed, 0) / sum(filed) OVER () AS corpus_share,
           coalesce(sent, 0) / sum(sent) OVER () AS submission_share
    FROM (SELECT categoria, count(*) AS filed FROM clean GROUP BY ALL)
    FULL JOIN (SELECT predicted AS categoria, count(*) AS sent FROM verdicts GROUP BY ALL)
        USING (categoria)
    """,
)

OFF_TOPIC_AUDIT = build_query(
    EXAMPLES,
    stored_model_prediction_ctes("examples", "row_id"),
    """
    SELECT row_id, title, categoria, predicted AS suggested, probability
    FROM examples JOIN verdicts USING (row_id)
    WHERE probability >= 0.8 AND predicted <> categoria
    """,
)

CONFIDENCE_THRESHOLDS = build_query(
    EXAMPLES,
    stored_model_prediction_ctes("examples", "row_id"),
    """
    SELECT *, correct / predictions AS accuracy,
           sum(predictions) OVER accepted / sum(predictions) OVER () AS accepted_share,
           sum(correct) OVER accepted / sum(predictions) OVER accepted AS accepted_accuracy
    FROM (SELECT least(floor(probability * 10), 9) / 10 AS threshold, count(*) AS predictions,
                 count(*) FILTER (predicted = categoria) AS correct
          FROM examples JOIN verdicts USING (row_id) GROUP BY ALL)
    WINDOW accepted AS (ORDER BY threshold DESC)
    """,
)

_SUBMITTED_TOKENS = f"""{SUBMISSIONS.rstrip()},
uses AS (
    SELECT * FROM (SELECT submission_id, unnest({tokenize_sql("content")}) AS token FROM submissions)
    WHERE token <> '' AND token NOT IN {stop_list_sql("english")})
"""

UNKNOWN_SUBMISSION_TOKENS = build_query(
    _SUBMITTED_TOKENS,
    """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, token))::INT AS token_rank, token,
           count(*) AS occurrences
    FROM uses
    WHERE token NOT IN (
        SELECT token FROM model_terms WHERE model_id = (SELECT max(model_id) FROM model_terms))
    GROUP BY token QUALIFY token_rank <= 50
    """,
)

VOCABULARY_COVERAGE = build_query(
    _SUBMITTED_TOKENS,
    """
    SELECT model_id, (SELECT count(*) FROM uses) AS total_tokens,
           count(submission_id) AS known_tokens,
           count(submission_id) / (SELECT nullif(count(*), 0) FROM uses) AS coverage,
           (SELECT count(*) FROM submissions) - count(DISTINCT submission_id) AS blind_submissions
    FROM model_terms LEFT JOIN uses USING (token) GROUP BY model_id
    """,
)

STORED_MODEL_TOP_TOKENS = """
SELECT model_id,
       (row_number() OVER (PARTITION BY model_id ORDER BY weight DESC, token))::INT AS token_rank,
       token, weight
FROM (SELECT model_id, token, list_avg(list_transform(coefficients, lambda c: abs(c))) AS weight
      FROM model_terms)
WHERE weight IS NOT NULL QUALIFY token_rank <= 20
"""

CLASS_TOP_TOKENS = """
SELECT model_id, label, categoria,
       (row_number() OVER (PARTITION BY model_id, label ORDER BY coefficient DESC, token))::INT
           AS token_rank,
       token, coefficient
FROM (SELECT model_id, label, categoria, token, coefficients[label + 1] AS coefficient
      FROM model_classes JOIN model_terms USING (model_id) WHERE label >= 0)
WHERE coefficient > 0 QUALIFY token_rank <= 20
"""

INFLUENTIAL_TOKEN_ORIGINS = build_query(
    EXAMPLES,
    f"""
    influential AS (
        SELECT * FROM ({STORED_MODEL_TOP_TOKENS})
        WHERE model_id = (SELECT max(model_id) FROM model_terms))
    """,
    f"""
    uses AS (
        SELECT categoria, token, count(*) AS n
        FROM (SELECT categoria, unnest({tokenize_sql("content")}) AS token FROM examples) GROUP BY ALL)
    """,
    """
    SELECT token_rank, token, coalesce(sum(n), 0)::BIGINT AS occurrences,
           first(categoria ORDER BY n DESC, categoria) AS main_category,
           max(n) / sum(n) AS main_share
    FROM influential LEFT JOIN uses USING (token) GROUP BY ALL
    """,
)
