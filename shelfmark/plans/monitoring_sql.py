"""DuckDB reference queries for the model monitoring jobs."""

from shelfmark.plans.inputs_sql import VALID_PREDICTIONS, normalized, build_query

_CLASS_METRICS = """
class_metrics AS (
    SELECT *, if(predicted_rows = 0, 0, correct / predicted_rows) AS class_precision,
           if(support = 0, 0, correct / support) AS class_recall,
           if(correct = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS f1
    FROM (SELECT model_id, label, coalesce(true_rows, 0) AS support,
                 coalesce(guesses, 0) AS predicted_rows, coalesce(hits, 0) AS correct
          FROM (SELECT model_id, label, count(*) AS true_rows,
                       count(*) FILTER (label = prediction) AS hits
                FROM usable GROUP BY ALL)
          FULL JOIN (SELECT model_id, prediction AS label, count(*) AS guesses
                     FROM usable GROUP BY model_id, prediction) USING (model_id, label)))
"""

_CELLS = "cells AS (SELECT model_id, label, prediction, count(*) AS n FROM usable GROUP BY ALL)"

PREDICTION_METRICS = build_query(
    VALID_PREDICTIONS,
    _CLASS_METRICS,
    """
    SELECT model_id, sum(support)::BIGINT AS predictions, sum(correct) / sum(support) AS accuracy,
           sum(support * class_precision) / sum(support) AS weighted_precision,
           sum(support * class_recall) / sum(support) AS weighted_recall,
           sum(support * f1) / sum(support) AS f1
    FROM class_metrics GROUP BY ALL
    """,
)

PER_CLASS_METRICS = build_query(
    VALID_PREDICTIONS,
    _CLASS_METRICS,
    """
    SELECT model_id, label, categoria, support, predicted_rows, correct, class_precision,
           class_recall, f1
    FROM class_metrics LEFT JOIN model_classes USING (model_id, label)
    """,
)

CONFUSION_MATRIX = build_query(
    VALID_PREDICTIONS,
    _CELLS,
    """
    axis AS (
        SELECT model_id, unnest(range(highest + 1))::INT AS class
        FROM (SELECT model_id, max(greatest(label, prediction)) AS highest
              FROM cells WHERE label >= 0 AND prediction >= 0 GROUP BY ALL))
    """,
    """
    SELECT model_id, label, prediction, coalesce(n, 0) AS cell_count
    FROM (SELECT model_id, class AS label FROM axis)
    JOIN (SELECT model_id, class AS prediction FROM axis) USING (model_id)
    LEFT JOIN cells USING (model_id, label, prediction)
    """,
)

NAMED_CONFUSION_TABLE = build_query(
    VALID_PREDICTIONS,
    _CELLS,
    """
    SELECT model_id, label, categoria, list(name ORDER BY prediction) AS predicted_names,
           list(coalesce(n, 0) ORDER BY prediction) AS cell_counts
    FROM model_classes
    JOIN (SELECT model_id, label AS prediction, categoria AS name FROM model_classes)
        USING (model_id)
    LEFT JOIN cells USING (model_id, label, prediction)
    GROUP BY ALL
    """,
)

MOST_CONFUSED_PAIRS = build_query(
    VALID_PREDICTIONS,
    """
    pairs AS (
        SELECT model_id, least(label, prediction) AS label_a,
               greatest(label, prediction) AS label_b,
               count(*) FILTER (label < prediction) AS a_as_b,
               count(*) FILTER (label > prediction) AS b_as_a
        FROM usable WHERE label <> prediction GROUP BY ALL)
    """,
    """
    SELECT p.model_id,
           (row_number() OVER (PARTITION BY p.model_id
                               ORDER BY a_as_b + b_as_a DESC, label_a, label_b))::INT AS pair_rank,
           label_a, label_b, a.categoria AS category_a, b.categoria AS category_b, a_as_b, b_as_a
    FROM pairs p
    LEFT JOIN model_classes a ON a.model_id = p.model_id AND a.label = label_a
    LEFT JOIN model_classes b ON b.model_id = p.model_id AND b.label = label_b
    QUALIFY pair_rank <= 10
    """,
)

COMPARE_MODEL_VERSIONS = build_query(
    VALID_PREDICTIONS,
    """
    outcomes AS (
        SELECT model_id, row_id, arg_max(label = prediction, prediction_id) AS is_right
        FROM usable GROUP BY ALL)
    """,
    """
    SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared_articles,
           count(*) FILTER (a.is_right AND b.is_right) AS both_right,
           count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
           count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right,
           count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
           (only_b_right - only_a_right) / shared_articles AS accuracy_gain
    FROM outcomes a JOIN outcomes b ON a.row_id = b.row_id AND a.model_id < b.model_id
    GROUP BY a.model_id, b.model_id
    """,
)

ACCURACY_BY_ARTICLE_LENGTH = build_query(
    VALID_PREDICTIONS,
    f"""
    bands AS (
        SELECT row_id, if(n = 0, 0, 1 << (length(bin(n)) - 1))::INT AS length_band
        FROM (SELECT row_id, length({normalized("documents")}) AS n
              FROM articles WHERE documents IS NOT NULL))
    """,
    """
    SELECT model_id, length_band, count(*) AS predictions,
           count(*) FILTER (label = prediction) AS correct, correct / predictions AS accuracy
    FROM usable JOIN bands USING (row_id) GROUP BY model_id, length_band
    """,
)
