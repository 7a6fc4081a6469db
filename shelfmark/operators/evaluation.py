"""Classification metrics for any DataFrame of true and predicted classes.

Classes may be indices or names. ``by`` lists grouping columns, such as a model version, and
results are computed per group. Rows missing a true or predicted class are ignored.
The first aggregation reduces predictions to counts; all later steps operate on those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    map_from_entries,
    max_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from shelfmark.columns import CATEGORY, ID
from shelfmark.functions.numbers import ratio_or_zero
from shelfmark.operators.cleaning import drop_incomplete
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.squares import build_index_grid, build_value_grid
from shelfmark.sources.storage import materialize

LABEL = "label"
PREDICTION = "prediction"
METRICS = ("accuracy", "weighted_precision", "weighted_recall", "f1")


def accuracy(
    predictions: DataFrame,
    by: Sequence[Column | str] = (),
    *,
    label_col: str = LABEL,
    prediction_col: str = PREDICTION,
) -> DataFrame:
    """Compute the ``predictions`` count, ``correct`` count and ``accuracy`` per group."""
    is_correct = col(label_col) == col(prediction_col)
    return (
        drop_incomplete(predictions, [label_col, prediction_col])
        .groupBy(*by)
        .agg(count("*").alias("predictions"), count_if(is_correct).alias("correct"))
        .withColumn("accuracy", try_divide("correct", "predictions"))
    )


def class_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    *,
    label_col: str = LABEL,
    prediction_col: str = PREDICTION,
) -> DataFrame:
    """Compute precision, recall and F1 for every class that appears as a label or prediction.

    A metric is 0 when its denominator is zero.
    """
    exploded = drop_incomplete(predictions, [label_col, prediction_col]).select(
        *by,
        (col(label_col) == col(prediction_col)).alias("is_right"),
        posexplode(array(label_col, prediction_col)).alias("role", "class"),
    )
    counts = exploded.groupBy(*by, col("class").alias(label_col)).agg(
        expr("count_if(role = 0)").alias("support"),
        expr("count_if(role = 1)").alias("predicted_rows"),
        expr("count_if(role = 0 AND is_right)").alias("correct"),
    )
    return counts.withColumns(
        {
            "class_precision": ratio_or_zero("correct", "predicted_rows"),
            "class_recall": ratio_or_zero("correct", "support"),
            "f1": expr("2 * correct / (support + predicted_rows)"),
        }
    )


def weighted_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    *,
    label_col: str = LABEL,
    prediction_col: str = PREDICTION,
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1."""

    def weighted_average(metric: str) -> Column:
        return expr(f"sum(support * {metric}) / sum(support)")

    # Recall times support is a class's correct count, so weighted recall equals accuracy.
    overall_accuracy = expr("sum(correct) / sum(support)")
    per_class = class_metrics(
        predictions, by, label_col=label_col, prediction_col=prediction_col
    )
    return per_class.groupBy(*by).agg(
        zeroifnull(F.sum("support")).alias("predictions"),
        overall_accuracy.alias("accuracy"),
        weighted_average("class_precision").alias("weighted_precision"),
        overall_accuracy.alias("weighted_recall"),
        weighted_average("f1").alias("f1"),
    )


def confusion_cells(
    predictions: DataFrame,
    by: Sequence[str] = (),
    *,
    label_col: str = LABEL,
    prediction_col: str = PREDICTION,
) -> DataFrame:
    """Compute ``cell_count`` for each observed pair of true and predicted classes."""
    complete = drop_incomplete(predictions, [label_col, prediction_col])
    return complete.groupBy(*by, label_col, prediction_col).agg(
        count("*").alias("cell_count")
    )


def _fill_missing_cells(grid: DataFrame, cells: DataFrame) -> DataFrame:
    joined = grid.join(cells, grid.columns, "left")
    return joined.withColumn("cell_count", zeroifnull("cell_count"))


def confusion_by_index(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a dense confusion matrix over class indices from 0 to the highest observed."""
    indices = predictions.select(
        *by, col(LABEL).cast("int"), col(PREDICTION).cast("int")
    )
    cells = materialize(
        confusion_cells(indices.filter(f"{LABEL} >= 0 AND {PREDICTION} >= 0"), by)
    )
    max_indices = cells.groupBy(*by).agg(
        F.max(greatest(LABEL, PREDICTION)).alias("highest")
    )
    return _fill_missing_cells(build_index_grid(max_indices, LABEL, PREDICTION), cells)


def confusion_by_name(
    predictions: DataFrame, categories: DataFrame, *, label_col: str = CATEGORY
) -> DataFrame:
    """Build a dense ``actual`` by ``predicted`` confusion matrix over all ``categories``."""
    renamed = predictions.select(col(label_col).alias("actual"), "predicted")
    cells = confusion_cells(renamed, label_col="actual", prediction_col="predicted")
    return _fill_missing_cells(
        build_value_grid(categories.select(label_col), "actual", "predicted"), cells
    )


def confusion_rows(
    predictions: DataFrame, classes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build one heatmap row per true class, with ``cell_counts`` aligned to ``predicted_names``.

    ``classes`` maps indices to names. Predictions with unmapped indices are ignored.
    """
    count_map = map_from_entries(collect_list(struct(PREDICTION, "cell_count")))
    observed = (
        confusion_cells(predictions, by)
        .groupBy(*by, LABEL)
        .agg(count_map.alias("counts"))
    )
    axis = sort_array(
        collect_list(struct(LABEL, CATEGORY)).over(Window.partitionBy(*by))
    )
    return (
        classes.withColumn("axis", axis)
        .join(observed, [*by, LABEL], "left")
        .selectExpr(
            *by,
            LABEL,
            CATEGORY,
            f"axis.{CATEGORY} AS predicted_names",
            f"transform(axis.{LABEL}, index -> zeroifnull(counts[index])) AS cell_counts",
        )
    )


def name_classes(
    df: DataFrame, classes: DataFrame, by: Sequence[str], index_col: str, name_col: str
) -> DataFrame:
    """Look up ``index_col`` in ``classes`` and add the class name, or null if unmatched."""
    names = classes.select(
        *by, col(LABEL).alias(index_col), col(CATEGORY).alias(name_col)
    )
    return df.join(names, [*by, index_col], "left")


def top_confused_pairs(
    predictions: DataFrame, by: Sequence[str] = (), *, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` most frequently confused class pairs, counting both directions."""
    misclassified = predictions.filter(f"{LABEL} != {PREDICTION}")
    pairs = misclassified.groupBy(
        *by,
        least(LABEL, PREDICTION).alias("label_a"),
        greatest(LABEL, PREDICTION).alias("label_b"),
    ).agg(
        expr(f"count_if({LABEL} < {PREDICTION})").alias("a_as_b"),
        expr(f"count_if({LABEL} > {PREDICTION})").alias("b_as_a"),
    )
    order_by = [expr("a_as_b + b_as_a").desc(), "label_a", "label_b"]
    return top_per_group(pairs, by, order_by, top_k, "pair_rank")


def compare_models(prediction_log: DataFrame) -> DataFrame:
    """Compare the correctness of each pair of models on the articles both scored.

    Only a model's latest prediction per article is used. Articles are first grouped by their
    pattern of correct and incorrect models, so comparisons run per pattern rather than per article.
    """
    latest_is_correct = max_by(col(LABEL) == col(PREDICTION), "prediction_id")
    patterns = (
        drop_incomplete(prediction_log, [LABEL, PREDICTION])
        .groupBy(ID, "model_id")
        .agg(latest_is_correct.alias("is_right"))
        .groupBy(ID)
        .agg(sort_array(collect_list(struct("model_id", "is_right"))).alias("pattern"))
        .groupBy("pattern")
        .agg(count("*").alias("articles"))
    )
    model_pairs = patterns.withColumn("a", explode("pattern")).withColumn(
        "b", expr("explode(filter(pattern, other -> other.model_id > a.model_id))")
    )

    def count_articles_where(condition: str) -> Column:
        return expr(f"sum(if({condition}, articles, 0))")

    outcomes = model_pairs.groupBy(
        col("a.model_id").alias("model_a"), col("b.model_id").alias("model_b")
    ).agg(
        F.sum("articles").alias("shared_articles"),
        count_articles_where("a.is_right AND b.is_right").alias("both_right"),
        count_articles_where("a.is_right AND NOT b.is_right").alias("only_a_right"),
        count_articles_where("b.is_right AND NOT a.is_right").alias("only_b_right"),
        count_articles_where("NOT a.is_right AND NOT b.is_right").alias("both_wrong"),
    )
    gain = expr("(only_b_right - only_a_right) / shared_articles")
    return outcomes.withColumn("accuracy_gain", gain)


def accuracy_by_attribute(
    predictions: DataFrame,
    articles: DataFrame,
    attribute_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute accuracy per value of ``attribute_col``. ``articles`` must have one row per id.

    Predictions are aggregated per article before the join, so frequently scored articles do not
    become hot keys.
    """
    return (
        accuracy(predictions, [*by, ID])
        .join(articles.select(ID, attribute_col), ID)
        .groupBy(*by, attribute_col)
        .agg(
            F.sum("predictions").alias("predictions"), F.sum("correct").alias("correct")
        )
        .withColumn("accuracy", try_divide("correct", "predictions"))
    )


def accuracy_by_confidence(
    predictions: DataFrame, *, label_col: str = LABEL, prediction_col: str = PREDICTION
) -> DataFrame:
    """Compute accuracy per 0.1-wide ``probability`` bin, plus cumulative coverage and accuracy.

    ``accepted_share`` is the fraction of all predictions at or above ``threshold``, and
    ``accepted_accuracy`` is the accuracy of those predictions.
    """
    threshold = expr("least(floor(probability * 10), 9) / 10").alias("threshold")
    bins = accuracy(
        predictions, [threshold], label_col=label_col, prediction_col=prediction_col
    )
    running_window = Window.orderBy(desc("threshold"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    accepted_count = F.sum("predictions").over(running_window)
    return bins.withColumns(
        {
            "accepted_share": accepted_count / F.sum("predictions").over(full_window),
            "accepted_accuracy": F.sum("correct").over(running_window) / accepted_count,
        }
    )
