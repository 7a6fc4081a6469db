"""Pairwise vocabulary similarity between categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, struct, zeroifnull

from shelfmark.columns import CATEGORY
from shelfmark.operators.squares import build_value_grid
from shelfmark.sources.storage import store


def vocabulary_similarity(
    counts: DataFrame, *, category_col: str = CATEGORY
) -> DataFrame:
    """Compute ``shared_tokens`` and the ``cosine`` similarity of token counts per category pair.

    This is a sparse matrix product. Counts are self-joined on token and products are partially
    aggregated before the shuffle, so work is distributed by token regardless of category skew.
    """
    labelled = counts.filter(isnotnull(category_col))
    frequency = col("occurrences").cast("double").alias("uses")
    counts = store(
        labelled.select(col(category_col).alias("name"), "token", frequency), "counts"
    )
    dot_products = (
        counts.toDF("category_a", "token", "uses_a")
        .join(counts.toDF("category_b", "token", "uses_b"), "token")
        .filter("category_a < category_b")
        .groupBy("category_a", "category_b")
        .agg(
            count("*").alias("shared_tokens"),
            expr("sum(uses_a * uses_b)").alias("product"),
        )
    )
    norms = counts.groupBy("name").agg(expr("sqrt(sum(uses * uses))").alias("norm"))
    return (
        build_value_grid(norms.select(struct("name", "norm")), "a", "b")
        .selectExpr(
            "a.name AS category_a", "b.name AS category_b", "a.norm * b.norm AS norms"
        )
        .filter("category_a < category_b")
        .join(dot_products, ["category_a", "category_b"], "left")
        .select(
            "category_a",
            "category_b",
            zeroifnull("shared_tokens").alias("shared_tokens"),
            (zeroifnull("product") / col("norms")).alias("cosine"),
        )
    )
