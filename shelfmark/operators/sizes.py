"""Article counts and length statistics per category.

The length operators take a ``length`` column or expression, so they work on a clean corpus
(``F.length("documents")``) as well as on the narrow output of :func:`clean_lengths`. Ranks and
shares across categories are computed only after aggregating the corpus to one row per category.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    min_by,
    negative,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfmark.columns import CATEGORY, ID, TEXT, TITLE
from shelfmark.functions.text import normalized_length, word_count
from shelfmark.operators.bounds import join_lookup
from shelfmark.operators.cleaning import project_clean_articles
from shelfmark.sources.storage import materialize

LENGTH = "documents_len"


def clean_lengths(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the id, category, ``extra_cols`` and ``documents_len`` of each clean article."""
    return project_clean_articles(
        raw, CATEGORY, *extra_cols, **{LENGTH: normalized_length(TEXT)}
    )


def count_articles(articles: DataFrame, *, category_col: str = CATEGORY) -> DataFrame:
    """Count articles per category as ``documents_cnt``, sorted by descending count, then name."""
    counts = articles.groupBy(category_col).agg(count("*").alias("documents_cnt"))
    return counts.orderBy(desc("documents_cnt"), category_col)


def category_sizes(articles: DataFrame, *, category_col: str = CATEGORY) -> DataFrame:
    """Compute category sizes, ranks and shares, flagging those under half the largest size."""
    counts = articles.groupBy(category_col).agg(count("*").alias("documents_cnt"))
    rank_window = Window.orderBy(desc("documents_cnt"), category_col)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = col("documents_cnt")
    return counts.withColumns(
        {
            "size_rank": row_number().over(rank_window),
            "corpus_share": size / F.sum(size).over(full_window),
            "under_half": size * 2 < F.max(size).over(full_window),
        }
    ).orderBy("size_rank")


def compare_shares(articles: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compare each category's count and share between articles and submissions."""
    combined = articles.selectExpr(CATEGORY, "false AS is_new").union(
        submissions.selectExpr(CATEGORY, "true AS is_new")
    )
    counts = combined.groupBy(CATEGORY).agg(
        expr(f"count({CATEGORY}) FILTER (WHERE NOT is_new)").alias("documents_cnt"),
        expr(f"count({CATEGORY}) FILTER (WHERE is_new)").alias("submissions"),
    )

    def share(count_col: str) -> Column:
        return try_divide(count_col, F.sum(count_col).over(Window.partitionBy()))

    return counts.filter("documents_cnt + submissions > 0").withColumns(
        {
            "corpus_share": share("documents_cnt"),
            "submission_share": share("submissions"),
        }
    )


def length_aggregates(length: Column | str) -> list[Column]:
    """Return aggregate expressions for the maximum, minimum and mean length."""
    return [
        F.max(length).alias("max_documents_len"),
        F.min(length).alias("min_documents_len"),
        avg(length).alias("avg_documents_len"),
    ]


def length_stats(
    articles: DataFrame,
    length: Column | str | None = None,
    *,
    category_col: str = CATEGORY,
) -> DataFrame:
    """Compute the maximum, minimum and mean length per category, sorted by descending mean.

    ``length`` defaults to the character count of ``documents``.
    """
    aggregates = length_aggregates(F.length(TEXT) if length is None else length)
    return rank_by_length(articles.groupBy(category_col).agg(*aggregates), category_col)


def rank_by_length(stats: DataFrame, category_col: str = CATEGORY) -> DataFrame:
    """Rank and sort categories by descending mean length."""
    rank_window = Window.orderBy(desc("avg_documents_len"), category_col)
    return stats.withColumn("length_rank", row_number().over(rank_window)).orderBy(
        "length_rank"
    )


def word_stats(
    articles: DataFrame,
    length: Column | str | None = None,
    *,
    category_col: str = CATEGORY,
) -> DataFrame:
    """Compute the total, maximum, minimum and mean article word count per category."""
    length = word_count(TEXT) if length is None else length
    return articles.groupBy(category_col).agg(
        F.sum(length).alias("total_words"),
        F.max(length).alias("max_words"),
        F.min(length).alias("min_words"),
        avg(length).alias("avg_words"),
    )


def length_extremes(lengths: DataFrame, *, category_col: str = CATEGORY) -> DataFrame:
    """Return the longest and shortest article per category, breaking ties by lowest id."""
    article = struct(ID, TITLE, LENGTH)
    extremes = lengths.groupBy(category_col).agg(
        min_by(article, struct(negative(LENGTH), ID)).alias("longest"),
        min_by(article, struct(LENGTH, ID)).alias("shortest"),
    )
    unpivoted = extremes.unpivot(
        category_col, ["longest", "shortest"], "extreme", "article"
    )
    return unpivoted.select(category_col, "extreme", "article.*")


def length_spread(lengths: DataFrame, *, category_col: str = CATEGORY) -> DataFrame:
    """Compute the sample standard deviation and exact quartiles of lengths per category.

    Both come from a histogram with one row per distinct length, so no task holds a whole category.
    The histogram stays small: a million distinct lengths would require half a terabyte of text.
    """
    category_window = Window.partitionBy(category_col)
    histogram = (
        lengths.groupBy(category_col, LENGTH)
        .agg(count("*").alias("articles"))
        .withColumns(
            {
                "total": F.sum("articles").over(category_window),
                "characters": expr(f"sum(articles * {LENGTH})").over(category_window),
                "reached": F.sum("articles").over(category_window.orderBy(LENGTH)),
            }
        )
    )

    def quartile(number: int) -> Column:
        return expr(f"min({LENGTH}) FILTER (WHERE 4 * reached >= {number} * total)")

    sum_of_squares = expr(f"sum(articles * pow({LENGTH} - characters / total, 2))")
    return histogram.groupBy(category_col).agg(
        F.sum("articles").alias("documents_cnt"),
        sqrt(try_divide(sum_of_squares, F.sum("articles") - 1)).alias("std_len"),
        quartile(1).alias("q1_len"),
        quartile(2).alias("median_len"),
        quartile(3).alias("q3_len"),
    )


def length_outliers(
    lengths: DataFrame, *, factor: float = 4.0, category_col: str = CATEGORY
) -> DataFrame:
    """Find articles more than ``factor`` times longer or shorter than their category's median."""
    lengths = materialize(lengths.select(ID, TITLE, category_col, LENGTH))
    stats = length_spread(lengths, category_col=category_col)
    medians = materialize(stats.select(category_col, "median_len"))
    length = col(LENGTH).cast("double")
    median = col("median_len").cast("double")
    outlier_type = when(length > median * factor, "long").when(
        length * factor < median, "short"
    )
    return (
        join_lookup(lengths, medians, [category_col])
        .select(
            ID, TITLE, category_col, LENGTH, "median_len", outlier_type.alias("verdict")
        )
        .filter("verdict IS NOT NULL")
    )
