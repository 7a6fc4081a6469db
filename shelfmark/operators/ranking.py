"""Top-k selection that limits rows within each task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmark.operators.bounds import salt_bucket

Keys = Sequence[Column | str]

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _window_top_k(
    df: DataFrame, group_by: Keys, order_by: Keys, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def top_per_group(
    df: DataFrame, group_by: Keys, order_by: Keys, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 in ``rank_col``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so no task receives all
    of a large group. Spark disables this for large ``k``, so a salted first stage is used instead.
    """
    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = _window_top_k(
            df, [*group_by, salt_bucket(df)], order_by, k, rank_col
        ).drop(rank_col)
    return _window_top_k(df, group_by, order_by, k, rank_col)


def top_overall(
    df: DataFrame, order_by: Keys, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows overall, ranked from 1 in ``rank_col``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
