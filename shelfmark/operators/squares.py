"""Dense grids for reports with one row per class pair, generated in parallel across all cores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
)

from shelfmark.sources.storage import materialize


def _explode_column_indices(
    df: DataFrame, partition_col: str, index_col: str
) -> DataFrame:
    """Repartition, then explode each row into one row per index from 0 to ``highest``."""
    # Set the partition count explicitly, or Spark would coalesce them before the explode.
    partitioned = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, partition_col
    )
    return partitioned.withColumn(index_col, explode(sequence(lit(0), "highest"))).drop(
        "highest"
    )


def build_index_grid(
    max_indices: DataFrame, row_axis: str, column_axis: str
) -> DataFrame:
    """Expand each row of ``max_indices`` into all index pairs from 0 to its ``highest``."""
    row_indices = max_indices.withColumn(row_axis, explode(sequence(lit(0), "highest")))
    return _explode_column_indices(row_indices, row_axis, column_axis)


def build_value_grid(values: DataFrame, row_axis: str, column_axis: str) -> DataFrame:
    """Build all ordered pairs from the distinct, non-null values of a single-column DataFrame."""
    distinct = values.toDF(row_axis).filter(isnotnull(row_axis)).distinct()
    indexed = materialize(
        distinct.select(
            row_axis,
            (row_number().over(Window.orderBy(row_axis)) - 1).alias("index"),
            (count("*").over(Window.partitionBy()) - 1).alias("highest"),
        )
    )
    lookup = indexed.select("index", col(row_axis).alias(column_axis))
    return (
        _explode_column_indices(indexed.drop("index"), row_axis, "index")
        .join(lookup, "index")
        .drop("index")
    )
