"""Helpers for registering catalog tables and temporary views."""

from pyspark.sql import DataFrame

from shelfmark.columns import ID, INDEX_COLUMNS
from shelfmark.sources.storage import require_safe_overwrite


def publish_corpus(
    articles: DataFrame, table_name: str, *, path: str | None = None
) -> DataFrame:
    """Save articles as a catalog table, without ID and index columns, and return the table.

    Overwrites any existing table. Files are written to ``path``, or to the warehouse by default.
    """
    writer = articles.drop(ID, *INDEX_COLUMNS).write.format("parquet").mode("overwrite")
    if path is not None:
        require_safe_overwrite(articles.sparkSession, path)
        writer = writer.option("path", path)
    writer.saveAsTable(table_name)
    return articles.sparkSession.table(table_name)


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a session-scoped temporary view named after its keyword."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
