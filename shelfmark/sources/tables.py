"""Schemas, readers and writers for the Parquet tables used by the jobs.

Each table is stored in a data directory as ``<name>.parquet``, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from shelfmark.sources.storage import require_path, require_safe_overwrite

ARTICLE_SCHEMA = "title string, summary string, documents string, categoria string"

SCHEMAS = {
    "articles": f"row_id bigint, {ARTICLE_SCHEMA}",
    "article_revisions": (
        "revision_id bigint, row_id bigint, edited_at timestamp, is_deleted boolean, "
        f"{ARTICLE_SCHEMA}"
    ),
    "new_articles": (
        "submission_id bigint, submitted_at timestamp, title string, summary string, "
        "documents string"
    ),
    "dump_files": "file_id bigint, file_name string, content string",
    "prediction_log": (
        "prediction_id bigint, model_id bigint, row_id bigint, label int, prediction int, "
        "scored_at timestamp"
    ),
    "model_classes": "model_id bigint, label int, categoria string, intercept double",
    "model_terms": "model_id bigint, token string, std_dev double, coefficients array<double>",
    "stop_words": "list_name string, word string",
    "watch_terms": "tag_name string, term string",
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, html string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` within ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a known table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that also reads files older than Spark's default 7-day limit."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, *, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a known table as a stream of its existing and newly arriving files."""
    # File streams require a directory or glob; using a glob also supports single-file tables.
    pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return file_stream(spark, SCHEMAS[table_name], files_per_batch).parquet(pattern)


def read_stop_words(spark: SparkSession, data_dir: str, *list_names: str) -> DataFrame:
    """Read the entries of the given stop word lists."""
    return read_table(spark, data_dir, "stop_words").filter(
        col("list_name").isin(*list_names)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table, inferring its schema from the files."""
    require_path(spark, path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
    require_safe_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
