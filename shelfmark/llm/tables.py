"""Access to the input tables and tokenizer files used by the predefined queries."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from shelfmark.sources.storage import stored_bytes
from shelfmark.sources.tables import table_path

# Text processing is CPU-intensive, so tables in this size range are worth repartitioning.
_REPARTITION_BYTE_RANGE = range(2**20, 2**27)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is a few files too small to split."""
    documents = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = stored_bytes(spark, table_path(data_dir, "documents"))
    if (
        size_bytes in _REPARTITION_BYTE_RANGE
        and len(documents.inputFiles()) < parallelism
    ):
        return documents.repartition(parallelism)
    return documents


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split. Null IDs are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(True))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
