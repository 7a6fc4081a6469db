"""Fixtures that build small DataFrames for the LLM training-data tests."""

import os
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Build a DataFrame from a DDL schema string and rows."""

    def build(schema: str, rows: list[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return build


@pytest.fixture(scope="session")
def documents(table) -> Callable[[list[str | None]], DataFrame]:
    """Build a documents DataFrame from texts, with zero-based ids."""
    return lambda texts: table("doc_id long, text string", list(enumerate(texts)))


@pytest.fixture(scope="session")
def given_rows(data_dir: str) -> Callable[[str], list[dict]]:
    """Read a table from the data directory without Spark."""
    return lambda name: pq.read_table(
        os.path.join(data_dir, f"{name}.parquet")
    ).to_pylist()


@pytest.fixture
def many_partitions(spark: SparkSession):
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones do."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)
