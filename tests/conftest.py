"""Shared fixtures: a local Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.bounds import BROADCAST_SETTING
from shelfmark.sources.tables import SCHEMAS
from tests import corpora


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Data directory with 1,500 raw articles."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Data directory with 150 raw articles."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory of small handwritten tables covering the edge cases the jobs must handle."""
    return corpora.write_tables(
        tmp_path_factory.mktemp("odd"), **corpora.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory in which every table except the model tables is empty."""
    tables = {name: [] for name in SCHEMAS}
    models = {
        name: corpora.edge_case_tables()[name]
        for name in ("model_classes", "model_terms")
    }
    return corpora.write_tables(tmp_path_factory.mktemp("empty"), **tables | models)


@pytest.fixture(scope="session")
def themed_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory with the edge-case tables plus enough themed articles to train models."""
    tables = corpora.edge_case_tables()
    tables["articles"] += corpora.make_themed_articles()
    return corpora.write_tables(tmp_path_factory.mktemp("themed"), **tables)


@pytest.fixture
def articles(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a raw corpus from (title, summary, documents, categoria), with ids from 0."""

    def build(*rows: tuple) -> DataFrame:
        rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
        return spark.createDataFrame(corpora.to_arrow("articles", rows_with_ids))

    return build


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcasts for the duration of the test."""
    settings = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield
    for setting in settings:
        spark.conf.unset(setting)
