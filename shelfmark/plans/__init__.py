"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the tables in :data:`shelfmark.sources.tables.SCHEMAS`. Jobs write any stored
data to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql``
with equivalent DuckDB queries where possible; the tests validate job output against them.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "loading",
    "cleaning",
    "sampling",
    "sizes",
    "tokens",
    "estimates",
    "features",
    "training",
    "experiments",
    "stored_models",
    "monitoring",
    "discovery",
    "upkeep",
    "streams",
    "overviews",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
