"""Concurrent submission of independent Spark jobs.

Model fitting leaves the executors idle during every solver step, and a small report never
saturates them, so running these jobs concurrently is faster than running them sequentially.
"""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

_MAX_WORKERS = 8


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item in a thread pool. Return the results by item, in input order."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        # inheritable_thread_target(spark) copies the job properties, so it is called once per item.
        # Threads that shared one copy would overwrite each other's query ids.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
