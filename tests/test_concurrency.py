"""Tests for concurrent Spark job submission."""

from threading import Barrier

import pytest

from shelfmark.concurrency import map_concurrently


def test_each_thread_inherits_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def set_and_get_properties(name):
        sc.setLocalProperty("worker", name)
        barrier.wait()
        return sc.getLocalProperty("team"), sc.getLocalProperty("worker")

    sc.setLocalProperty("team", "editors")
    try:
        assert map_concurrently(spark, set_and_get_properties, "abc") == {
            n: ("editors", n) for n in "abc"
        }
    finally:
        sc.setLocalProperty("team", None)


def test_worker_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [1, 0])
