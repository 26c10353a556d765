"""Run independent steps concurrently, since each leaves the cluster idle between its Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def parallel_map(
    spark: SparkSession, func: Callable, items: Sequence, max_workers: int = 8
) -> list:
    """Map ``func`` over ``items`` in threads that use the caller's job group and scratch scope."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(func), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run ``steps`` concurrently and return their results. A failure does not cancel the others."""
    return parallel_map(spark, lambda step: step(), steps)
