"""Submit independent Spark jobs concurrently so that small jobs do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_JOBS = 8


def wrap_thread_target(
    spark: SparkSession, func: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap ``func`` for a single worker thread, with its own copy of the job group and tags."""
    return inheritable_thread_target(spark)(func)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item in a thread pool. The first error is raised after all calls finish."""
    with ThreadPoolExecutor(_MAX_JOBS) as pool:
        futures = {
            item: pool.submit(wrap_thread_target(spark, func), item) for item in items
        }
    return {item: future.result() for item, future in futures.items()}
