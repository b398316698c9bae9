"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run steps concurrently and return results in order. Errors are raised once all finish."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        # Each step needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
