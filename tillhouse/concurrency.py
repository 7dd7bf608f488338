"""Run independent Spark actions concurrently so that small tables do not add latency."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item in a thread pool and return the results in input order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(_inherit_job_context(spark, action), item) for item in items
        ]
    return [future.result() for future in futures]


def _inherit_job_context(spark: SparkSession, action: Callable) -> Callable:
    """Wrap `action` to inherit the job group and tags, so that cancellation propagates to it."""
    decorator = inheritable_thread_target(spark)
    # With PYSPARK_PIN_THREAD disabled, nothing can be inherited and PySpark returns the session.
    return action if decorator is spark else decorator(action)
