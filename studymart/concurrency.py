"""Submit independent Spark jobs concurrently, so small tables use the executor capacity that large ones leave idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, items: Sequence[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Run ``job`` on all items concurrently in the caller's job group and return the results in input order.

    If a job fails, its exception is raised only after all other jobs finish, so no writes are left in flight.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
