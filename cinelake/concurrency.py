"""Submit independent Spark jobs concurrently so that small jobs can use idle executors."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, inheriting the caller's job group and tags.

    Uses one thread per item, so ``items`` should be small.
    """
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
