"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    On failure, calls that have not started are cancelled and the exception is re-raised. The threads inherit the
    caller's job group and tags, so cancelling the caller's jobs also cancels theirs.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        # Each call needs its own copy of the local properties because Spark writes its execution ID to them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
