"""Helpers for task parallelism and for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_HEAP_PER_JOB = 512 << 20


def shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small but costly partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def max_concurrent_jobs(spark: SparkSession, requested: int = 8) -> int:
    """Cap the number of concurrent jobs by driver heap size, as each keeps plans, threads and results in that JVM."""
    return min(
        requested,
        max(2, round(spark._jvm.Runtime.getRuntime().maxMemory() / _HEAP_PER_JOB)),
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in threads that inherit the caller's job group, returning results in input order.

    After a failure, items that have not started are cancelled.
    """
    items = list(items)
    if len(items) < 2 or parallelism < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Call the functions concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
