"""Submit independent Spark jobs concurrently so that small stages do not leave executors idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], object], at_once: int | None = None
) -> list:
    """Run jobs in threads that inherit the caller's job group, and return their results in order.

    `at_once` limits concurrency. By default, all jobs run at the same time.
    """
    with ThreadPoolExecutor(at_once or len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
