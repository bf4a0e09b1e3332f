"""Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(
    spark: SparkSession, action: Callable[..., object], *iterables: Iterable
) -> None:
    """Map ``action`` over the iterables in a thread pool. All calls finish before any error is raised."""
    with ThreadPoolExecutor() as pool:
        # Wrap each call separately so each thread gets its own copy of the job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in zip(*iterables)
        ]
    for future in futures:
        future.result()
