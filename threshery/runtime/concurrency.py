"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_STEPS = 6


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run steps in a thread pool so that a step's small final stage doesn't leave the cluster idle.

    Results are returned in input order. If a step fails, pending steps are cancelled and its
    exception is re-raised. Steps inherit the caller's job group and scheduler pool.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_STEPS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
