"""Concurrent submission of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run steps concurrently and return their results. Failures are raised only after all steps have finished."""
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(step) for step in steps]
    failures = [error for future in futures if (error := future.exception())]
    if failures:
        raise (
            failures[0]
            if len(failures) == 1
            else BaseExceptionGroup("several steps failed", failures)
        )
    return [future.result() for future in futures]
