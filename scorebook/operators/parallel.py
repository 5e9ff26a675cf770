"""Concurrent submission of independent Spark actions."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run actions concurrently so small jobs don't leave executors idle, and return their results.

    Each action inherits the caller's job group and scratch scope. Exceptions are raised only after
    all actions have finished.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]
