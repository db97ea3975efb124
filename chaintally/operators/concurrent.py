"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run the jobs concurrently to improve executor utilization.

    Returns results in submission order. Exceptions are raised only after all jobs have finished.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
    return [future.result() for future in futures]
