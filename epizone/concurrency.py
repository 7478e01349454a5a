"""Concurrent execution of a job's independent stages."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *stages: Callable[[], Any]) -> list[Any]:
    """Run all stages concurrently and return their results in input order.

    This lets small stages use the cores that a large one leaves idle. If a stage fails, its exception is raised
    only after the others have finished, so no writes are in progress when the job exits.
    """
    with ThreadPoolExecutor(max(len(stages), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(stage))
            for stage in stages
        ]
    return [future.result() for future in futures]
