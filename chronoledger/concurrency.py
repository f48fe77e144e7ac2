"""Run independent Spark actions concurrently so one job's stragglers do not block the next."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


class ActionPool(ThreadPoolExecutor):
    """A thread pool whose actions inherit the caller's job group, tags and scratch scope."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_ACTIONS)
        self._spark = spark

    def submit(
        self, action: Callable[..., Result], /, *args, **kwargs
    ) -> Future[Result]:
        wrapped_action = inheritable_thread_target(self._spark)(action)
        return super().submit(copy_context().run, wrapped_action, *args, **kwargs)


def in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to the items concurrently and return the results in input order."""
    with ActionPool(spark) as pool:
        return list(pool.map(action, items))
