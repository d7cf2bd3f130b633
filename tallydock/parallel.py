"""Run independent Spark jobs and storage calls concurrently to avoid leaving the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_STORAGE_CALLS = 16


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Map `func` over `items` concurrently, preserving order. All items are attempted before the first error is raised.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def map_storage_calls(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map `func` over `items` concurrently, preserving order. Intended for many short, latency-bound storage calls."""
    items = list(items)
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STORAGE_CALLS) as pool:
        return list(pool.map(func, items))
