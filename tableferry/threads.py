"""Run blocking database and file system calls concurrently on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum number of concurrent file system calls.
FILE_THREADS = 16


def parallel_map(
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = FILE_THREADS,
) -> list[Result]:
    """Apply ``func`` to each item using a thread pool and return the results in input order."""
    items = list(items)
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(func, items))
