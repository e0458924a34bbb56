"""Submit independent Spark jobs together from driver threads.

Spark schedules jobs from several threads at once, so independent writes (the two
services' staging tables, the five dimensions) share the cluster instead of
queueing one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")


def run_all(tasks: dict[str, Callable[[], R]], max_workers: int = 4) -> dict[str, R]:
    """Run the callables concurrently; return their results by name (the first error is raised)."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}
