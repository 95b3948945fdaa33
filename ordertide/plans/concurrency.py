"""Run independent Spark jobs side by side.

Each staging table and each model of one dependency level is its own job.
Submitting them from a few driver threads lets the scheduler fill idle
executors with one job's tasks while another waits on a shuffle or a
commit.  The threads only submit work: every job's data stays on the
cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")

DEFAULT_WORKERS = 8


def run_all(tasks: Mapping[str, Callable[[], R]], workers: int = DEFAULT_WORKERS) -> dict[str, R | BaseException]:
    """Run every task; a task's exception is returned as its result, so one
    failure does not stop the others."""

    def guarded(fn: Callable[[], R]) -> R | BaseException:
        try:
            return fn()
        except Exception as exc:  # reported to the caller as the task's result
            return exc

    if workers <= 1 or len(tasks) <= 1:
        return {name: guarded(fn) for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(guarded, fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
