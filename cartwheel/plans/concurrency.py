"""Submitting independent Spark jobs concurrently from driver threads.

Spark's scheduler runs jobs from several threads side by side; steps that do
not read each other's output are launched this way so that executors are not
idle while one small job is being planned or committed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable


def parallel(*steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results in order; the
    first failure is re-raised.  Each call has its own threads, so steps may
    themselves call ``parallel`` without exhausting a shared pool."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps), thread_name_prefix="cartwheel-job") as pool:
        futures = [pool.submit(s) for s in steps]
        return [f.result() for f in futures]
