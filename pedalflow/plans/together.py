"""Running small Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def together(*steps: Callable[[], T]) -> list[T]:
    """Run steps that don't need each other at the same time, so that small tables don't wait in line."""
    with ThreadPoolExecutor(8) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]
