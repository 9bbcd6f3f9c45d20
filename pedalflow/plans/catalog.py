"""Index of all report jobs by name, for the command line and for tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pedalflow.plans import jobs, pipeline_jobs

Job = Callable[[SparkSession, str], DataFrame]


def _public_jobs(module) -> dict[str, Job]:
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS: dict[str, Job] = {**_public_jobs(jobs), **_public_jobs(pipeline_jobs)}
