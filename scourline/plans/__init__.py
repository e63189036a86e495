"""Jobs that process the source tables.

A job is called as ``job(spark, source)`` and returns a DataFrame. Jobs that write tables also take a
``destination``, and date-dependent jobs take a ``run_time``.
"""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

RUN_TIME_VARIABLE = "SCOURLINE_RUN_TIME"

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job, exposing its parameters as options."""
    JOBS[function.__name__] = function
    return function


def call_job(
    function: Callable[..., DataFrame], *args: object, **options: object
) -> DataFrame:
    """Call a job, passing only the options that its signature accepts."""
    parameters = inspect.signature(function).parameters
    return function(
        *args, **{name: value for name, value in options.items() if name in parameters}
    )


def current_run_time() -> datetime:
    """Return the default run time: ``SCOURLINE_RUN_TIME`` if the scheduler set it, otherwise the current UTC time."""
    scheduled_time = os.environ.get(RUN_TIME_VARIABLE)
    return (
        datetime.fromisoformat(scheduled_time)
        if scheduled_time
        else datetime.now(UTC).replace(tzinfo=None)
    )
