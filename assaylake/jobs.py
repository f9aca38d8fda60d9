"""Finding jobs by name.

A job is a function of `(spark, data_dir)` that reads the laboratory's tables from `data_dir` and
returns a DataFrame. Jobs that store tables also take an `output_dir`. The work itself is done by
functions on DataFrames in the same module, which can be used with any other input.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from assaylake.session import tune_session
from assaylake.sources.scratch import tidy

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "binding",
    "candidates",
    "kinetics",
    "models",
    "plans",
    "population",
    "quality",
    "sequences",
    "streaming",
    "summaries",
    "updates",
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer `function` on the command line under its own name, `tune` its session, and `tidy` up after it."""

    @tidy
    @wraps(function)
    def tuned(spark: SparkSession, *arguments, **options) -> DataFrame:
        tune_session(spark)
        return function(spark, *arguments, **options)

    _JOBS[function.__name__] = tuned
    return tuned


def all_jobs() -> dict[str, Job]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def equivalent_sql(function: Job) -> str | None:
    """The DuckDB statement kept beside a job that says what it returns, if SQL can say so."""
    path = Path(inspect.getfile(inspect.unwrap(function))).with_name(
        f"{function.__name__}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None
