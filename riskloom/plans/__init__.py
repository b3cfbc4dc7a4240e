"""Predefined jobs that run on a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The data directory is read-only. Jobs that write take an optional `work_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules hold equivalent DuckDB reference queries; the tests compare the results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "ingest",
    "loading",
    "integrity",
    "reporting",
    "modelling",
    "evaluation",
    "streams",
)


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in JOB_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
