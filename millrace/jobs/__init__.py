"""Built-in jobs for an order-management dataset. Each job is a function of ``(spark, data_dir)``.

``data_dir`` contains the tables described in the README and is never modified. Jobs that write data
create a new lake under the cluster's shared directory and return the data written there.

If a job's result can be expressed in SQL, a ``<JOB>_SQL`` constant next to it defines the reference
query in the DuckDB dialect. The tests compare the job's output with that query.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's jobs by name: public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
