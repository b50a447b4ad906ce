"""Built-in queries: functions that take a SparkSession and data directory and return a DataFrame.

Queries that wrap a job or stream run it against a new store in the cluster's shared directory and
return the stored output. ``sql`` provides plain SQL equivalents of most queries for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions defined in this package's modules, keyed by name."""
    module_names = [
        info.name for info in iter_modules(__path__, f"{__name__}.") if not info.ispkg
    ]
    return {
        name: function
        for module_name in module_names
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }
