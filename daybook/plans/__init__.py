"""Ready-to-run jobs: each takes a session and a data folder, and returns its result as a DataFrame.

A job reads the folder's tables, runs one view or report for all books and casts monetary amounts to doubles.
Jobs that write tables take an ``output_dir``, which defaults to a new folder on shared storage.
Run any of them with ``python -m daybook <job> <data folder>``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in this package's modules, keyed by name."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__) if not module.ispkg
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
