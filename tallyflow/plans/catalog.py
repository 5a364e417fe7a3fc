"""Discovery of built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyflow import plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first two parameters are `spark` and `folder`, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "folder"]:
                if function.__module__ == module_info.name:
                    jobs_by_name[name] = function
    return jobs_by_name
