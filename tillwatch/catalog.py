"""Discover the library's jobs.

A job is a public function whose parameters begin with `(spark, data_dir)`. Functions named
`load_...` share that signature but are excluded because they only prepare job inputs.
"""

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("tillwatch.plans", "tillwatch.streaming", "tillwatch.ml")


@functools.cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    registry = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    registry[name] = member
    return registry


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith(("_", "load_"))
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
