"""Query discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

import schoolmark.queries

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the subpackages of `schoolmark.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(
        schoolmark.queries.__path__, prefix=f"{__package__}."
    ):
        if module_info.ispkg:
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries_by_name[name] = member
    return queries_by_name
