"""Discovery and lookup of built-in queries by name."""

import importlib
import pkgutil

from tillflow import queries
from tillflow.queries.shop import Query


def all_queries() -> dict[str, Query]:
    """Return all functions in this package decorated with `@query`, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(queries.__path__, "tillflow.queries.")
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if hasattr(member, "is_query")
    }
