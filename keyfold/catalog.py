"""Discovery of the bundled queries and jobs by name."""

import importlib
import inspect
import pkgutil
from types import ModuleType

from keyfold import jobs, queries
from keyfold.cli import Query


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the `keyfold.queries` and `keyfold.jobs` packages, keyed by name."""
    queries_by_name = {}
    for package in (jobs, queries):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries_by_name |= discover_queries(
                importlib.import_module(module_info.name)
            )
    return queries_by_name


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent to ``query`` with its default arguments, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
