"""Query catalog: discover public functions in job modules that take `(spark, data_dir, ...)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom import plans, streaming

Query = Callable[..., DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all queries, keyed and sorted by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__.startswith((plans.__name__, streaming.__name__))
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
