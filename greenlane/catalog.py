"""Query registry: public DataFrame-returning functions requiring only ``spark`` and ``source``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from greenlane import analytics, jobs, models, plans, quality, sources, streaming

Query = Callable[..., DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "source"] and signature.return_annotation == "DataFrame"
    )


def _find_queries() -> Iterator[tuple[str, Query]]:
    for package in (plans, sources, jobs, quality, analytics, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module_info.name and _is_query(function):
                    yield name, function


QUERIES = dict(_find_queries())
