"""Registry of named queries: functions that take a session and an input directory and return a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

_Query = TypeVar("_Query", bound=Callable[..., DataFrame])

_PACKAGES = ("plans", "streaming", "audits", "analytics", "models", "steps")
_QUERIES: dict[str, Callable[..., DataFrame]] = {}


def query(function: _Query) -> _Query:
    """Register a function under its name for the ``foliolake query`` command."""
    _QUERIES[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Import all query modules and return the registered queries by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"foliolake.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_QUERIES.items()))
