"""Registry of predefined queries by name, for the CLI and notebooks."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ringledger.plans import (
    business,
    estimates,
    extracts,
    lake,
    models,
    monitoring,
    network,
    quality,
    reports,
    streams,
)


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


STREAMS = _collect_public_functions(streams)
QUERIES = _collect_public_functions(
    reports,
    extracts,
    lake,
    quality,
    business,
    estimates,
    monitoring,
    streams,
    network,
    models,
)
