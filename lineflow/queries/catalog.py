"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lineflow.queries import (
    evaluation,
    features,
    identities,
    loads,
    markets,
    merges,
    models,
    operations,
    payloads,
    picks,
    streams,
)

_QUERY_MODULES = (
    loads,
    payloads,
    merges,
    identities,
    operations,
    markets,
    features,
    models,
    evaluation,
    picks,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
