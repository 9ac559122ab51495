"""Registry of built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cheatsift.plans import (
    behaviour,
    cases,
    features,
    logs,
    past_runs,
    rates,
    sessions,
    training,
)

QUERY_MODULES = (logs, sessions, cases, features, rates, behaviour, training, past_runs)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
